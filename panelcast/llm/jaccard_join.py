"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Compute a MinHash signature per text, and collapse texts with the same shingles into one node.
2. Group nodes that share a signature band into an LSH bucket. Large buckets are split into
   blocks, and each pair of blocks forms a tile, so no task has to hold an entire bucket.
3. Within each tile, compare signatures a few values at a time. Prune a pair as soon as its
   posterior probability of reaching the threshold falls below the tolerance.
4. Fetch texts only for the remaining nodes, and verify their pairs with exact Jaccard similarity.

Each pair is assigned to its first matching band, so it is counted once. Pairs are never shuffled:
for each node, a tile emits only its link count and one edge of a spanning forest.

A large group of near duplicates would still need quadratic comparisons. To avoid this, each node in
an oversized bucket is first compared with a central pivot node, and those close to it form a core
whose internal pairs are skipped. Jaccard distance satisfies the triangle inequality, so two nodes
within half the maximum distance of the pivot are guaranteed to be linked. If only cluster
membership is needed, any link to the pivot is sufficient.
"""

from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import union_by_name
from panelcast.llm import minhash
from panelcast.llm.components import connected_components
from panelcast.llm.documents import (
    keep_selected_rows,
    row_key,
    text_bytes,
    filter_by_keys,
)
from panelcast.llm.minhash import Similarity
from panelcast.llm.tasks import map_batches, split_text_batches
from panelcast.llm.tiles import BUCKET_KEYS, TILE_KEYS, prune_tiles, verify_tiles
from panelcast.operators.skew import build_lookup_table
from panelcast.partitioning import repartition_if_small
from panelcast.workspace import materialize

DEFAULT_BLOCK_NODES = 1024
_BLOCK_BYTES = 4 << 20
_EPSILON = 1e-12


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = DEFAULT_BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for every row.

    Two rows are linked if their similarity meets the threshold. ``n_links`` counts the other rows
    linked to a row, including exact duplicates. A class is a cluster (connected component) of
    linked rows. Its id is its smallest ``doc_id``, and is null only if all its ids are null.

    A text shorter than a shingle counts as one shingle. A text with no words is linked only to
    identical texts, and null is treated as empty. Duplicate rows are linked to each other.
    """
    core_threshold = (1 + similarity.threshold) / 2 + _EPSILON
    return _cluster_documents(
        documents, similarity, block_nodes, core_threshold
    ).select(
        "key.doc_id", F.col("leader.doc_id").alias("class_id"), "class_size", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = DEFAULT_BLOCK_NODES,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    clusters = _cluster_documents(
        documents, similarity, block_nodes, similarity.threshold
    )
    is_canonical = (F.col("key") == F.col("leader")).alias("chosen")
    return keep_selected_rows(
        documents, clusters.groupBy("key", is_canonical).agg(F.count("*").alias("rows"))
    )


def _cluster_documents(
    documents: DataFrame,
    similarity: Similarity,
    block_nodes: int,
    core_threshold: float,
) -> DataFrame:
    texts = documents.select("doc_id", "text")
    sketches = materialize(
        _compute_sketches(repartition_if_small(texts), similarity), "sketches"
    )
    nodes = materialize(_deduplicate_shingle_sets(sketches), "shingle-sets")
    entries = materialize(_find_candidate_buckets(nodes, block_nodes), "buckets")
    cores = _find_cores(entries, nodes, texts, similarity, core_threshold)
    tiles = _assign_tiles(entries, cores, block_nodes).join(nodes, "node")
    candidates = materialize(prune_tiles(tiles, similarity), "candidates")
    links = verify_tiles(
        candidates.join(_get_node_texts(candidates, nodes, texts), "node"), similarity
    )
    links = materialize(
        links if cores is None else union_by_name([links, _count_core_links(cores)]),
        "links",
    )

    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    members = (
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "key",
            "copies",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    members = materialize(members, "class-members")
    clusters = build_lookup_table(
        members,
        ["component"],
        F.min("key").alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    assignments = members.drop("key").join(clusters, "component")
    return sketches.select("key", "digest").join(assignments, "digest")


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's 128-bit shingle set ``digest`` and MinHash signature ``bands``."""

    def sketch_batches(batches):
        for batch in split_text_batches(batches):
            texts = batch["text"].to_pylist()
            shingles, offsets = minhash.compute_shingle_sets(
                texts, similarity.shingle_words
            )
            bands = minhash.compute_signatures(shingles, offsets).view(
                similarity.band_type
            )
            yield {
                "key": batch["key"],
                "bytes": list(map(len, texts)),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
                ],
                "bands": list(bands.astype(np.int64)),
            }

    keyed_texts = texts.select(row_key(), text_bytes())
    key_type = keyed_texts.schema["key"].dataType.simpleString()
    return map_batches(
        keyed_texts,
        sketch_batches,
        f"key {key_type}, bytes bigint, digest binary, bands array<bigint>",
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per shingle set, with the smallest key among its rows.

    Node ids are stable only after the result is materialized.
    """
    shingle_sets = sketches.groupBy("digest").agg(
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
        F.first("bands").alias("bands"),
    )
    return shingle_sets.withColumn("node", F.monotonically_increasing_id())


def _blocks_needed(block_nodes: int, num_nodes: Column, size: Column) -> Column:
    return F.ceil(F.greatest(num_nodes / block_nodes, size / _BLOCK_BYTES))


def _find_candidate_buckets(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """Return entries of multi-node buckets, flagging buckets larger than a block as ``crowded``."""
    entries = nodes.select("node", "bytes", F.posexplode("bands").alias(*BUCKET_KEYS))
    is_oversized = _blocks_needed(block_nodes, F.count("*"), F.sum("bytes")) > 1
    buckets = build_lookup_table(
        entries, BUCKET_KEYS, F.count("*").alias("size"), is_oversized.alias("crowded")
    )
    return entries.join(buckets.filter("size > 1"), BUCKET_KEYS)


def _find_cores(
    entries: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    core_threshold: float,
) -> DataFrame | None:
    """Return the nodes whose similarity to their pivot meets ``core_threshold``.

    A node's centrality is the total size of its oversized buckets. Its pivot is the most central
    node in those buckets, and ``core`` holds the pivot's id. Return None if no bucket is oversized.
    """
    oversized = entries.filter("crowded")
    if oversized.isEmpty():
        return None
    centrality = oversized.withColumn(
        "company", F.sum("size").over(Window.partitionBy("node"))
    )
    bucket_pivots = build_lookup_table(
        centrality, BUCKET_KEYS, F.max(F.struct("company", "node")).alias("best")
    )
    node_pivots = (
        oversized.join(bucket_pivots, BUCKET_KEYS)
        .groupBy("node")
        .agg(F.max("best")["node"].alias("core"))
    )
    node_texts = materialize(_get_node_texts(oversized, nodes, texts), "crowd-texts")
    pairs = node_pivots.join(node_texts, "node").join(
        nodes.select("node", "copies"), "node"
    )
    pairs = pairs.join(node_texts.selectExpr("node AS core", "text AS centre"), "core")

    def filter_core_members(batches):
        for batch in split_text_batches(batches):
            encoded_pivots = batch["centre"].dictionary_encode()
            all_texts = (
                batch["text"].to_pylist() + encoded_pivots.dictionary.to_pylist()
            )
            shingle_sets = minhash.compute_shingle_sets(
                all_texts, similarity.shingle_words
            )
            node_idx = np.arange(len(batch))
            pivot_idx = len(batch) + encoded_pivots.indices.to_numpy()
            in_core = (
                minhash.jaccard(*shingle_sets, node_idx, pivot_idx) >= core_threshold
            )
            yield {
                name: batch[name].filter(in_core) for name in ("node", "core", "copies")
            }

    return materialize(
        map_batches(
            pairs, filter_core_members, "node bigint, core bigint, copies bigint"
        ),
        "cores",
    )


def _count_core_links(cores: DataFrame) -> DataFrame:
    core_sizes = build_lookup_table(cores, ["core"], F.sum("copies").alias("rows"))
    return cores.join(core_sizes, "core").selectExpr(
        "node", "core AS root", "rows - copies AS links"
    )


def _assign_tiles(
    entries: DataFrame, cores: DataFrame | None, block_nodes: int
) -> DataFrame:
    """Replicate each entry to every tile that includes its ``block``.

    A node with no core is treated as a singleton core. In an oversized bucket, the largest core
    takes the last blocks, which are paired only with the remaining blocks, never with each other.
    """
    singleton_core = -1 - F.col("node")
    single_block = dict.fromkeys(("block", "other"), F.lit(0).cast("bigint"))
    if cores is None:
        tiles = entries.withColumns(single_block | {"core": singleton_core})
    else:
        entries = entries.join(cores.select("node", "core"), "node", "left")
        entries = materialize(
            entries.withColumn("core", F.coalesce("core", singleton_core)), "buckets"
        )
        oversized = entries.filter("crowded")
        in_largest_core = F.col("core") == F.col("largest")
        num_outer = F.col("outer")
        num_inner = F.col("inner")
        node_hash = F.xxhash64("node")
        block = F.when(
            in_largest_core, num_outer + F.pmod(node_hash, num_inner)
        ).otherwise(F.pmod(node_hash, num_outer))
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(in_largest_core, num_outer).otherwise(num_outer + num_inner) - 1,
        )
        split_entries = oversized.join(
            _count_blocks(oversized, block_nodes).filter(num_outer > 0), BUCKET_KEYS
        )
        split_entries = split_entries.withColumn("block", block).withColumn(
            "other", F.explode(paired_blocks)
        )
        tiles = union_by_name(
            [entries.filter("NOT crowded").withColumns(single_block), split_entries]
        )
    tile_columns = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return tiles.withColumns(tile_columns).select(*TILE_KEYS, "block", "node", "core")


def _count_blocks(entries: DataFrame, block_nodes: int) -> DataFrame:
    """Count blocks for each bucket's ``largest`` core (``inner``) and other nodes (``outer``)."""
    core_sizes = entries.groupBy(*BUCKET_KEYS, "core").agg(
        F.count("*").alias("nodes"), F.sum("bytes").alias("bytes")
    )
    largest_core = F.max(F.struct("nodes", "bytes", "core"))
    remaining_totals = (F.sum(name) - largest_core[name] for name in ("nodes", "bytes"))
    return build_lookup_table(
        core_sizes,
        BUCKET_KEYS,
        largest_core["core"].alias("largest"),
        _blocks_needed(block_nodes, largest_core["nodes"], largest_core["bytes"]).alias(
            "inner"
        ),
        _blocks_needed(block_nodes, *remaining_totals).alias("outer"),
    )


def _get_node_texts(rows: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up one ``text`` for each distinct ``node`` in ``rows``."""
    node_keys = nodes.select("node", "key").join(rows.select("node").distinct(), "node")
    node_keys = materialize(node_keys, "needed-keys")
    matched_texts = (
        filter_by_keys(texts, node_keys).select(row_key(), text_bytes()).distinct()
    )
    return node_keys.join(matched_texts, "key").drop("key")
