"""Pairwise comparison for the Jaccard similarity join, with each tile processed in one task.

A tile pairs one block of a bucket with itself or with another block. Each row is a node with its
``block``, its ``core``, the number of ``copies`` it represents and its signature as ``bands``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm import minhash
from panelcast.llm.arrays import iter_chunks, concat_ranges, run_offsets
from panelcast.llm.components import label_components
from panelcast.llm.minhash import Similarity
from panelcast.llm.tasks import map_batches

BUCKET_KEYS = ["band", "bucket"]
TILE_KEYS = (*BUCKET_KEYS, "low_block", "high_block")
_PAIR_BATCH_SIZE = 1 << 16


def prune_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Filter each tile to the rows that appear in a candidate pair after pruning."""

    def prune_partition(batches):
        for batch in _align_batches_to_tiles(batches):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _iter_candidate_pairs(batch, similarity):
                is_candidate[left] = is_candidate[right] = True
            yield dict(zip(batch.schema.names, batch.filter(is_candidate).columns))

    tiles = tiles.select(*TILE_KEYS, "block", "node", "core", "copies", "bands")
    return map_batches(
        _repartition_by_tile(tiles), prune_partition, tiles.schema.simpleString()
    )


def verify_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Verify candidate pairs against the Jaccard threshold.

    Returns one row per matched node and tile, with the number of rows it matches in that tile
    (``links``) and the ``root`` of its connected component there.
    """

    def verify_partition(batches):
        for batch in _align_batches_to_tiles(batches):
            bounds = pairwise(_tile_offsets(batch).tolist())
            results = [
                _link_tile(batch[start:stop], similarity) for start, stop in bounds
            ]
            yield dict(
                zip(("node", "root", "links"), map(np.concatenate, zip(*results)))
            )

    return map_batches(
        _repartition_by_tile(tiles),
        verify_partition,
        "node bigint, root bigint, links bigint",
    )


def _link_tile(tile: pa.RecordBatch, similarity: Similarity) -> tuple[np.ndarray, ...]:
    left, right = map(np.concatenate, zip(*_iter_candidate_pairs(tile, similarity)))
    shingle_sets = minhash.compute_shingle_sets(
        tile["text"].to_pylist(), similarity.shingle_words
    )
    is_similar = minhash.jaccard(*shingle_sets, left, right) >= similarity.threshold
    left, right = left[is_similar], right[is_similar]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[label_components(len(tile), left, right)]
    return nodes[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple]:
    """Yield batches of the row index pairs that are assigned to each tile and pass pruning."""
    bands = (
        tiles["bands"]
        .flatten()
        .to_numpy()
        .astype(similarity.band_type)
        .reshape(len(tiles), -1)
    )
    band, low_block, high_block, block, core = (
        tiles[name].to_numpy()
        for name in ("band", "low_block", "high_block", "block", "core")
    )
    # In a single-block tile, pair each row with all later rows; otherwise cross join the blocks.
    tile_ends = _run_ends(_tile_offsets(tiles))
    block_ends = _run_ends(run_offsets(tile_ends, block))
    row_indices = np.arange(len(tiles))
    right_starts = np.where(low_block == high_block, row_indices + 1, block_ends)
    pair_counts = tile_ends - right_starts

    for chunk in iter_chunks(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        cores_differ = core[left] != core[right]
        left = left[cores_differ]
        right = right[cores_differ]
        for prev_band in range(band[chunk].max()):
            is_new = (bands[left, prev_band] != bands[right, prev_band]) | (
                band[left] <= prev_band
            )
            left, right = left[is_new], right[is_new]
        yield minhash.prune_candidates(bands.view("<u2"), left, right, similarity)


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "block", "node")


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_tile_start = int(_tile_offsets(batch)[-2])
        if last_tile_start:
            yield batch[:last_tile_start]
        remainder = batch[last_tile_start:]
    if remainder is not None:
        yield remainder


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(batch[name].to_numpy() for name in TILE_KEYS))


def _run_ends(offsets: np.ndarray) -> np.ndarray:
    """Return the exclusive end offset of the run containing each row."""
    return np.repeat(offsets[1:], np.diff(offsets))
