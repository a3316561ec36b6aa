"""Pack documents into training sequences using minimum bin slack.

Pieces of equal length are interchangeable, so planning needs only a length histogram: at most
``capacity`` counts, regardless of corpus size. Spark then ranks the pieces within each length and
joins them to their planned placements. Packing is global, so no capacity is wasted at partition
boundaries.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import select_columns
from panelcast.llm.arrays import concat_ranges
from panelcast.llm.documents import doc_id, text_bytes
from panelcast.llm.tasks import map_batches, split_text_batches
from panelcast.llm.tokens import ENCODE_BYTES, Encoder, to_binary_ids
from panelcast.partitioning import repartition_if_small
from panelcast.sources.tables import create_small_dataframe
from panelcast.workspace import materialize

DEFAULT_CAPACITY = 4096
# Each length is ranked in shards that hold at most about 1 / _SHARDS of all pieces.
_SHARDS = 8192
_MIN_SHARD_PIECES = 128


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Tokenize documents and split those exceeding ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` within the document, ``length`` and
    ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields one piece holding
    only the end token. Rows with null or duplicate ids are processed like any other document.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode_and_split(batches):
        for batch in split_text_batches(batches, ENCODE_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"].to_pylist())
            counts = -(-np.diff(offsets) // capacity)
            row_idx = np.repeat(np.arange(len(batch)), counts)
            piece_idx = concat_ranges(0, counts)
            bounds = np.append(offsets[row_idx] + piece_idx * capacity, len(ids))
            yield {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx,
                "start": piece_idx * capacity,
                "length": np.diff(bounds),
                "ids": to_binary_ids(ids, bounds),
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        repartition_if_small(documents.select(doc_id(), text_bytes())),
        encode_and_split,
        schema,
    )


def assign_to_sequences(
    pieces: DataFrame, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Duplicate rows
    get distinct placements, and empty input gives empty output. Raises ``ValueError`` if a length
    is null, below 1 or above ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # Materialize the nondeterministic row ids so that task retries produce the same placements.
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed = materialize(
        pieces.select("length", row_id, F.struct("*").alias("row")), "pieces"
    )
    counts = _count_lengths(indexed, capacity)
    placements = create_small_dataframe(
        spark,
        list(_iter_placements(counts, capacity)),
        "length bigint, first_rank bigint, end_rank bigint, "
        "first_sequence bigint, per_sequence bigint, first_offset bigint",
    )
    assigned_pieces = (
        _rank_within_length(indexed, counts)
        .join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return select_columns(assigned_pieces, [*pieces.columns, "sequence_id", "offset"])


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Fill bins greedily, yielding each pattern of piece lengths and the number of bins using it.

    Each bin takes the longest remaining piece, which would only get harder to place, plus the
    subset that best fills the rest. A pattern stays optimal until too few pieces of one of its
    lengths remain, so it is computed once for all those bins. Each pattern consumes at least half
    the remaining pieces of some length, which bounds the number of patterns by the capacity times
    the logarithm of the counts.
    """
    remaining = {length: count for length, count in counts.items() if count}
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= num_bins * per_bin
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, num_bins


def _solve_subset_sum(
    lengths: list[int], remaining: Mapping[int, int], capacity: int
) -> Counter:
    """Select the remaining pieces with the largest sum within ``capacity``, preferring long ones.

    Bit ``s`` of ``reachable`` is set if a subset of the pieces seen so far sums to ``s``. Pieces of
    one length are added in groups of 1, 2, 4, ... (binary splitting), which can form any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        usable = min(remaining[length], capacity // length)
        group_size = 1
        while usable:
            group_size = min(group_size, usable)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            usable = usable - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _iter_placements(counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield the rank range, target sequences and offset for each length in each bin pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in plan_bins(counts, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * per_bin, sequence_id, per_bin, offset
            next_rank[length] += num_bins * per_bin
            offset += length * per_bin
        sequence_id += num_bins


def _count_lengths(pieces: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    return counts


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length.

    Frequent lengths, such as that of full pieces, are sharded to avoid skew.
    """
    shard_size = max(_MIN_SHARD_PIECES, -(-sum(counts.values()) // _SHARDS))
    shard_counts = [
        (length, -(-count // shard_size)) for length, count in counts.items()
    ]
    shard_counts = create_small_dataframe(
        pieces.sparkSession, shard_counts, "length bigint, shards bigint"
    )
    sharded = pieces.join(F.broadcast(shard_counts), "length").withColumn(
        "shard", F.pmod(F.xxhash64("serial"), F.col("shards"))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    # Small enough to broadcast: at most one row per length, plus _SHARDS.
    shard_offsets = (
        sharded.groupBy("length", "shard").count().withColumn("before", rank_offset)
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("serial")
    )
    joined = sharded.join(F.broadcast(shard_offsets), ["length", "shard"])
    return joined.withColumn("rank", F.col("before") + row_number - 1)
