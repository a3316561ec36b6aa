"""Split large ordered groups into chunks so that a window never sends a hot key to one task.

As in Spark's range partitioning, a sample only determines the split points; every row is then
assigned to a chunk by comparison with them. Rows near a split point are also replicated to the
adjacent chunk. The overlap spans as many sampled rows as the window frame does, and therefore
at least as many actual rows, so results are exact regardless of which rows are sampled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import select_columns
from panelcast.functions.text import column

PIECE, BORROWED = "_piece", "_borrowed"

DEFAULT_CHUNK_ROWS = 32_000
# Limit across all groups, which bounds the broadcast size. Larger inputs get larger chunks.
MAX_SPLIT_POINTS = 50_000
_SAMPLES_PER_CHUNK = 32
# Minimum ratio of chunk size to overlap size.
_OVERLAP_RATIO = 8
_SEED = 20_190_101


@dataclass(frozen=True)
class GroupOrdering:
    """Partitioning by ``keys``, with rows sorted by ``first`` and then ascending by ``ties``."""

    keys: Sequence[str]
    first: str
    ties: Sequence[str] = ()
    ascending: bool = True

    @property
    def columns(self) -> list[str]:
        return [*self.keys, self.first, *self.ties]

    def sort_columns(self, reverse: bool = False) -> list[Column]:
        directions = [
            (self.first, self.ascending),
            *((name, True) for name in self.ties),
        ]
        return [
            column(name).asc() if ascending != reverse else column(name).desc()
            for name, ascending in directions
        ]

    def window(self, *extra_keys: str, reverse: bool = False):
        """Return the ordered window spec, partitioned by the group keys and any ``extra_keys``."""
        keys = map(column, (*self.keys, *extra_keys))
        return Window.partitionBy(*keys).orderBy(*self.sort_columns(reverse))

    def place(self) -> Column:
        """Return a row's sort key within its group, for comparison with :meth:`is_after`."""
        tiebreakers = [
            column(name).alias(f"tie{i}") for i, name in enumerate(self.ties)
        ] or [F.lit(0)]
        primary = F.struct(column(self.first).alias("value"))
        return F.struct(primary.alias("first"), F.struct(*tiebreakers).alias("ties"))

    def is_after(self, sort_key: Column, boundary: Column) -> Column:
        if self.ascending:
            return sort_key > boundary
        is_tied = sort_key["first"] == boundary["first"]
        return F.when(is_tied, sort_key["ties"] > boundary["ties"]).otherwise(
            sort_key["first"] < boundary["first"]
        )


@dataclass(frozen=True)
class SplitPoints:
    """Sorted boundaries per large group, as (overlap start, split point, overlap end) triples."""

    ordering: GroupOrdering
    marks: DataFrame
    most_marks: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a chunk ID (``PIECE``) and copy overlap rows to adjacent chunks (``BORROWED``)."""
        keys = self.ordering.keys
        join_conditions = [
            column(key).eqNullSafe(F.col(f"_key{i}")) for i, key in enumerate(keys)
        ]
        assigned = df.join(F.broadcast(self.marks), join_conditions, "left")

        # Binary search for the number of boundaries before the row, unrolled so that it stays
        # in whole-stage codegen. Groups without boundaries end at zero.
        boundary_count = F.col("_passed")
        sort_key = F.col("_place")
        sort_key_expr = F.when(F.col("_marks").isNotNull(), self.ordering.place())
        assigned = assigned.withColumns({"_passed": F.lit(0), "_place": sort_key_expr})
        for bit in reversed(range(self.most_marks.bit_length())):
            candidate = boundary_count + (1 << bit)
            is_after = self.ordering.is_after(sort_key, F.get("_marks", candidate - 1))
            assigned = assigned.withColumn(
                "_passed", F.when(is_after, candidate).otherwise(boundary_count)
            )

        primary_chunk = F.floor((boundary_count + 1) / 3)
        chunk_ids = (
            F.when(boundary_count % 3 == 1, F.array(primary_chunk, primary_chunk + 1))
            .when(boundary_count % 3 == 2, F.array(primary_chunk, primary_chunk - 1))
            .otherwise(F.array(primary_chunk))
        )
        assigned = assigned.withColumn(PIECE, F.explode(chunk_ids))
        assigned = assigned.withColumn(BORROWED, F.col(PIECE) != primary_chunk)
        return select_columns(assigned, [*df.columns, PIECE, BORROWED])


def find_split_points(
    df: DataFrame,
    ordering: GroupOrdering,
    piece_rows: int,
    behind: int = 0,
    ahead: int = 0,
    sizes: tuple[float, float] | None = None,
) -> SplitPoints | None:
    """Find split points for chunks of about ``piece_rows`` rows, or None if no group needs any.

    Each chunk's overlap covers at least ``behind`` preceding rows and ``ahead`` following rows.
    The split points stay valid if rows are added to a group or whole groups are removed.

    Args:
        sizes: The precomputed result of :func:`estimate_row_counts`, if available.
    """
    projected = select_columns(df, ordering.columns)
    total_rows, max_group_rows = sizes or estimate_row_counts(
        projected, ordering, piece_rows
    )
    stride = max(_SAMPLES_PER_CHUNK, _OVERLAP_RATIO * (behind + ahead))
    # The square root keeps the sample, which is sorted by group, no larger than one chunk.
    piece_rows = max(
        piece_rows,
        stride,
        total_rows / MAX_SPLIT_POINTS,
        math.sqrt(total_rows * stride),
    )
    if max_group_rows < 2 * piece_rows:
        return None

    keys = [column(key) for key in ordering.keys]
    sample = projected.sample(stride / piece_rows, _SEED).repartition(*keys).distinct()
    sort_key = ordering.place()
    window = ordering.window()
    split_points = sample.select(
        *(key.alias(f"_key{i}") for i, key in enumerate(keys)),
        F.row_number().over(window).alias("number"),
        F.lag(sort_key, behind).over(window).alias("start"),
        sort_key.alias("cut"),
        F.lead(sort_key, ahead).over(window).alias("end"),
    ).filter((F.col("number") % stride == 0) & F.col("end").isNotNull())

    sorted_splits = F.sort_array(
        F.collect_list(
            F.struct("number", F.array("start", "cut", "end").alias("marks"))
        )
    )
    boundaries = (
        split_points.limit(MAX_SPLIT_POINTS)
        .groupBy(*split_points.columns[: len(keys)])
        .agg(F.flatten(sorted_splits["marks"]).alias("_marks"))
    )
    arrow_table = boundaries.toArrow()
    if arrow_table.num_rows == 0:
        return None
    max_boundaries = max(map(len, arrow_table["_marks"]))
    return SplitPoints(
        ordering,
        df.sparkSession.createDataFrame(arrow_table, boundaries.schema),
        max_boundaries,
    )


def estimate_row_counts(
    df: DataFrame, ordering: GroupOrdering, piece_rows: int
) -> tuple[float, float]:
    """Estimate the total row count and the largest group's row count from a sample."""
    fraction = min(1.0, _SAMPLES_PER_CHUNK / piece_rows)
    sizes = df.sample(fraction, _SEED).groupBy(*map(column, ordering.keys))
    sizes = sizes.agg(F.count("*").alias("_rows"))
    total_rows, max_group_rows = sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    return (total_rows or 0) / fraction, (max_group_rows or 0) / fraction
