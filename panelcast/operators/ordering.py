"""Assign ordered row numbers without moving a whole table or a skewed group to one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import select_columns
from panelcast.functions.text import column
from panelcast.operators.pieces import (
    DEFAULT_CHUNK_ROWS,
    PIECE,
    GroupOrdering,
    find_split_points,
)
from panelcast.workspace import checkpoint

# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
_ROW_BITS = 33


def sort_with_position(
    df: DataFrame, *sort_columns: str, name: str = "position"
) -> DataFrame:
    """Sort a DataFrame and add a 1-based global row number as its first column.

    The data is range partitioned and checkpointed, which pins every row to its partition even
    if tasks are retried. Per-partition row counts then give each partition's starting offset.
    """
    sorted_df = checkpoint(df.orderBy(*map(column, sort_columns)))
    partition_id = F.shiftright("_row", _ROW_BITS).cast("int")
    with_ids = sorted_df.withColumn("_row", F.monotonically_increasing_id())
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())

    offsets, start = [], 1
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{start - (index << _ROW_BITS)}L")
        start += partition_sizes.get(index, 0)
    position = F.col("_row") + F.get(
        F.expr(f"array({', '.join(offsets)})"), partition_id
    )
    return select_columns(with_ids.withColumn(name, position), [name, *df.columns])


def add_group_row_numbers(
    df: DataFrame,
    ordering: GroupOrdering,
    name: str,
    piece_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``row_number`` within each group. Large groups are numbered in chunks."""
    split_points = find_split_points(df, ordering, piece_rows)
    if split_points is None:
        return df.withColumn(
            name, F.row_number().over(ordering.window()).cast("bigint")
        )

    chunked = split_points.assign(df)
    keys = {f"_key{i}": column(key) for i, key in enumerate(ordering.keys)}
    join_conditions = [key.eqNullSafe(F.col(alias)) for alias, key in keys.items()]
    chunk_sizes = (
        chunked.join(F.broadcast(split_points.marks), join_conditions)
        .groupBy(*keys, F.col(PIECE).alias("_counted"))
        .agg(F.count("*").alias("_rows"))
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_counted")
    ) - F.col("_rows")
    # Safe to broadcast: one row per chunk of a split group, so at most 2 * MAX_SPLIT_POINTS.
    offsets = F.broadcast(chunk_sizes.withColumn("_before", preceding_rows))
    joined = chunked.join(
        offsets, [*join_conditions, F.col(PIECE) == F.col("_counted")], "left"
    )
    row_number = F.row_number().over(ordering.window(PIECE)) + F.coalesce(
        "_before", F.lit(0)
    )
    return select_columns(joined.withColumn(name, row_number), [*df.columns, name])
