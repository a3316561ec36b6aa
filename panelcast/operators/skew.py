"""Joins that handle key skew on either side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from panelcast.columns import union_by_name, drop_null_keys
from panelcast.functions.text import column
from panelcast.partitioning import estimate_size_bytes
from panelcast.workspace import checkpoint

DEFAULT_SHARD_ROWS = 50_000
# Limits on the broadcast list of hot keys and on the replication of each left row. Beyond them,
# extra keys use the regular join and extra rows produce larger shards.
MAX_HOT_KEYS = 10_000
MAX_SHARDS = 10_000
_SAMPLES_PER_SHARD = 32
# Hot key detection is skipped for tables too small to fill two shards with rows of this size.
_MIN_ROW_BYTES = 5
_SEED = 20_190_101


def build_lookup_table(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``rows.groupBy(keys).agg(...)`` for joining to a table that may have hot keys.

    Adaptive query execution (AQE) splits a hot key only if both sides of a join read directly
    from a shuffle, but a plain aggregate on the join keys would reuse its partitioning. Grouping
    by the keys as one struct forces another shuffle of the much smaller result.
    """
    aggregated = rows.groupBy(F.struct(*map(column, keys)).alias("_key")).agg(
        *aggregates
    )
    return aggregated.select("_key.*", "*").drop("_key")


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    shard_rows: int = DEFAULT_SHARD_ROWS,
) -> DataFrame:
    """Compute ``left.join(right, keys, "left")``, salting the right side's hot keys.

    AQE handles skew only on the left side of a left join. Keys that are hot on the right are
    guaranteed to match, so they use a separate inner join, salted into shards of about
    ``shard_rows`` rows. Exact duplicates hash to the same shard, which AQE can split in that join.
    """
    keys = list(keys)
    is_small = estimate_size_bytes(right) < 2 * shard_rows * _MIN_ROW_BYTES
    hot_keys = None if is_small else _hot_keys(right, keys, shard_rows)
    right = drop_null_keys(right, keys)
    if hot_keys is None:
        return left.join(right, keys, "left")

    # Both joins read the left side; without a checkpoint, its plan doubles with each chained join.
    left = checkpoint(left)
    unsalted_result = left.join(hot_keys, keys, "left_anti").join(
        right.join(hot_keys, keys, "left_anti"), keys, "left"
    )
    hash_columns = [
        column(f.name) for f in right.schema if isinstance(f.dataType, AtomicType)
    ]
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    salt = F.pmod(F.xxhash64(*hash_columns), F.col("_shards"))
    replicated_left = (
        left.join(hot_keys, keys).withColumn("_shard", all_salts).drop("_shards")
    )
    salted_right = right.join(hot_keys, keys).withColumn("_shard", salt).drop("_shards")
    return unsalted_result.unionByName(
        replicated_left.join(salted_right, [*keys, "_shard"]).drop("_shard")
    )


def salted_full_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    shard_rows: int = DEFAULT_SHARD_ROWS,
) -> DataFrame:
    """Compute a full outer join as a left join plus an anti join, so any hot key can be split."""
    unmatched_right = right.join(
        build_lookup_table(left, keys, F.count("*")), list(keys), "left_anti"
    )
    return union_by_name(
        [salted_left_join(left, right, keys, shard_rows), unmatched_right]
    )


def _hot_keys(rows: DataFrame, keys: list[str], shard_rows: int) -> DataFrame | None:
    """Return the keys estimated to fill at least two shards, with their shard counts, or None."""
    fraction = min(1.0, _SAMPLES_PER_SHARD / shard_rows)
    n_shards = F.least(
        F.floor(F.count("*") / (fraction * shard_rows)), F.lit(MAX_SHARDS)
    )
    shard_counts = (
        rows.select(keys)
        .sample(fraction, _SEED)
        .groupBy(keys)
        .agg(n_shards.alias("_shards"))
    )
    top_keys = (
        shard_counts.dropna()
        .filter("_shards > 1")
        .orderBy(F.desc("_shards"))
        .limit(MAX_HOT_KEYS)
    )
    arrow_table = top_keys.toArrow()
    if arrow_table.num_rows == 0:
        return None
    return F.broadcast(rows.sparkSession.createDataFrame(arrow_table, top_keys.schema))
