"""Data quality checks to run before building a panel or fitting features on it.

Side tables are passed by name, with canonical keys. Every check first aggregates its input to
one row per key, so a hot key costs no more than any other.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import validate_required_columns, union_by_name, drop_null_keys
from panelcast.functions.numbers import nan_to_null
from panelcast.functions.text import column
from panelcast.operators.features import SORTABLE_TIME_COLUMN, Series
from panelcast.operators.merge import (
    get_join_keys,
    plan_merge,
    aggregate_by_key,
    sector_city_map,
)
from panelcast.operators.panel import fill_gaps, month_array, collect_distinct_months
from panelcast.workspace import checkpoint

_KEY_TYPES = {"month": "date", "year": "int", "sector": "string", "city": "string"}

# 2 ** 15 HyperLogLog registers give distinct counts a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def _sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` with an optional filter, returning zero instead of null if no rows match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def _all_not_null(names: Sequence[str]) -> Column:
    return reduce(and_, (column(name).isNotNull() for name in names))


def validate_series(
    df: DataFrame, series: Series, value_columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Per series: its rows, unreadable times, tied times and rows with a missing value.

    ``can_fit`` is false for a null key or an unreadable time; ``strict`` makes that an error.
    """
    validate_required_columns(df, [*series.columns, *value_columns])
    keys = [column(key) for key in series.keys]
    has_missing_value = reduce(
        or_, (nan_to_null(column(name)).isNull() for name in value_columns)
    )
    counts_by_time = (
        series.with_time(df)
        .groupBy(*keys, SORTABLE_TIME_COLUMN)
        .agg(
            F.count("*").alias("_rows"), F.count_if(has_missing_value).alias("_missing")
        )
    )
    has_null_time = F.col(SORTABLE_TIME_COLUMN).isNull()
    report = counts_by_time.groupBy(*keys).agg(
        _sum_or_zero("_rows").alias("n_rows"),
        _sum_or_zero("_rows", has_null_time).alias("null_times"),
        _sum_or_zero("_rows", ~has_null_time & (F.col("_rows") > 1)).alias("tied_rows"),
        _sum_or_zero("_missing").alias("missing_values"),
    )
    report = report.withColumn(
        "can_fit", _all_not_null(series.keys) & (F.col("null_times") == 0)
    )
    if (
        strict
        and (invalid_series := report.filter(~F.col("can_fit")).first()) is not None
    ):
        raise ValueError(
            f"not every series can be fitted, for example {invalid_series.asDict()}"
        )
    return report


def count_key_values(reports: DataFrame) -> DataFrame:
    """Return ``n_rows`` for each distinct month and, separately, for each distinct sector."""
    grouped = reports.groupingSets([["month"], ["sector"]], "month", "sector")
    return grouped.agg(F.count("*").alias("n_rows")).dropna(
        "all", subset=["month", "sector"]
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's duplicate join keys, which would fan out panel rows, with row counts."""

    def select_join_keys(name: str, df: DataFrame) -> DataFrame:
        join_keys = get_join_keys(df)
        key_columns = [
            F.col(key) if key in join_keys else F.lit(None).cast(data_type).alias(key)
            for key, data_type in _KEY_TYPES.items()
        ]
        return drop_null_keys(df, join_keys).select(
            F.lit(name).alias("table_name"), *key_columns
        )

    keys_df = union_by_name(
        select_join_keys(name, df) for name, df in tables.items() if get_join_keys(df)
    )
    return (
        keys_df.groupBy(keys_df.columns)
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )


def profile_merged_dataset(
    reports: DataFrame, side_tables: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Profile the result of a merge that keeps duplicate keys, without building it.

    Duplicate keys fan out, so the result can be far larger than its inputs. Instead, each side
    table is aggregated to a row count per key, and a cell's row count is the product of those.
    """
    row_count = F.count("*").alias("_rows")
    zero_count = F.count_if(F.col("amount") == 0).alias("_zeros")
    null_count = F.count_if(F.col("amount").isNull()).alias("_nulls")
    report_counts = reports.groupBy("month", "sector").agg(
        row_count, zero_count, null_count
    )
    grid = fill_gaps(report_counts, collect_distinct_months(reports)).fillna(
        {"_rows": 1, "_zeros": 1}
    )

    plan = plan_merge(["month", "sector", "year", target], side_tables)
    merged = grid.withColumns({"year": F.year("month"), "_copies": F.lit(1)})
    for join in plan.joins:
        group_keys = [*join.keys, "city"] if join.brings_city else join.keys
        match_counts = aggregate_by_key(
            drop_null_keys(join.table, join.keys),
            group_keys,
            F.count("*").alias("_matches"),
        )
        merged = (
            merged.join(match_counts, join.keys, "left")
            .withColumn("_copies", F.col("_copies") * F.coalesce("_matches", F.lit(1)))
            .drop("_matches")
        )
    fanout = F.col("_copies")
    cell_counts = merged.groupBy("month", "sector").agg(
        *(
            F.sum(F.col(name) * fanout).alias(name)
            for name in ("_rows", "_zeros", "_nulls")
        )
    )
    return cell_counts.agg(
        _sum_or_zero("_rows").alias("n_rows"),
        F.lit(len(plan.header)).alias("n_columns"),
        F.lit(target).alias("target"),
        _sum_or_zero("_nulls").alias("null_targets"),
        _sum_or_zero("_zeros").alias("zero_targets"),
        F.count_distinct("month").alias("n_months"),
        F.count_distinct("sector").alias("n_sectors"),
        F.count_if(F.col("_rows") > 1).alias("repeated_cells"),
        F.coalesce(F.max("_rows"), F.lit(0)).alias("max_cell_rows"),
    )


def profile_training_table(df: DataFrame, target: str) -> DataFrame:
    """Count the rows, columns, null targets and duplicate cells of an existing training table."""
    null_count = F.count_if(column(target).isNull()).alias("_nulls")
    cell_counts = df.groupBy("month", "sector").agg(
        F.count("*").alias("_rows"), null_count
    )
    return cell_counts.agg(
        _sum_or_zero("_rows").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.lit(target).alias("target"),
        _sum_or_zero("_nulls").alias("null_targets"),
        F.count_if(F.col("_rows") > 1).alias("repeated_cells"),
    )


def compute_join_coverage(
    reports: DataFrame, side_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null-key rows, unmatched rows and covered panel cells for each side table.

    The panel is a full grid, so a key's coverage is its month count times its sector count, and
    the grid itself is never built.
    """
    months = collect_distinct_months(reports)
    sectors = checkpoint(reports.select("sector").distinct()).dropna()
    n_sectors = sectors.count()
    bridge = sector_city_map(side_tables.values())
    if bridge is None:
        bridge = sectors.withColumn("city", F.lit("")).limit(0)
    bridge = bridge.join(sectors, "sector", "left_semi")

    def compute_table_coverage(name: str, side_df: DataFrame) -> DataFrame:
        keys = get_join_keys(side_df)
        key_counts = aggregate_by_key(side_df, keys, F.count("*").alias("_rows"))
        if "sector" in keys:
            key_counts = key_counts.join(
                sectors.withColumn("_sectors", F.lit(1)), "sector", "left"
            )
        elif "city" in keys:
            key_counts = key_counts.join(
                _count_sectors_per_city(bridge, key_counts), "city", "left"
            )
        else:
            key_counts = key_counts.withColumn(
                "_sectors", F.lit(n_sectors or None).cast("bigint")
            )
        n_months = _count_matched_months(keys, months)
        has_key = _all_not_null(keys)
        is_matched = F.col("_sectors").isNotNull() & (n_months > 0)
        return key_counts.agg(
            F.lit(name).alias("table_name"),
            _sum_or_zero("_rows").alias("n_rows"),
            _sum_or_zero("_rows", ~has_key).alias("null_key_rows"),
            _sum_or_zero("_rows", has_key & ~is_matched).alias("unmatched_rows"),
            F.lit(len(months) * n_sectors).cast("bigint").alias("n_cells"),
            _sum_or_zero(F.col("_sectors") * n_months, has_key).alias("covered_cells"),
        )

    return union_by_name(
        compute_table_coverage(name, df)
        for name, df in side_tables.items()
        if get_join_keys(df)
    )


def _count_matched_months(keys: Sequence[str], months: Sequence[date]) -> Column:
    """Count the panel months matched by a side table row's join key."""
    calendar = month_array(months)
    if "month" in keys:
        return F.array_contains(calendar, F.col("month")).cast("int")
    if "year" in keys:
        return F.size(F.filter(calendar, lambda month: F.year(month) == F.col("year")))
    return F.lit(len(months))


def _count_sectors_per_city(bridge: DataFrame, cities: DataFrame) -> DataFrame:
    """Count sectors for each of ``cities`` in the bridge; a shared sector counts only once."""
    matched_pairs = bridge.join(cities, "city", "left_semi")
    attributed = matched_pairs.groupBy("sector").agg(
        F.min("city").alias("city"), F.lit(1).alias("_credit")
    )
    return (
        union_by_name([matched_pairs, attributed])
        .groupBy("city")
        .agg(_sum_or_zero("_credit").alias("_sectors"))
    )


def estimate_panel_size(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each fact table's rows and estimate its distinct months, sectors and reported cells."""

    def estimate_distinct_count(*keys: str) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(_all_not_null(keys), F.xxhash64(*keys)), _SKETCH_BITS
        )
        return F.hll_sketch_estimate(sketch)

    estimates = union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            estimate_distinct_count("month").alias("est_months"),
            estimate_distinct_count("sector").alias("est_sectors"),
            estimate_distinct_count("month", "sector").alias("est_cells"),
        )
        for name, df in tables.items()
    )
    return estimates.withColumn("est_grid", F.col("est_months") * F.col("est_sectors"))
