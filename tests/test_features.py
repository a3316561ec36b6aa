import random
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.functions.rolling import STATISTICS
from panelcast.operators.features import (
    LONG_WINDOW_THRESHOLD,
    Recipe,
    Series,
    add_features,
    drop_warmup,
    fill_zero,
    build_next_row_features,
)
from panelcast.operators.history import add_features_with_history, get_history_tail
from panelcast.operators.ordering import add_group_row_numbers, sort_with_position
from panelcast.operators.pieces import BORROWED, PIECE, GroupOrdering, find_split_points
from panelcast.operators.quality import validate_series
from panelcast.sources.tables import create_small_dataframe
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    session_settings,
)

SCHEMA = "id bigint, key string, time timestamp_ntz, y double"
UNCHUNKED_SERIES = Series("key", "time", tiebreak="id", piece_rows=None)
CHUNKED_SERIES = replace(UNCHUNKED_SERIES, piece_rows=50)


def make_edge_case_rows(count: int, seed: int = 1) -> list[tuple]:
    """Generate skewed series with a null key, tied timestamps and null, NaN and infinite values."""
    rng = random.Random(seed)
    keys = ["hot"] * 8 + [None] * 4 + ["warm"] * 2 + ["", "cold"]
    edge_values = [None, float("nan"), float("inf"), float("-inf"), 0.0, 2.5]
    return [
        (
            row_id,
            rng.choice(keys) if row_id % 50 else f"single {row_id}",
            datetime(2024, 1, 1) + timedelta(hours=rng.randrange(count // 4)),
            rng.choice(edge_values) if rng.random() < 0.15 else rng.uniform(-50, 100),
        )
        for row_id in range(count)
    ]


def compute_pandas_features(
    rows: list[tuple], spec: Recipe, ascending: bool = True
) -> list[tuple]:
    pdf = pd.DataFrame(rows, columns=["id", "key", "time", "y"])
    pdf = pdf.sort_values(["time", "id"], ascending=[ascending, True])
    result = []
    for _, series in pdf.groupby("key", dropna=False):
        shifted_values = series.y.where(np.isfinite(series.y)).shift(spec.shift)
        columns = [series.y.shift(lag) for lag in spec.lags]
        for length in spec.windows:
            window = shifted_values.rolling(
                length, length if spec.min_periods is None else spec.min_periods
            )
            columns += [window.agg(statistic) for statistic in spec.statistics]
        result += zip(
            series.id,
            *([None if np.isnan(v) else v for v in c.tolist()] for c in columns),
        )
    return result


def compute_spark_features(spark, rows, series, spec):
    features_df = add_features(
        create_small_dataframe(spark, rows, SCHEMA), series, spec
    )
    return features_df.drop("key", "time", "y")


@pytest.mark.parametrize(
    "recipe",
    [
        Recipe(
            "y",
            lags=(0, 1, 5, -2),
            windows=(3, 6),
            statistics=("mean", "std", "min", "max"),
        ),
        Recipe("y", lags=(), windows=8, statistics=STATISTICS, min_periods=4, shift=2),
        Recipe(
            "y",
            windows=(1, 4),
            statistics=("sum", "count", "median", "var"),
            min_periods=0,
            shift=0,
        ),
        Recipe(
            "y",
            windows=(3, LONG_WINDOW_THRESHOLD, LONG_WINDOW_THRESHOLD + 7),
            statistics=("mean", "std", "min", "max", "sum", "count"),
            min_periods=2,
            shift=3,
        ),
    ],
    ids=["defaults", "all statistics", "no minimum", "long windows"],
)
@pytest.mark.parametrize(
    "series",
    [UNCHUNKED_SERIES, CHUNKED_SERIES, replace(CHUNKED_SERIES, ascending=False)],
)
@pytest.mark.filterwarnings("ignore:All-NaN slice")
def test_features_match_pandas(spark, recipe, series):
    rows = make_edge_case_rows(12_000)
    expected = compute_pandas_features(rows, recipe, series.ascending)
    features_df = compute_spark_features(spark, rows, series, recipe)
    assert (PIECE in get_query_plan(features_df)) == (series is not UNCHUNKED_SERIES)
    assert_same_rows(features_df, expected, tolerance=1e-5)


@given(
    st.lists(st.integers(-4, 9), max_size=3),
    st.lists(st.integers(1, 9), min_size=1, max_size=2),
    st.integers(-3, 4),
    st.booleans(),
    st.integers(0, 99),
)
def test_chunked_features_match_unchunked(spark, lags, windows, shift, ascending, seed):
    spec = Recipe(
        "y", lags, windows, ("sum", "count"), min_periods=min(windows), shift=shift
    )
    rows = make_edge_case_rows(3000, seed)
    unchunked, chunked = (
        replace(series, ascending=ascending)
        for series in (UNCHUNKED_SERIES, CHUNKED_SERIES)
    )
    assert_same_rows(
        compute_spark_features(spark, rows, chunked, spec),
        compute_spark_features(spark, rows, unchunked, spec),
    )


def test_hot_key_is_split_when_all_timestamps_are_equal(spark):
    df = spark.range(90_000).select(
        "id", F.lit("hot").alias("key"), F.lit(0).alias("time")
    )
    split_points = find_split_points(
        df, GroupOrdering(["key"], "time", ["id"]), piece_rows=3000, behind=6
    )
    chunk_sizes = (
        split_points.assign(df)
        .groupBy(PIECE)
        .agg(F.count("*"), F.count_if(~F.col(BORROWED)))
        .collect()
    )
    assert sum(non_overlap_count for _, _, non_overlap_count in chunk_sizes) == 90_000
    assert max(size for _, size, _ in chunk_sizes) < 6000
    assert sum(size for _, size, _ in chunk_sizes) < 1.25 * 90_000


def test_chunking_preserves_exact_duplicates_without_tiebreak(spark):
    rows = [(0, *row[1:]) for row in make_edge_case_rows(1500)] * 3
    unchunked, chunked = (
        replace(series, tiebreak=()) for series in (UNCHUNKED_SERIES, CHUNKED_SERIES)
    )
    assert_same_rows(
        compute_spark_features(spark, rows, chunked, Recipe("y")),
        compute_spark_features(spark, rows, unchunked, Recipe("y")),
    )


@pytest.mark.parametrize("length", [5, LONG_WINDOW_THRESHOLD])
def test_constant_window_has_zero_variance_after_large_outlier(spark, length):
    values = [1e15, *[0.1] * (2 * length + 3)]
    rows = [(i, "a", datetime(2024, 1, 1), value) for i, value in enumerate(values)]
    for statistics, expected in [
        (("std", "sem"), (0.0, 0.0)),
        (("skew", "kurt"), (None, None)),
    ]:
        features_df = compute_spark_features(
            spark, rows, UNCHUNKED_SERIES, Recipe("y", (), length, statistics)
        )
        assert {
            row[1:] for row in collect_rows(features_df.where(F.col("id") > length))
        } == {expected}


def test_no_leakage_from_current_row_future_rows_or_other_series(spark):
    rows = sorted(make_edge_case_rows(400), key=lambda row: (row[2], row[0]))
    index = next(i for i, row in enumerate(rows) if i > 200 and row[1] == "hot")
    modified_rows = [*rows[:index], (*rows[index][:3], 1e6), *rows[index + 1 :]]
    spec = Recipe("y", lags=(1, 3), min_periods=1)
    before, after = (
        set(collect_rows(compute_spark_features(spark, r, UNCHUNKED_SERIES, spec)))
        for r in (rows, modified_rows)
    )
    affected_ids = [row[0] for row in rows[index + 1 :] if row[1] == "hot"][
        : spec.rows_behind
    ]
    assert {row[0] for row in before ^ after} == set(affected_ids)


def test_string_timestamps_sort_chronologically_and_are_returned_unchanged(spark):
    times = ["2024-9", "2024/9/15", "2024-09-15T08:00:00", "2024 Oct", "202411"]
    df = create_small_dataframe(
        spark,
        [("a", t, float(i)) for i, t in enumerate(times)],
        "k string, t string, y double",
    )
    features_df = add_features(df, Series("k", "t"), Recipe("y", windows=()))
    assert_same_rows(
        features_df.select("t", "y_lag1"), zip(times, [None, 0.0, 1.0, 2.0, 3.0])
    )


@pytest.mark.parametrize("known", [1, 4, 30])
def test_next_row_features_match_appended_row(spark, known):
    rows = [
        (i, "a", datetime(2024, 1, 1), row[3])
        for i, row in enumerate(make_edge_case_rows(31, seed=3))
    ]
    spec = Recipe(
        "y", lags=(1, 5), windows=(4, 20), statistics=STATISTICS, min_periods=3, shift=2
    )
    history_df = create_small_dataframe(
        spark, [([row[3] for row in rows[known - 1 :: -1]],)], "y array<double>"
    )
    next_row_df = history_df.select(
        F.lit(known), *build_next_row_features(spec, {"y": F.col("y")}).values()
    )
    assert_same_rows(
        next_row_df,
        compute_spark_features(spark, rows, UNCHUNKED_SERIES, spec).where(
            F.col("id") == known
        ),
    )
    with pytest.raises(ValueError, match="earlier rows"):
        build_next_row_features(Recipe("y", shift=0), {"y": F.col("y")})


def test_feature_names_and_window_bounds():
    spec = Recipe(("a", "b"), lags=(1, 3), windows=(6, 12), statistics="max", shift=2)
    assert spec.feature_names == [
        *("a_lag1", "a_lag3", "b_lag1", "b_lag3"),
        *(
            "a_rollmax6_s2_mp6",
            "a_rollmax12_s2_mp12",
            "b_rollmax6_s2_mp6",
            "b_rollmax12_s2_mp12",
        ),
    ]
    assert (spec.rows_behind, spec.rows_ahead) == (13, 0)


@pytest.mark.parametrize(
    "settings",
    [{"min_periods": -1}, {"min_periods": 4}, {"windows": 0}, {"statistics": "mode"}],
)
def test_rejects_invalid_feature_specs(settings):
    with pytest.raises(ValueError):
        Recipe("y", **settings)


def test_missing_feature_policies(spark):
    df = create_small_dataframe(
        spark, [(1, None), (2, float("nan")), (3, 0.0), (None, 4.0)], "id int, f double"
    )
    assert collect_rows(fill_zero(df, ["f"])) == [
        (1, 0.0),
        (2, 0.0),
        (3, 0.0),
        (None, 4.0),
    ]
    assert collect_rows(drop_warmup(df, ["f"])) == [(3, 0.0), (None, 4.0)]


@pytest.mark.parametrize(
    "series", [CHUNKED_SERIES, replace(CHUNKED_SERIES, ascending=False)]
)
def test_incremental_features_with_history_match_single_pass(spark, series):
    df = create_small_dataframe(spark, make_edge_case_rows(3000), SCHEMA)
    spec = Recipe("y", min_periods=1, shift=2)
    in_first_batch = (F.col("time") < datetime(2024, 1, 15).date()) == series.ascending
    history_df = get_history_tail(df.where(in_first_batch), series, spec)
    incremental_df = add_features_with_history(
        df.where(~in_first_batch), history_df, series, spec
    )
    assert_same_rows(
        incremental_df, add_features(df, series, spec).where(~in_first_batch)
    )


def test_history_does_not_leak_into_training_rows(spark):
    df = create_small_dataframe(spark, make_edge_case_rows(300), SCHEMA)
    spec = Recipe("y")
    recomputed_df = add_features_with_history(
        df, get_history_tail(df, UNCHUNKED_SERIES, spec), UNCHUNKED_SERIES, spec
    )
    assert_same_rows(recomputed_df, add_features(df, UNCHUNKED_SERIES, spec))


def test_two_stage_history_tail_matches_single_stage(spark):
    df = create_small_dataframe(spark, make_edge_case_rows(3000), SCHEMA)
    spec = Recipe("y")
    expected = collect_rows(get_history_tail(df, UNCHUNKED_SERIES, spec))
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert_same_rows(get_history_tail(df, UNCHUNKED_SERIES, spec), expected)


def test_validate_series_reports_missing_columns_and_supports_strict_mode(spark):
    df = create_small_dataframe(spark, make_edge_case_rows(100), SCHEMA)
    with pytest.raises(ValueError, match="key, y"):
        validate_series(df.drop("key", "y"), UNCHUNKED_SERIES, ["y"])
    with pytest.raises(ValueError, match="not every series"):
        validate_series(df, UNCHUNKED_SERIES, ["y"], strict=True)
    assert (
        validate_series(
            UNCHUNKED_SERIES.placeable(df), UNCHUNKED_SERIES, ["y"], strict=True
        ).count()
        > 0
    )


def test_positions_are_contiguous_across_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("value"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = sort_with_position(df, "value")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df) == [(value + 1, value) for value in range(5000)]
    assert sort_with_position(df.where("value < 0"), "value").count() == 0


def test_chunked_row_numbers_match_window_row_number(spark):
    df = create_small_dataframe(spark, make_edge_case_rows(4000), SCHEMA)
    ordering = GroupOrdering(["key"], "time", ["id"])
    numbered_df = add_group_row_numbers(df, ordering, "number", piece_rows=50)
    assert PIECE in get_query_plan(numbered_df)
    assert_same_rows(
        numbered_df, df.withColumn("number", F.row_number().over(ordering.window()))
    )


@pytest.mark.parametrize("long_series", [0, 1])
def test_partition_size_stays_bounded_on_large_input(spark, long_series):
    row_id = F.col("id")
    key = F.when(row_id % 10 < long_series, -1).otherwise(row_id % 9973)
    df = spark.range(4_000_000).select(key.alias("key"), "id", (row_id % 7).alias("y"))
    features_df = add_features(df, Series("key", "id"), Recipe("y", windows=(6, 500)))
    partition_sizes = (
        features_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert partition_sizes.sum() == 4_000_000
    assert partition_sizes.median() < 300_000
