"""Test job behavior on empty tables and with insufficient history."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from panelcast.plans import deliveries, features, forecasting, panel, refresh, scoring
from panelcast.sources.tables import (
    MAIN_TABLE,
    STREAM_SCHEMAS,
    create_small_dataframe,
    table_path,
)
from tests.odd_tables import TABLES
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(table_path(data_dir, name))
        pq.write_table(table.slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def three_months(spark, tmp_path_factory) -> str:
    """Write a single-sector dataset with amounts 10, 20 and 30, all in the holdout period."""
    folder = str(tmp_path_factory.mktemp("short"))
    rows = [
        (f"2024-{month}", "a", None, None, f"{month}0", None) for month in (1, 2, 3)
    ]
    reports_df = create_small_dataframe(spark, rows, STREAM_SCHEMAS[MAIN_TABLE])
    reports_df.write.parquet(table_path(folder, MAIN_TABLE))
    return folder


@pytest.mark.parametrize(
    "job",
    [
        deliveries.build_folder_tables,
        deliveries.export_folder_tables,
        deliveries.folder_forecasts,
        panel.build_training_table,
        panel.sort_panel,
        features.fit_transform_features,
        scoring.features_with_history,
        refresh.incremental_feature_refresh,
        refresh.stream_lag_features,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        features.drop_warmup,
        forecasting.linear_forecast,
        forecasting.time_series_split,
        forecasting.cross_validate,
    ],
)
def test_insufficient_history_produces_empty_results(spark, three_months, job):
    assert job(spark, three_months).collect() == []


def test_backtest_starts_at_second_month(spark, three_months):
    assert_same_rows(
        forecasting.walk_forward_backtest(spark, three_months),
        [
            (date(2024, 2, 1), "a", 20.0, 1, 10.0),
            (date(2024, 3, 1), "a", 30.0, 2, 30.0),
        ],
    )


def test_forecast_zero_fills_features_with_insufficient_history(spark, three_months):
    assert_same_rows(
        forecasting.recursive_forecast(spark, three_months, horizon=2),
        [("a", 1, date(2024, 4, 1), 40.0), ("a", 2, date(2024, 5, 1), 50.0)],
    )
    assert_same_rows(
        forecasting.next_month_forecast(spark, three_months).drop("prediction"),
        [("a", date(2024, 4, 1), 30.0, 10.0, 20.0, None)],
    )
