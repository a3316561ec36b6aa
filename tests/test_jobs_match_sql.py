"""Every job whose result SQL can state returns exactly that, on plain and on odd tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from panelcast.plans import (
    cleaning,
    cleaning_sql,
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    forecasting,
    forecasting_sql,
    panel,
    panel_sql,
    refresh,
    refresh_sql,
    scoring,
    scoring_sql,
)
from tests.support import assert_matches_sql

JOB_CASES = [
    (cleaning.month_detect, cleaning_sql.DETECTED_MONTHS),
    (cleaning.month_explicit, cleaning_sql.SLASHED_MONTHS),
    (cleaning.normalize_sector, cleaning_sql.NORMALIZED_SECTORS),
    (cleaning.normalize_year, cleaning_sql.NORMALIZED_YEARS),
    (cleaning.coerce_target, cleaning_sql.COERCED_TARGETS),
    (deliveries.csv_scan, deliveries_sql.FILE_CELLS),
    (deliveries.csv_schema_inference, deliveries_sql.COLUMN_TYPES),
    (deliveries.csv_directory_scan, deliveries_sql.FILE_CATALOGUE),
    (deliveries.select_target, deliveries_sql.MAIN_FILE_COLUMNS),
    (deliveries.canonicalize_keys, deliveries_sql.RECORD_KEYS),
    (deliveries.month_format_choice, deliveries_sql.MONTH_FORMATS_BY_FILE),
    (deliveries.side_file_grains, deliveries_sql.SIDE_FILE_GRAINS),
    (panel.key_domains, panel_sql.KEY_DOMAINS),
    (panel.panel_grid, panel_sql.GRID_CELLS),
    (panel.panel_densify, panel_sql.DENSE_PANEL),
    (panel.series_panel, panel_sql.SERIES_PANEL),
    (panel.sort_panel, panel_sql.SORTED_PANEL),
    (panel.sector_city_map, panel_sql.SECTOR_CITY_PAIRS),
    (panel.join_month_sector, panel_sql.PANEL_WITH_DEALS),
    (panel.join_month, panel_sql.PANEL_WITH_SEARCHES),
    (panel.join_year_sector, panel_sql.PANEL_WITH_PLANS),
    (panel.join_year, panel_sql.PANEL_WITH_INDEXES),
    (panel.join_sector_then_city, panel_sql.PANEL_WITH_PLACES_AND_CITIES),
    (panel.join_city_bridge, panel_sql.PANEL_WITH_BRIDGED_CITIES),
    (panel.build_training_table, panel_sql.TRAINING_TABLE),
    (panel.training_table_unique, panel_sql.UNIQUE_TRAINING_TABLE),
    (panel.dataset_health, panel_sql.TRAINING_TABLE_HEALTH),
    (panel.duplicate_key_report, panel_sql.DUPLICATE_KEYS),
    (panel.side_table_coverage, panel_sql.SIDE_TABLE_COVERAGE),
    (features.validate_series, features_sql.SERIES_CHECKS),
    (features.lag_features, features_sql.PRICE_LAGS),
    (features.rolling_mean, features_sql.ROLLING_MEANS),
    (features.rolling_std, features_sql.ROLLING_DEVIATIONS),
    (features.rolling_min_max, features_sql.ROLLING_EXTREMES),
    (features.rolling_sum_count, features_sql.ROLLING_TOTALS),
    (features.rolling_median_rank, features_sql.ROLLING_MEDIANS_AND_RANKS),
    (features.rolling_moments, features_sql.ROLLING_MOMENTS),
    (features.rolling_min_periods, features_sql.PARTLY_FILLED_WINDOWS),
    (features.descending_features, features_sql.REVERSED_PRICE_FEATURES),
    (features.feature_matrix, features_sql.FEATURE_MATRIX),
    (features.features_in_input_order, features_sql.FEATURES_BY_POSITION),
    (features.history_tail, features_sql.LAST_DEALS_BY_HOME_TYPE),
    (features.history_union, features_sql.LATER_DEALS_WITH_HISTORY),
    (features.fit_transform_features, features_sql.LATER_DEAL_FEATURES),
    (features.panel_features, features_sql.PANEL_FEATURES),
    (features.fill_zero, features_sql.ZERO_FILLED_FEATURES),
    (features.drop_warmup, features_sql.WARMED_UP_FEATURES),
    (features.rolling_shift, features_sql.SHIFTED_MEANS),
    (features.side_column_features, features_sql.SIDE_COLUMN_FEATURES),
    (features.order_panel_features, features_sql.ORDER_PANEL_FEATURES),
    (forecasting.linear_forecast, forecasting_sql.LINEAR_FORECASTS),
    (forecasting.staged_forecast, forecasting_sql.LINEAR_FORECASTS),
    (forecasting.forecast_metrics, forecasting_sql.FORECAST_SCORES),
    (forecasting.time_series_split, forecasting_sql.FOLD_MEMBERS),
    (forecasting.cross_validate, forecasting_sql.FOLD_SCORES),
    (forecasting.walk_forward_backtest, forecasting_sql.WALK_FORWARD_FORECASTS),
    (forecasting.recursive_forecast, forecasting_sql.YEAR_AHEAD_FORECASTS),
    (scoring.json_records_scan, scoring_sql.JSON_RECORDS),
    (scoring.csv_upload_scan, scoring_sql.UPLOADED_RECORDS),
    (scoring.validate_requests, scoring_sql.REQUEST_STATUSES),
    (scoring.prediction_counts, scoring_sql.BATCH_COUNTS),
    (scoring.features_with_history, scoring_sql.BATCH_FEATURES),
    (scoring.score_batch, scoring_sql.BATCH_PREDICTIONS),
    (scoring.prediction_preview, scoring_sql.BATCH_PREVIEWS),
    (refresh.incremental_feature_refresh, refresh_sql.REFRESHED_FEATURES),
    (refresh.stream_panel_upsert, refresh_sql.CURRENT_AMOUNTS),
    (refresh.stream_forecast_refresh, refresh_sql.CURRENT_FORECASTS),
    (refresh.stream_history_tail, refresh_sql.LAST_DEALS),
    (refresh.stream_lag_features, refresh_sql.CURRENT_PRICE_FEATURES),
    (refresh.score_stream, refresh_sql.REQUEST_PREDICTIONS),
    (refresh.stream_request_counts, refresh_sql.DAILY_TRAFFIC),
]


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir):
    """The results of the selected cases. Small jobs mostly wait, so several run side by side.

    Streams run one after another, because PySpark starts its first one without a lock.
    """
    folders = {"data_dir": data_dir, "odd_dir": odd_dir}

    def run(job, tables):
        return job(spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    batches = ThreadPoolExecutor(3)
    streams = ThreadPoolExecutor(1)
    started = {}
    for job, tables in ((case["job"], case["tables"]) for case in cases):
        pool = streams if job.__module__ == refresh.__name__ else batches
        started[job, tables] = pool.submit(run, job, tables)
    yield started
    for pool in (batches, streams):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "sql"), JOB_CASES, ids=[job.__name__ for job, _ in JOB_CASES]
)
def test_job_matches_its_sql(request, results, job, sql, tables):
    assert_matches_sql(
        results[job, tables].result(), sql, request.getfixturevalue(tables)
    )
