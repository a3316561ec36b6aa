"""Jobs that incrementally refresh stored results.

The streaming jobs process any new files in their source table and then stop. Rerunning a job
with the same ``output`` resumes from its checkpoint.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.ml.forecaster import Forecaster
from panelcast.ml.linear import LeastSquares
from panelcast.operators.features import Recipe
from panelcast.plans.features import (
    HOLDOUT_START,
    PRICE_FEATURE_SPEC,
    SECTOR_DEAL_SERIES,
)
from panelcast.plans.inputs import read_reports
from panelcast.plans.panel import series_panel
from panelcast.sources import files
from panelcast.sources.tables import MAIN_TABLE, read_table_stream
from panelcast.streaming.feature_store import FeatureStore
from panelcast.streaming.reports import AmountUpsertJob, ForecastRefreshJob
from panelcast.streaming.requests import RequestScoringJob, RequestTotalsJob
from panelcast.streaming.series import SeriesFeaturesJob, SeriesHistoryJob
from panelcast.workspace import new_scratch_path


def _ensure_stream_model(
    spark: SparkSession, data_dir: str, output: str, until: date = date.max
) -> str:
    """Return the path of the stream's linear forecaster, fitting and saving it on the first run."""
    pointer_path = f"{output}/model.json"
    if not files.exists(spark, pointer_path):
        model_name = f"model-{uuid.uuid4().hex}"
        train_df = series_panel(spark, data_dir).filter(F.col("month") < until)
        Forecaster.fit(train_df, LeastSquares()).save(f"{output}/{model_name}")
        files.write_document(spark, pointer_path, model_name)
    return f"{output}/{files.read_json_document(spark, pointer_path)}"


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Seed the feature store with reports before ``cutoff``, merge the rest and flag new rows."""
    reports_df = read_reports(spark, data_dir)
    is_before_cutoff = (F.col("reported_at") < cutoff).eqNullSafe(True)
    store = FeatureStore(spark, output or new_scratch_path(spark, "feature-store"))
    store.merge(reports_df.filter(is_before_cutoff))
    store.merge(reports_df.filter(~is_before_cutoff))
    return store.read(since=0)


def stream_panel_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new reports and return the latest amount for each reported month and sector."""
    reports_stream = read_table_stream(spark, data_dir, MAIN_TABLE)
    return AmountUpsertJob(
        reports_stream, output or new_scratch_path(spark, "amounts")
    ).catch_up()


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Refresh each sector's next-month forecast, using the pre-holdout linear model by default."""
    output = output or new_scratch_path(spark, "forecasts")
    model = model or _ensure_stream_model(spark, data_dir, output, until=HOLDOUT_START)
    return ForecastRefreshJob(
        read_table_stream(spark, data_dir, MAIN_TABLE), output, model
    ).catch_up()


def stream_history_tail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest six deals per sector, the lookback required by the price features."""
    output = output or new_scratch_path(spark, "tails")
    deals_stream = read_table_stream(spark, data_dir, "resale_deals")
    history_df = SeriesHistoryJob(
        deals_stream, output, SECTOR_DEAL_SERIES, PRICE_FEATURE_SPEC
    ).catch_up()
    return history_df.select("sector_id", "steps_back", "row_id", "date", "deal_price")


def stream_lag_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each deal's lag-1 price and 3-deal rolling mean, corrected for late-arriving data."""
    output = output or new_scratch_path(spark, "lags")
    deals_stream = read_table_stream(spark, data_dir, "resale_deals")
    feature_spec = Recipe("deal_price", windows=3)
    features_df = SeriesFeaturesJob(
        deals_stream, output, SECTOR_DEAL_SERIES, feature_spec
    ).catch_up()
    return features_df.select(
        "row_id", "sector_id", "date", *feature_spec.feature_names
    )


def score_stream(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score JSON and CSV requests as they arrive, using a linear model by default."""
    output = output or new_scratch_path(spark, "predictions")
    requests_stream = read_table_stream(spark, data_dir, "scoring_requests")
    return RequestScoringJob(
        requests_stream, output, model or _ensure_stream_model(spark, data_dir, output)
    ).catch_up()


def stream_request_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily scoring traffic by request kind and status."""
    requests_stream = read_table_stream(spark, data_dir, "scoring_requests")
    return RequestTotalsJob(
        requests_stream, output or new_scratch_path(spark, "traffic")
    ).catch_up()
