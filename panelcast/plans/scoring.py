"""Jobs over the ``scoring_rows`` batch table and the ``scoring_requests`` request log.

Prediction jobs take the path of a saved forecaster as ``model``. If it is omitted, they first
fit and save a forecaster on the full panel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.ml.forecaster import LABEL, STANDARD_RECIPE, Forecaster
from panelcast.ml.linear import LeastSquares
from panelcast.ml.trees import Boosting
from panelcast.operators.panel import build_panel_tail
from panelcast.plans.inputs import read_reports
from panelcast.plans.panel import series_panel
from panelcast.scoring import batches, downloads, jobs, requests
from panelcast.sources.tables import read_table, table_path
from panelcast.workspace import new_scratch_path

_FEATURES = STANDARD_RECIPE.feature_names


def _fit_and_save_forecaster(
    panel_df: DataFrame, learner: LeastSquares | Boosting
) -> str:
    """Fit a forecaster on a panel, save it to the shared scratch directory and return its path."""
    model_path = new_scratch_path(panel_df.sparkSession, "forecaster")
    Forecaster.fit(panel_df, learner).save(model_path)
    return model_path


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed JSON requests into one row per record."""
    return requests.explode_request_records(
        requests.decode_json_requests(_read_request_log(spark, data_dir))
    )


def csv_upload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse readable CSV uploads into one row per record, regardless of column order."""
    return requests.explode_request_records(
        requests.decode_csv_uploads(_read_request_log(spark, data_dir))
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status: ``ok`` or its first validation error."""
    decoded_df = requests.decode_requests(_read_request_log(spark, data_dir))
    n_rows = F.array_size("records").cast("bigint").alias("n_rows")
    return requests.validate(decoded_df).select("request_id", "kind", "status", n_rows)


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's input row count, number of rows to predict and acceptance flag."""
    prepared_df = batches.prepare_rows(read_table(spark, data_dir, "scoring_rows"))
    return batches.summarize_batches(prepared_df).drop("reason")


def features_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for all rows of accepted batches, using the latest panel rows as history."""
    history_df = build_panel_tail(
        read_reports(spark, data_dir), STANDARD_RECIPE.rows_behind
    )
    prepared_df = batches.prepare_rows(read_table(spark, data_dir, "scoring_rows"))
    features_df = batches.add_batch_features(
        batches.filter_accepted_batches(prepared_df), history_df, STANDARD_RECIPE
    )
    return features_df.select("row_id", "batch_id", "sector", "year_month", *_FEATURES)


def score_batch(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score and write all rows of the accepted batches, and return those with a missing amount."""
    scored_df = batches.score_table(
        spark,
        model
        or _fit_and_save_forecaster(series_panel(spark, data_dir), LeastSquares()),
        table_path(data_dir, "scoring_rows"),
        output or new_scratch_path(spark, "scored-batches"),
    )
    return scored_df.filter("to_predict").select(
        "row_id", "batch_id", "sector", "year_month", "prediction"
    )


def prediction_preview(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return the first ten predictions of each batch, ordered by sector and month."""
    if model is None:
        forecaster = Forecaster.fit(series_panel(spark, data_dir), LeastSquares())
    else:
        forecaster = Forecaster.load(spark, model)
    scored_df = batches.score_rows(
        read_table(spark, data_dir, "scoring_rows"), forecaster
    )
    return batches.preview_predictions(scored_df).select(
        "batch_id", "position", "row_id", "sector", "year_month", "prediction"
    )


def score_json_requests(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score JSON request records with a missing amount, using gradient-boosted trees by default."""
    predictions_df = jobs.score_json_requests(
        _read_request_log(spark, data_dir),
        model or _fit_and_save_forecaster(series_panel(spark, data_dir), Boosting()),
        output or new_scratch_path(spark, "scored-requests"),
    )
    return predictions_df.select(
        "request_id", "record_no", "sector", "year_month", *_FEATURES, "prediction"
    )


def score_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score and write every row of the CSV uploads, using gradient-boosted trees by default."""
    scored_df = jobs.score_csv_uploads(
        _read_request_log(spark, data_dir),
        model or _fit_and_save_forecaster(series_panel(spark, data_dir), Boosting()),
        output or new_scratch_path(spark, "scored-uploads"),
    )
    input_cols = ["sector", "year_month", LABEL, "to_predict"]
    return scored_df.select(
        "request_id", "record_no", "position", *input_cols, *_FEATURES, "prediction"
    )


def scored_upload_downloads(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each CSV upload with its original columns and predictions, then read back all cells."""
    output = output or new_scratch_path(spark, "downloads")
    model = model or _fit_and_save_forecaster(
        series_panel(spark, data_dir), LeastSquares()
    )
    jobs.score_csv_uploads(_read_request_log(spark, data_dir), model, output)
    return downloads.cells(downloads.read_downloads(spark, output))


def json_responses(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write a response for each JSON request: row counts and sorted predictions, or an error."""
    return jobs.answer_json_requests(
        _read_request_log(spark, data_dir),
        model
        or _fit_and_save_forecaster(series_panel(spark, data_dir), LeastSquares()),
        output or new_scratch_path(spark, "responses"),
    )
