"""Batch jobs that score a request log with a saved forecaster.

Each job loads the model once and writes ``outcomes`` alongside its results: the row counts or
rejection reason for every request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.ml.forecaster import LABEL, Forecaster
from panelcast.scoring import requests
from panelcast.scoring.batches import (
    SECTOR,
    YEAR_MONTH,
    position_in_batch,
    preview_predictions,
)
from panelcast.scoring.downloads import write_downloads
from panelcast.sources.sinks import write_json
from panelcast.workspace import checkpoint, materialize


def _validate_and_score(
    decoded: DataFrame, model_path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``outcomes`` and return the validated requests and their scored records."""
    forecaster = Forecaster.load(decoded.sparkSession, model_path)
    validated = materialize(requests.validate(decoded), "requests")
    write_json(validated.select(*requests.OUTCOME_COLUMNS), f"{output}/outcomes")
    return validated, requests.score_requests(validated, forecaster)


def score_json_requests(
    request_log: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Write ``predictions`` for the JSON records without an amount; return them with features."""
    _, scored = _validate_and_score(
        requests.decode_json_requests(request_log), model_path, output
    )
    predicted = checkpoint(
        scored.filter("to_predict").drop("month", LABEL, "to_predict")
    )
    results = predicted.select(
        "request_id", "record_no", SECTOR, YEAR_MONTH, "prediction"
    )
    write_json(results, f"{output}/predictions")
    return predicted


def answer_json_requests(
    request_log: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Write ``responses``, one JSON line per JSON request, and return them."""
    validated, scored = _validate_and_score(
        requests.decode_json_requests(request_log), model_path, output
    )
    responses = checkpoint(requests.responses(validated, scored))
    line = F.format_string('{"request_id":%d,"response":%s}', "request_id", "response")
    responses.select(line).write.mode("overwrite").text(f"{output}/responses")
    return responses


def score_csv_uploads(
    request_log: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Write every upload with its original columns and predictions, plus a ``preview`` of each.

    See :mod:`panelcast.scoring.downloads` for the file layout. Returns the scored rows with features.
    """
    decoded = requests.decode_csv_uploads(request_log, keep_fields=True)
    validated, scored = _validate_and_score(decoded, model_path, output)
    position = position_in_batch("request_id", "record_no")
    scored = materialize(scored.withColumn("position", position), "scored-records")
    write_downloads(validated.filter(F.col("status") == "ok"), scored, output)
    preview = preview_predictions(scored, "request_id", "record_no")
    preview_columns = ["request_id", "position", SECTOR, YEAR_MONTH, "prediction"]
    write_json(preview.select(preview_columns), f"{output}/preview")
    return scored.drop("month", "fields")
