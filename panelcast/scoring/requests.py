"""Decode, validate and score a request log.

The log has ``request_id``, ``received_at``, ``kind`` (json or csv) and ``body``. Each request is one
batch and arrives as a single row, so per-request work, such as sorting its records or building
its response, is bounded by the size of a row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import union_by_name, with_columns_evaluated_once
from panelcast.functions.dates import detect_month
from panelcast.functions.numbers import parse_number
from panelcast.ml.forecaster import LABEL, Forecaster
from panelcast.partitioning import estimate_size_bytes, repartition_if_small
from panelcast.scoring.batches import AMOUNT, SECTOR, YEAR_MONTH, add_batch_features
from panelcast.sources.csv_text import decode_csv, field_at
from panelcast.sources.json_text import decode_json, get_string_value, member_text
from panelcast.workspace import materialize

# Error message returned to the caller for each rejection status.
ERROR_MESSAGES = {
    "malformed": "the body is not a readable JSON envelope or CSV file",
    "missing_year_month": f"missing required column: {YEAR_MONTH}",
    "missing_sector": f"missing required column: {SECTOR}",
    "bad_rows": f"there are no rows, or a row lacks a sector or a readable {YEAR_MONTH}",
}

_METADATA_COLUMNS = ("request_id", "received_at", "kind")
_INPUT_COLUMNS = (YEAR_MONTH, SECTOR, AMOUNT)
# At or above this size, finding duplicate IDs first is cheaper than shuffling every request body.
LARGE_LOG_BYTES = 256 << 20

OUTCOME_COLUMNS = (*_METADATA_COLUMNS, "status", "n_rows_input", "n_rows_pred", "error")


def _build_record_struct(year_month: Column, sector: Column, amount: Column) -> Column:
    return F.struct(
        year_month.alias(YEAR_MONTH),
        sector.alias(SECTOR),
        parse_number(amount).alias(LABEL),
    )


def _build_content_struct(
    records: Column, has_column: Callable[[str], Column]
) -> Column:
    presence_flags = (
        has_column(name).alias(f"has_{name}") for name in (YEAR_MONTH, SECTOR)
    )
    return F.struct(records.alias("records"), *presence_flags)


def _with_json_content(requests: DataFrame) -> DataFrame:
    def parse_record(obj: Column) -> Column:
        keys = get_string_value(obj[YEAR_MONTH]), get_string_value(obj[SECTOR])
        return _build_record_struct(*keys, member_text(obj[AMOUNT]))

    content = _build_content_struct(
        F.transform("objects", parse_record),
        lambda name: F.exists("objects", lambda obj: obj[name].isNotNull()),
    )
    decoded = decode_json(
        requests, F.when(F.col("kind") == "json", F.col("body")), _INPUT_COLUMNS
    )
    return with_columns_evaluated_once(
        decoded, json=F.when(F.col("objects").isNotNull(), content)
    )


def _with_csv_content(requests: DataFrame, keep_fields: bool = False) -> DataFrame:
    positions = {
        name: F.array_position("header", name).cast("int") - 1
        for name in _INPUT_COLUMNS
    }

    def parse_record(fields: Column) -> Column:
        record = _build_record_struct(
            *(field_at(fields, positions[name]) for name in _INPUT_COLUMNS)
        )
        return record.withField("fields", fields) if keep_fields else record

    content = _build_content_struct(
        F.transform("records", parse_record), lambda name: positions[name] >= 0
    )
    decoded = decode_csv(requests, F.when(F.col("kind") == "csv", F.col("body")))
    return with_columns_evaluated_once(
        decoded, csv=F.when(F.col("header").isNotNull(), content)
    )


def _deduplicate_requests(request_log: DataFrame, kind: str | None = None) -> DataFrame:
    requests = (
        request_log if kind is None else request_log.filter(F.col("kind") == kind)
    )
    if estimate_size_bytes(requests) < LARGE_LOG_BYTES or not requests.inputFiles():
        return repartition_if_small(requests.dropDuplicates(["request_id"]))
    counts = requests.groupBy(F.col("request_id").alias("_repeated")).count()
    duplicate_ids = materialize(
        counts.filter("count > 1").drop("count"), "repeated-requests"
    )
    join_condition = F.col("request_id").eqNullSafe(F.col("_repeated"))
    deduplicated = requests.join(
        duplicate_ids, join_condition, "left_semi"
    ).dropDuplicates(["request_id"])
    return requests.join(duplicate_ids, join_condition, "left_anti").unionByName(
        deduplicated
    )


def decode_requests(request_log: DataFrame) -> DataFrame:
    """Deduplicate the log by ``request_id`` and decode each request body.

    ``records`` is null for a malformed body; otherwise each element has ``year_month``, ``sector``
    and ``amount``. ``has_year_month`` and ``has_sector`` indicate whether those columns were sent.
    """
    decoded = _with_csv_content(_with_json_content(_deduplicate_requests(request_log)))
    return decoded.withColumn("content", F.coalesce("json", "csv")).select(
        *_METADATA_COLUMNS, "content.*"
    )


def decode_json_requests(request_log: DataFrame) -> DataFrame:
    """Decode only the JSON requests. See :func:`decode_requests`."""
    return _with_json_content(_deduplicate_requests(request_log, "json")).select(
        *_METADATA_COLUMNS, "json.*"
    )


def decode_csv_uploads(request_log: DataFrame, keep_fields: bool = False) -> DataFrame:
    """Decode only the CSV uploads. See :func:`decode_requests`.

    Args:
        keep_fields: Also keep each upload's ``header`` and each record's raw ``fields``.
    """
    decoded = _with_csv_content(_deduplicate_requests(request_log, "csv"), keep_fields)
    return decoded.select(*_METADATA_COLUMNS, "csv.*", *["header"] * keep_fields)


def validate(decoded: DataFrame) -> DataFrame:
    """Add ``status`` and ``error`` to each request, plus row counts for valid requests."""
    records = F.col("records")
    has_invalid_record = F.exists(
        records, lambda r: r[SECTOR].isNull() | detect_month(r[YEAR_MONTH]).isNull()
    )
    with_status = with_columns_evaluated_once(
        decoded,
        status=F.when(records.isNull(), "malformed")
        .when(~F.col("has_year_month"), "missing_year_month")
        .when(~F.col("has_sector"), "missing_sector")
        .when((F.array_size(records) == 0) | has_invalid_record, "bad_rows")
        .otherwise("ok"),
    )
    status = F.col("status")
    to_predict = F.filter(records, lambda record: record[LABEL].isNull())
    return with_status.withColumns(
        {
            "n_rows_input": F.when(
                status == "ok", F.array_size(records).cast("bigint")
            ),
            "n_rows_pred": F.when(
                status == "ok", F.array_size(to_predict).cast("bigint")
            ),
            "error": F.coalesce(
                *(
                    F.when(status == name, message)
                    for name, message in ERROR_MESSAGES.items()
                )
            ),
        }
    )


def explode_request_records(decoded: DataFrame) -> DataFrame:
    """Explode to one row per record, with a 1-based ``record_no`` within each request."""
    exploded = decoded.select(
        "request_id", F.posexplode("records").alias("at", "record")
    )
    return exploded.select(
        "request_id", (F.col("at") + 1).alias("record_no"), "record.*"
    )


def score_requests(validated: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Return valid requests' records with ``month``, ``to_predict``, features and a prediction."""
    records = explode_request_records(
        validated.filter(F.col("status") == "ok")
    ).withColumns(
        {"month": detect_month(F.col(YEAR_MONTH)), "to_predict": F.col(LABEL).isNull()}
    )
    features = add_batch_features(
        records,
        forecaster.history,
        forecaster.recipe,
        "request_id",
        "record_no",
        piece_rows=None,
    )
    return forecaster.regressor.predict(features)


def responses(validated: DataFrame, scored: DataFrame) -> DataFrame:
    """Build each request's JSON ``response``: its row counts and predictions, or its error."""
    entry = F.struct(SECTOR, "month", "record_no", YEAR_MONTH, "prediction").alias(
        "entry"
    )
    summary_columns = ["status", "n_rows_input", "n_rows_pred", "error"]
    entries = scored.filter("to_predict").select("request_id", entry)
    aggregated = (
        union_by_name([validated.select("request_id", *summary_columns), entries])
        .groupBy("request_id")
        .agg(
            *(F.max(name).alias(name) for name in summary_columns),
            F.collect_list("entry").alias("entries"),
        )
    )
    predictions = F.transform(
        F.sort_array("entries"), lambda entry: entry.dropFields("month", "record_no")
    )
    success_body = F.struct(
        "n_rows_input", "n_rows_pred", predictions.alias("predictions")
    )
    error_body = F.struct("error")
    response = F.when(F.col("status") == "ok", F.to_json(success_body)).otherwise(
        F.to_json(error_body)
    )
    return aggregated.withColumn("response", response).drop("error", "entries")
