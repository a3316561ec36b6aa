"""CSV downloads of scored uploads: each record's original columns plus a prediction.

Uploads with the same header are written to the same ``scored/layout=...`` partition, where two
leading columns hold each record's request ID and position. The ``index`` table maps each request
to its file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.csv_groups import read_csv_groups, write_csv_groups
from panelcast.sources.csv_text import csv_line, field_at
from panelcast.sources.sinks import write_parquet

_RECORD_KEYS = ("request_id", "position")
_PREDICTION = "prediction"


def write_downloads(uploads: DataFrame, scored: DataFrame, output: str) -> None:
    """Write the download files and their index, overwriting existing output.

    Args:
        uploads: The ``request_id`` and ``header`` of each accepted upload.
        scored: Their records, with ``position``, ``fields`` and ``prediction``. The prediction
            overwrites the leftmost uploaded column of that name, or is appended if there is none.
    """
    header = F.col("header")
    header_if_complete = F.when(F.array_contains(header, _PREDICTION), header)
    uploads = uploads.select(
        "request_id",
        header_if_complete.otherwise(F.array_append(header, _PREDICTION)).alias(
            "header"
        ),
    ).withColumns(
        {"layout": F.sha2(csv_line(header), 224), "unit": F.xxhash64("request_id")}
    )

    def get_output_field(_: Column, idx: Column) -> Column:
        is_prediction = idx + 1 == F.array_position(header, _PREDICTION)
        prediction = F.col(_PREDICTION).cast("string")
        return F.when(is_prediction, prediction).otherwise(F.get("fields", idx))

    key_fields = F.array(*(F.col(name).cast("string") for name in _RECORD_KEYS))
    records = scored.join(uploads, "request_id").withColumn(
        "fields", F.concat(key_fields, F.transform(header, get_output_field))
    )
    headers = uploads.select(
        "layout", F.concat(F.lit(list(_RECORD_KEYS)), header).alias("header")
    )
    layouts = write_csv_groups(
        headers.distinct(), records, "layout", _RECORD_KEYS, f"{output}/scored"
    )
    part = F.pmod("unit", "parts").alias("part")
    index = uploads.join(layouts, "layout").select("request_id", "layout", part)
    write_parquet(index.sortWithinPartitions("request_id"), f"{output}/index")


def read_downloads(
    spark: SparkSession, output: str, partition_filter: Column | None = None
) -> DataFrame:
    """Read each record's ``request_id``, ``position``, and downloadable ``header`` and ``fields``.

    Args:
        partition_filter: A predicate on ``layout`` and ``part`` that selects the files to read.
    """

    def drop_record_keys(name: str) -> Column:
        return F.slice(name, len(_RECORD_KEYS) + 1, F.array_size(name))

    return read_csv_groups(
        spark, f"{output}/scored", "layout", partition_filter
    ).withColumns(
        {
            "request_id": F.col("fields")[0].cast("bigint"),
            "position": F.col("fields")[1].cast("int"),
            "header": drop_record_keys("header"),
            "fields": drop_record_keys("fields"),
        }
    )


def read_download_csv(spark: SparkSession, output: str, request_id: int) -> str:
    """Return the scored CSV text for one upload, reading only the file that contains it."""
    request_filter = F.col("request_id") == request_id
    entry = spark.read.parquet(f"{output}/index").filter(request_filter).first()
    if entry is None:
        raise ValueError(f"request {request_id} is not an accepted upload")
    partition_filter = (F.col("layout") == entry.layout) & (
        F.col("part") == str(entry.part)
    )
    records = read_downloads(spark, output, partition_filter).filter(request_filter)
    lines = sorted(
        records.select("position", *map(csv_line, ("header", "fields"))).collect()
    )
    return "".join(
        f"{line}\n" for line in (lines[0][1], *(fields for *_, fields in lines))
    )


def cells(records: DataFrame) -> DataFrame:
    """Unpivot to one row per record and column, with the uploaded ``value`` or the ``prediction``."""
    idx = F.col("at")
    is_prediction = idx + 1 == F.array_position("header", _PREDICTION)
    return records.select(
        "*", F.posexplode("header").alias("at", "column_name")
    ).select(
        *_RECORD_KEYS,
        (idx + 1).alias("column_no"),
        "column_name",
        F.when(~is_prediction, field_at(F.col("fields"), idx)).alias("value"),
        F.when(is_prediction, F.get("fields", idx).cast("double")).alias(_PREDICTION),
    )
