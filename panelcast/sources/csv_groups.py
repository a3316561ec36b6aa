"""Partitioned CSV for many tables with different headers, written and read in one job each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import union_by_name
from panelcast.sources import files, mounted_groups
from panelcast.sources.csv_text import csv_line, decode_csv, explode_records
from panelcast.sources.tables import create_small_dataframe
from panelcast.workspace import materialize

# Keep files small, because each one is decoded as a single value on read.
DEFAULT_FILE_BYTES = 8 << 20


def write_csv_groups(
    headers: DataFrame,
    records: DataFrame,
    key: str,
    sort_columns: Sequence[str],
    path: str,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Write ``KEY=.../part=N`` files, each with its group's header, overwriting existing output.

    Args:
        headers: Each group's ``key`` and ``header``.
        records: Each record's ``key`` and ``fields``, the ``sort_columns`` that order it within its
            file, and a ``unit`` hash. Records with the same ``unit`` go to the same file.

    Returns:
        Each ``key`` with its number of ``parts``. A record's part is ``unit`` modulo that number,
        so large groups are written in parallel.
    """
    lines = records.select(
        key, "unit", *sort_columns, csv_line(F.col("fields")).alias("line")
    )
    lines = materialize(lines, "csv-lines")
    sizes = lines.groupBy(key).agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
    num_parts = F.coalesce(F.ceil(F.col("bytes") / target_file_bytes), F.lit(1)).alias(
        "parts"
    )
    groups = headers.join(sizes, key, "left").select(key, "header", "bytes", num_parts)
    groups = materialize(groups, "csv-groups")

    all_part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    header_lines = groups.select(
        key, all_part_ids, csv_line(F.col("header")).alias("line")
    )
    part_id = F.pmod("unit", "parts")
    data_lines = lines.join(groups.select(key, "parts"), key).withColumn(
        "part", part_id
    )
    num_partitions = max(
        records.sparkSession.sparkContext.defaultParallelism,
        int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Header lines sort first because their sort columns are null.
    partitioned = union_by_name([header_lines, data_lines]).repartition(
        num_partitions, key, "part"
    )
    sorted_lines = partitioned.sortWithinPartitions(key, "part", *sort_columns).select(
        key, "part", "line"
    )
    if mounted_groups.is_mounted(records.sparkSession, path):
        index = groups.select(
            key, all_part_ids, (F.col("bytes") / F.col("parts")).alias("bytes")
        )
        mounted_groups.write_text_files(index, sorted_lines, key, path)
    else:
        sorted_lines.write.mode("overwrite").partitionBy(key, "part").text(path)
    return groups.select(key, "parts")


def read_csv_groups(
    spark: SparkSession, path: str, key: str, partition_filter: Column | None = None
) -> DataFrame:
    """Read each record's ``key`` and ``part`` (both as strings), ``header`` and ``fields``.

    Args:
        partition_filter: A predicate on ``key`` and ``part`` that selects the files to read.
            Defaults to all files.
    """
    texts = _read_texts(
        spark, path, key, F.lit(True) if partition_filter is None else partition_filter
    )
    documents = decode_csv(texts, F.col("value")).drop("value")
    return explode_records(documents).drop("record_no")


def _read_texts(
    spark: SparkSession, path: str, key: str, partition_filter: Column
) -> DataFrame:
    if mounted_groups.is_mounted(spark, path):
        indexed_texts = mounted_groups.read_text_files(
            spark, path, key, partition_filter
        )
        if indexed_texts is not None:
            return indexed_texts
    schema = f"value string, {key} string, part string"
    if any(name.startswith(f"{key}=") for name in files.list_names(spark, path)):
        return (
            spark.read.schema(schema)
            .text(path, wholetext=True)
            .filter(partition_filter)
        )
    return create_small_dataframe(spark, [], schema)
