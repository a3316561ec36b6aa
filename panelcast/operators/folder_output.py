"""Write the merged tables of multiple folders and read individual tables back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.folder_columns import PANEL_KEYS
from panelcast.operators.folder_tables import FolderTables
from panelcast.parallel import run_concurrently
from panelcast.sources.csv_groups import (
    DEFAULT_FILE_BYTES,
    read_csv_groups,
    write_csv_groups,
)
from panelcast.sources.csv_text import cast_to_inferred_type, field_at
from panelcast.sources.sinks import write_json, write_parquet

_PANEL_COLUMNS = (*PANEL_KEYS, "target")


def write_folder_tables(tables: FolderTables, output: str) -> DataFrame:
    """Write ``tables``, ``folders`` and ``problems`` to ``output``; return a per-folder summary."""
    rows_df, folders_df, _ = run_concurrently(
        tables.rows.sparkSession,
        lambda: write_parquet(
            tables.rows.sortWithinPartitions("folder"), f"{output}/tables"
        ),
        lambda: write_parquet(tables.folders, f"{output}/folders"),
        lambda: write_json(tables.problems, f"{output}/problems"),
    )
    totals_df = rows_df.groupBy("folder").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.size("side_values") + len(_PANEL_COLUMNS)).alias("filled"),
        F.sum("target").alias("target_sum"),
    )
    is_valid = F.col("status") == "ok"
    n_rows = F.col("n_rows")
    n_columns = F.array_size("columns")
    return (
        folders_df.join(totals_df, "folder", "left")
        .fillna(0)
        .select(
            "folder",
            "status",
            F.when(is_valid, n_rows).alias("n_rows"),
            n_columns.alias("n_columns"),
            F.array_join("columns", ",").alias("header"),
            (n_rows * n_columns - F.col("filled")).alias("null_cells"),
            F.when(is_valid, F.col("target_sum")).alias("target_sum"),
        )
    )


def read_folder_table(spark: SparkSession, output: str, folder: str) -> DataFrame:
    """Read one folder's table with its own columns, cast to the types inferred from its files."""
    folder_filter = F.col("folder") == folder
    entry = spark.read.parquet(f"{output}/folders").filter(folder_filter).first()
    if entry is None or entry.status != "ok":
        raise ValueError(
            f"folder {folder} has no table: {entry.status if entry else 'unknown'}"
        )
    side_schema = list(zip(entry.columns, entry.types))[len(_PANEL_COLUMNS) :]
    side_values = [
        cast_to_inferred_type(F.col("side_values")[name], data_type)
        for name, data_type in side_schema
    ]
    rows_df = spark.read.parquet(f"{output}/tables").filter(folder_filter)
    return rows_df.select(*_PANEL_COLUMNS, *side_values).toDF(*entry.columns)


def export_folder_tables(
    spark: SparkSession, output: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> None:
    """Export the tables under ``output`` as CSV files in ``csv/folder=NAME``.

    Each file uses its folder's header. One directory per folder is convenient for users but
    expensive for the file system, so the export is a separate step.
    """
    folders_df = spark.read.parquet(f"{output}/folders").filter(F.col("status") == "ok")
    headers_df = folders_df.select("folder", F.col("columns").alias("header"))
    panel_fields = F.array(*(F.col(name).cast("string") for name in _PANEL_COLUMNS))
    side_names = F.slice("header", len(_PANEL_COLUMNS) + 1, F.array_size("header"))
    fields = F.concat(
        panel_fields, F.transform(side_names, lambda name: F.col("side_values")[name])
    )
    rows_df = spark.read.parquet(f"{output}/tables").join(headers_df, "folder")
    records_df = rows_df.withColumn("fields", fields).withColumn(
        "unit", F.xxhash64("fields")
    )
    write_csv_groups(
        headers_df,
        records_df,
        "folder",
        ("month", "sector"),
        f"{output}/csv",
        file_bytes,
    )


def read_exported_cells(spark: SparkSession, output: str) -> DataFrame:
    """Read the exported CSVs as one row per target or side value, with a value column per type."""
    types_df = spark.read.parquet(f"{output}/folders").select("folder", "types")
    records_df = read_csv_groups(spark, f"{output}/csv", "folder").join(
        types_df, "folder"
    )
    fields, index = F.col("fields"), F.col("at")
    cells_df = records_df.select("*", F.posexplode("types").alias("at", "column_type"))
    return cells_df.filter(index >= len(PANEL_KEYS)).select(
        "folder",
        fields[0].cast("date").alias("month"),
        fields[1].alias("sector"),
        (index + 1).alias("column_no"),
        F.get("header", index).alias("column_name"),
        "column_type",
        *(
            F.when(
                F.col("column_type") == t,
                cast_to_inferred_type(field_at(fields, index), t),
            ).alias(f"{t}_value")
            for t in ("bigint", "double", "string")
        ),
    )
