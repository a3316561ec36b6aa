"""Jobs over ``csv_files``, which has one row per file in the folders delivered by local offices."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from panelcast.ml.local_models import forecast_folders
from panelcast.operators import deliveries, folder_output
from panelcast.operators.folder_tables import merge_folders
from panelcast.sources.csv_files import MAIN_FILE
from panelcast.sources.tables import read_table
from panelcast.workspace import new_scratch_path

# Obsolete files that are still included in deliveries.
EXCLUDED_FILES = ("old_prices.csv",)


def _read_decoded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.decode_csv_files(
        read_table(spark, data_dir, "csv_files"), exclude=EXCLUDED_FILES
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all readable files, converting missing-value tokens to null."""
    return deliveries.cells(_read_decoded_files(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each readable file."""
    return deliveries.infer_column_types(_read_decoded_files(spark, data_dir))


def csv_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in a folder as main, side, ignored, excluded or unreadable."""
    return deliveries.build_file_catalogue(_read_decoded_files(spark, data_dir)).select(
        "file_id",
        "folder",
        "file_name",
        "role",
        "stem",
        "n_columns",
        "n_records",
        "merge_order",
    )


def select_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each main file's month, sector and target columns, or report what is missing."""
    return deliveries.resolve_main_file_columns(
        _read_decoded_files(spark, data_dir)
    ).drop("file_id")


def canonicalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's canonical month, year, sector and city, resolving column aliases."""
    return deliveries.extract_canonical_keys(_read_decoded_files(spark, data_dir))


def month_format_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the format, if any, that matches all month values in each file."""
    return deliveries.infer_month_formats(_read_decoded_files(spark, data_dir))


def side_file_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grain at which each side file joins its folder's panel, or why it is skipped."""
    return deliveries.infer_side_grains(
        deliveries.build_file_catalogue(_read_decoded_files(spark, data_dir))
    ).select(
        "file_id",
        "folder",
        "stem",
        "merge_order",
        "grain",
        "feeds_bridge",
        "skip_reason",
    )


def build_folder_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write a training table per folder, and report its shape or failure reason."""
    tables = merge_folders(
        read_table(spark, data_dir, "csv_files"), exclude=EXCLUDED_FILES
    )
    return folder_output.write_folder_tables(
        tables, output or new_scratch_path(spark, "folder-tables")
    )


def export_folder_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    main_file: str = MAIN_FILE,
    exclude: Collection[str] = EXCLUDED_FILES,
    month_format: str | None = None,
) -> DataFrame:
    """Export each folder's training table to CSV, then read back its values and their types."""
    output = output or new_scratch_path(spark, "folder-tables")
    files_df = read_table(spark, data_dir, "csv_files")
    tables = merge_folders(files_df, main_file, exclude, month_format)
    folder_output.write_folder_tables(tables, output)
    folder_output.export_folder_tables(spark, output)
    return folder_output.read_exported_cells(spark, output)


def folder_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, evaluate and save a linear forecaster per folder, and forecast the next month."""
    files_df = read_table(spark, data_dir, "csv_files")
    return forecast_folders(
        files_df, output or new_scratch_path(spark, "folder-forecasts")
    )
