"""Jobs that return raw and cleaned values side by side to demonstrate each cleaning rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import dates, numbers, text
from panelcast.sources.tables import MAIN_TABLE, read_table


def month_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the main table's months, detecting the format of each value."""
    raw_col = F.col("month")
    return read_table(spark, data_dir, MAIN_TABLE).select(
        raw_col.alias("raw_month"), dates.detect_month(raw_col).alias("month")
    )


def month_explicit(
    spark: SparkSession, data_dir: str, month_format: str = "%Y/%m"
) -> DataFrame:
    """Parse the land transaction months using only the given format."""
    raw_col = F.col("month")
    return read_table(spark, data_dir, "land_transactions").select(
        raw_col.alias("raw_month"),
        dates.parse_month(raw_col, month_format).alias("month"),
    )


def normalize_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the main table's sectors to the canonical form used as a join key."""
    raw_col = F.col("sector")
    return read_table(spark, data_dir, MAIN_TABLE).select(
        raw_col.alias("raw_sector"), text.normalize_sector(raw_col).alias("sector")
    )


def normalize_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sector plan years as integers."""
    raw_col = F.col("stat_year")
    return read_table(spark, data_dir, "sector_plans").select(
        raw_col.alias("raw_year"), dates.normalize_year(raw_col).alias("year")
    )


def coerce_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the reported amounts to numbers and flag the ones that parsed successfully."""
    raw_col = F.col("amount_new_house_transactions")
    return read_table(spark, data_dir, MAIN_TABLE).select(
        raw_col.alias("raw_amount"),
        numbers.coerce_target(raw_col).alias("amount"),
        numbers.parse_number(raw_col).isNotNull().alias("is_number"),
    )
