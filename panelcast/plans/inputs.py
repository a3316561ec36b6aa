"""Shared readers for the housing tables used as job inputs."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.keys import canonicalize_keys
from panelcast.operators.panel import clean_reports
from panelcast.parallel import parallel_map
from panelcast.sources.tables import MAIN_TABLE, read_table


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the main table."""
    return clean_reports(read_table(spark, data_dir, MAIN_TABLE))


def read_canonical_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given tables, canonicalize their key columns and return them by name."""
    tables = parallel_map(
        spark, lambda name: canonicalize_keys(read_table(spark, data_dir, name)), names
    )
    return dict(zip(names, tables))
