"""Housing-market source tables, each a Parquet file or directory under one data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAIN_TABLE = "new_house_transactions"

# Listed in join order, which determines which table keeps a column name when names collide.
SIDE_TABLES = (
    "city_indexes",
    "city_profiles",
    "land_transactions",
    "search_index",
    "sector_plans",
    "sector_poi",
)

# Explicit schemas for tables that are also read as streams, where schema inference is unavailable.
STREAM_SCHEMAS = {
    MAIN_TABLE: (
        "month string, sector string, units bigint, floor_area double, "
        "amount_new_house_transactions string, reported_at timestamp_ntz"
    ),
    "resale_deals": (
        "row_id bigint, date timestamp_ntz, sector_id string, home_type string, "
        "floor_area double, deal_price double, unit_price double"
    ),
    "scoring_requests": "request_id bigint, received_at timestamp_ntz, kind string, body string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Stream a table's files in micro-batches of up to roughly ``max_bytes_per_trigger``."""
    # The file source requires a directory or a glob; using a glob also supports single-file tables.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(pattern)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few result rows, such as one per model.

    The rows are passed through Arrow and embedded in the query plan. A plain list would start
    Python workers every time the DataFrame is evaluated.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
