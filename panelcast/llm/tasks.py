"""Run NumPy code inside Spark tasks on size-limited batches of text."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from panelcast.llm.arrays import iter_chunks
from panelcast.shipping import ship_package

SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column name to list or array."""
    _configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[list], Iterable], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a list of texts to one value per text."""
    _configure_session(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        values = [
            pa.array(func(texts[chunk].to_pylist()), arrow_type) for chunk in chunks
        ]
        _release_memory()
        return pa.chunked_array(values, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, data_type)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``max_bytes`` of ``text``."""
    for batch in batches:
        for chunk in iter_chunks(pc.binary_length(batch["text"]).to_numpy(), max_bytes):
            yield batch[chunk]


def records_to_columns(records: list[dict]) -> dict[str, list]:
    """Convert a non-empty list of records with identical fields to a dict of columns."""
    return {name: [record[name] for record in records] for name in records[0]}


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless one is configured.

    The JVM and the Python worker hold several off-heap copies of each text batch.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS so that Spark's idle workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
