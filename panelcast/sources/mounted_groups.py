"""Read and write one text file per group and part on a shared mount, directly from Spark tasks.

Without its native library, Hadoop spawns a process for every local file and directory it creates,
and the Spark driver then moves and lists the directories sequentially. With many small files, this
overhead far exceeds the actual I/O. The files follow the layout of Spark's partitioned writer, and
a Parquet index stored alongside them replaces directory listing.
"""

import itertools
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.shipping import ship_package
from panelcast.sources import files

_BYTES_PER_TASK = 16 << 20
_BYTES_PER_BATCH = 1 << 20
# Characters that Spark escapes in partition directory names.
_RESERVED_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def is_mounted(spark: SparkSession, path: str) -> bool:
    return files.qualify_path(spark, path).startswith("file:")


def write_text_files(
    index_df: DataFrame, lines_df: DataFrame, key: str, path: str
) -> None:
    """Overwrite any existing output with the index, then write the text files it lists.

    Each file is written to a temporary path and renamed once complete, so task retries are safe.

    Args:
        index_df: One row per file, with its ``key``, ``part`` and approximate size in ``bytes``.
        lines_df: Each ``line`` with its ``key`` and ``part``. A file's rows must be contiguous.
    """
    spark = index_df.sparkSession
    ship_package(spark)
    root = _resolve_local_path(spark, path)
    partition_cols = [F.col(name).cast("string") for name in (key, "part")]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (value, part), file_rows in itertools.groupby(rows, itemgetter(0, 1)):
            file_path = _file(root, key, value, part)
            file_path.parent.mkdir(parents=True, exist_ok=True)
            temp_path = file_path.with_name(f".{uuid.uuid4().hex}.draft")
            with temp_path.open("wb") as stream:
                stream.writelines(line + b"\n" for _, _, line in file_rows)
            temp_path.replace(file_path)
        return iter(())

    writer = index_df.select(*partition_cols, "bytes").write.mode("overwrite")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    lines_df.select(*partition_cols, F.col("line").cast("binary")).mapInArrow(
        write_partition, "unused int"
    ).collect()
    files.write_bytes(spark, f"{path}/_SUCCESS", b"")


def read_text_files(
    spark: SparkSession, path: str, key: str, wanted: Column
) -> DataFrame | None:
    """Read the files whose index entries match the ``wanted`` predicate.

    Returns:
        One row per file with its ``key``, ``part`` and text (``value``), or None if no index exists.
    """
    index_paths = files.glob_files(spark, f"{files.literal(path)}/part-*.parquet")
    if not index_paths:
        return None
    ship_package(spark)
    root = _resolve_local_path(spark, path)
    index_df = spark.read.parquet(*map(files.literal, index_paths)).filter(wanted)
    n_files, n_bytes = index_df.agg(F.count("*"), F.sum("bytes")).first()
    parallelism = min(n_files, spark.sparkContext.defaultParallelism)
    n_tasks = max(1, parallelism, math.ceil((n_bytes or 0) / _BYTES_PER_TASK))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, (value, part) in enumerate(zip(*batch.to_pydict().values()), 1):
                contents.append(_file(root, key, value, part).read_bytes())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "value", pa.array(contents)
                    )
                    contents, buffered_bytes = [], 0

    repartitioned_df = index_df.select(key, "part").repartition(n_tasks, key, "part")
    contents_df = repartitioned_df.mapInArrow(
        read_partition, f"{key} string, part string, value binary"
    )
    return contents_df.withColumn("value", F.col("value").cast("string"))


def _resolve_local_path(spark: SparkSession, path: str) -> str:
    return files.qualify_path(spark, path).removeprefix("file:")


def _file(root: str, key: str, value: str | None, part: str) -> Path:
    escaped = _RESERVED_CHARS_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or ""
    )
    partition_dir = f"{key}={escaped or '__HIVE_DEFAULT_PARTITION__'}"
    # Hash the key into the file name, because distinct keys can share a directory: null and empty
    # keys, and keys that differ only in case on case-insensitive mounts.
    return Path(
        root,
        partition_dir,
        f"part={part}",
        f"part-{zlib.crc32(ascii(value).encode()):08x}.txt",
    )
