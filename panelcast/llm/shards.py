"""Write shard files directly from Spark tasks and commit them with a manifest.

Each task writes to a temporary path and renames the file on completion. Retries write identical
bytes, so commits are idempotent. The manifest is written last, and readers open only the files it
lists. Tasks access the folder through an Arrow filesystem: a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.tasks import map_batches
from panelcast.sources.files import (
    qualify_path,
    read_json_document,
    require_empty_folder,
    write_document,
)

MANIFEST = "manifest.json"
FILE_FIELDS = "name string, bytes bigint, sha256 string"


class AtomicFileWriter:
    """Write to a temporary file and rename it to its final name on commit."""

    def __init__(self, folder: str, name: str):
        self.name, self.size = name, 0
        self._system, self._folder = _resolve_filesystem(folder)
        self._draft = f"{self._folder}/_{name}.{uuid.uuid4().hex}.draft"
        self._digest = hashlib.sha256()
        self._system.create_dir(self._folder)
        self._stream = self._system.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def commit(self) -> dict:
        """Close the file, move it to its final path and return its manifest entry."""
        self._stream.close()
        self._system.move(self._draft, f"{self._folder}/{self.name}")
        return {
            "name": self.name,
            "bytes": self.size,
            "sha256": self._digest.hexdigest(),
        }


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified output path, raising an error if the folder is not empty."""
    require_empty_folder(spark, folder)
    return qualify_path(spark, folder)


def commit_manifest(entries: DataFrame, folder: str, **metadata) -> dict:
    """Collect ``entries`` (one row per file) to run the write tasks, then write the manifest."""
    files = sorted(
        (row.asDict() for row in entries.collect()), key=lambda file: file["name"]
    )
    manifest = metadata | {"files": files}
    write_document(entries.sparkSession, f"{folder}/{MANIFEST}", manifest)
    return manifest


def list_manifest_files(spark: SparkSession, folder: str) -> list[dict]:
    return read_json_document(spark, f"{folder}/{MANIFEST}")["files"]


def map_files(
    spark: SparkSession,
    files: list[dict],
    read_file: Callable[[dict], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Build a DataFrame by applying ``read_file`` to each manifest entry, one task per file."""
    broadcast_files = spark.sparkContext.broadcast(files)

    def read_partition(batches):
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from read_file(broadcast_files.value[index])

    return map_batches(
        spark.range(0, len(files), 1, max(1, len(files))), read_partition, schema
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    # Hadoop formats local paths as "file:/a b", without the percent-encoding a URI requires.
    if folder.startswith("file:") or "://" not in folder:
        return LocalFileSystem(), folder.removeprefix("file://").removeprefix("file:")
    return FileSystem.from_uri(folder)
