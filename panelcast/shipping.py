"""Distribute this package to the executors, for the few jobs that run its Python code in tasks."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from panelcast.sources.files import write_bytes
from panelcast.workspace import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on every executor, including those added later."""
    with _shipping_lock:
        if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
