"""A versioned, partitioned Parquet table with atomic commits.

A commit writes only the changed partitions to a new directory, followed by a small manifest of the
directories in the new version. Changes are invisible until the manifest exists, so a job can be
stopped at any time. Committed versions are never rewritten, so micro-batch replays are idempotent.
Nothing is overwritten or deleted; :meth:`StoredTable.unused_folders` lists what retention may
remove. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.text import column
from panelcast.partitioning import repartition_for_write
from panelcast.sources import files

# Number of appended directories that are compacted together.
_MERGE_FANOUT = 8


def month_partition(time: Column | date) -> Column | int:
    """Return the month partition value as a yyyyMM integer, e.g. 202403."""
    if isinstance(time, date):
        return time.year * 100 + time.month
    return F.year(time) * 100 + F.month(time)


def day_partition(time: Column) -> Column:
    """Return the day partition value as a yyyyMMdd integer, e.g. 20240317."""
    return month_partition(time) * 100 + F.day(time)


def hash_partition(keys: Iterable[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*map(column, keys)), F.lit(n_buckets))


@dataclass(frozen=True)
class StoredTable:
    """A versioned table stored under ``path``.

    Attributes:
        partition: Expression that maps each row to one of a bounded set of integer partition
            values. May be None for an append-only table.
        settings: The configuration that the stored data depends on. Loading a table written with
            different settings raises ValueError.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: Column | None = None
    settings: str = ""

    def snapshot(self, before: int | None = None) -> "Snapshot":
        """Return the latest snapshot, or the latest one older than version ``before``."""
        version = self._latest_version(before)
        if version is None:
            return Snapshot(self)
        manifest = files.read_json_document(self.spark, self.manifest_path(version))
        if manifest["settings"] != self.settings:
            raise ValueError(
                f"{self.path} was made with {manifest['settings']}, not {self.settings}"
            )
        partition_dirs = {int(part): dirs for part, dirs in manifest["folders"].items()}
        return Snapshot(self, version, partition_dirs, manifest["notes"])

    def _latest_version(self, before: int | None) -> int | None:
        if before and self.has_version(before - 1):
            return before - 1
        names = files.list_names(self.spark, f"{self.path}/versions")
        versions = [
            int(m[1]) for name in names if (m := re.fullmatch(r"([0-9]+)\.json", name))
        ]
        return max((v for v in versions if before is None or v < before), default=None)

    def has_version(self, version: int) -> bool:
        return files.exists(self.spark, self.manifest_path(version))

    def manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"

    def unused_folders(self) -> list[str]:
        """List data directories that are safe to delete. Call only while no job is writing.

        The previous version's directories are also retained, since a replay starts from it.
        """
        current = self.snapshot()
        retained = [
            *current.folders.values(),
            *self.snapshot(before=current.version).folders.values(),
        ]
        referenced_dirs = {directory for dirs in retained for directory in dirs}
        return [
            f"{self.path}/data/{commit_dir}/{name}"
            for commit_dir in files.list_names(self.spark, f"{self.path}/data")
            for name in files.list_names(self.spark, f"{self.path}/data/{commit_dir}")
            if name.startswith("_part=")
            and f"{commit_dir}/{name}" not in referenced_dirs
        ]


@dataclass(frozen=True)
class Snapshot:
    """A table version: its data directories by partition, and its commit metadata (``notes``)."""

    table: StoredTable
    version: int = -1
    folders: dict[int, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        selected = self.folders if partitions is None else partitions
        paths = [
            f"{self.table.path}/data/{d}"
            for p in selected
            for d in self.folders.get(p, ())
        ]
        reader = self.table.spark.read.schema(self.table.schema)
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def added_to(self, at_least: int) -> list[int]:
        """Return the partitions with ``at_least`` or more appends since their last full write."""
        return [part for part, dirs in self.folders.items() if len(dirs) > at_least]

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Return the existing partitions that ``rows`` would be written to."""
        if not self.folders:
            return []
        parts_df = rows.select(self.table.partition.alias("part"))
        return [
            p
            for (p,) in parts_df.filter(F.col("part").isin(*self.folders))
            .distinct()
            .collect()
        ]

    def merge(
        self, version: int, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn`` applied to existing and new rows."""
        affected_parts = self.touched_by(rows)
        combined_df = self.read(affected_parts).unionByName(
            rows, allowMissingColumns=True
        )
        self.commit(version, merge_fn(combined_df), affected_parts)

    def append(self, version: int, rows: DataFrame) -> "Snapshot":
        """Append rows, with periodic tiered compaction of the most recent directories.

        Every 8th version compacts the directories of the last 8 versions, every 64th those of the
        last 64, and so on. After a million versions, a partition has fewer than 50 directories and
        no row has been written more than seven times.
        """
        span = 1
        while (version + 1) % (span * _MERGE_FANOUT) == 0:
            span *= _MERGE_FANOUT
        retained, to_compact = dict(self.folders), {}
        for part, dirs in self.folders.items():
            recent_dirs = [
                name for name in dirs if int(name.partition("-")[0]) > version - span
            ]
            if len(recent_dirs) > 1:
                retained[part], to_compact[part] = (
                    dirs[: -len(recent_dirs)],
                    recent_dirs,
                )
        if to_compact:
            rows = rows.unionByName(
                replace(self, folders=to_compact).read(), allowMissingColumns=True
            )
        return replace(self, folders=retained).commit(version, rows)

    def commit(
        self,
        version: int,
        rows: DataFrame,
        replaced_parts: Collection[int] = (),
        **notes,
    ) -> "Snapshot":
        """Commit a version on top of this one, dropping ``replaced_parts`` and adding ``rows``.

        Rows that belong to any other partition are appended to its existing data.
        """
        table = self.table
        if table.has_version(version):
            return table.snapshot(before=version + 1)

        commit_dir = f"{version}-{uuid.uuid4().hex}"
        schema_cols = [column(f.name).cast(f.dataType) for f in table.schema]
        if table.partition is None:
            output_df = rows.select(*schema_cols, F.lit(0).alias("_part"))
        else:
            output_df = repartition_for_write(
                rows.select(*schema_cols, table.partition.alias("_part")), "_part"
            )
        output_df.write.partitionBy("_part").parquet(f"{table.path}/data/{commit_dir}")

        partition_dirs = {
            part: list(dirs)
            for part, dirs in self.folders.items()
            if part not in replaced_parts
        }
        for name in files.list_names(table.spark, f"{table.path}/data/{commit_dir}"):
            if name.startswith("_part="):
                partition_dirs.setdefault(int(name.removeprefix("_part=")), []).append(
                    f"{commit_dir}/{name}"
                )
        notes = self.notes | notes
        manifest = {
            "settings": table.settings,
            "folders": partition_dirs,
            "notes": notes,
        }
        files.write_document(table.spark, table.manifest_path(version), manifest)
        return Snapshot(table, version, partition_dirs, notes)
