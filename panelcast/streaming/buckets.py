"""Keyed state stored in hash buckets that are split as the state grows."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from panelcast.columns import union_by_name
from panelcast.sources.stored_table import Snapshot, StoredTable, hash_partition
from panelcast.workspace import cached

DEFAULT_BUCKET_ROWS = 1000
MAX_BUCKETS = 1 << 14


@dataclass(frozen=True)
class BucketedTable:
    """A stored table whose bucket count doubles when the average bucket exceeds ``bucket_rows``.

    Updating a key rewrites roughly that many rows, regardless of table size. The count is capped
    at ``MAX_BUCKETS`` to bound the manifest size; past that point the buckets grow instead.
    """

    table: StoredTable
    keys: Sequence[str]
    bucket_rows: int = DEFAULT_BUCKET_ROWS

    def snapshot(self, before: int | None = None) -> Snapshot:
        snapshot = self.table.snapshot(before)
        return self._divided(snapshot, snapshot.notes.get("buckets", 1))

    def rewrite(
        self,
        before: Snapshot,
        version: int,
        df: DataFrame,
        stale_buckets: Collection[int],
        **metadata
    ) -> Snapshot:
        """Replace the stale buckets with ``df``, rehashing all rows if the bucket count grows."""
        with cached(df):
            n_removed = before.read(stale_buckets).count() if stale_buckets else 0
            n_rows = before.notes.get("size", 0) - n_removed + df.count()
            n_buckets = previous_n_buckets = before.notes.get("buckets", 1)
            while n_buckets * self.bucket_rows < n_rows and n_buckets < MAX_BUCKETS:
                n_buckets *= 2
            to_rehash = (
                before.folders.keys() - set(stale_buckets)
                if n_buckets != previous_n_buckets
                else set()
            )
            output_df = union_by_name([df, before.read(to_rehash)]) if to_rehash else df
            return self._divided(before, n_buckets).commit(
                version,
                output_df,
                {*stale_buckets, *to_rehash},
                size=n_rows,
                buckets=n_buckets,
                **metadata
            )

    def _divided(self, snapshot: Snapshot, n_buckets: int) -> Snapshot:
        table = replace(self.table, partition=hash_partition(self.keys, n_buckets))
        return replace(snapshot, table=table)
