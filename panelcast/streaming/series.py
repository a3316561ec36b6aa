"""Streaming jobs for time series, ordered by event time rather than arrival time.

Rows with a null key or event time are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from panelcast.columns import select_columns, union_by_name
from panelcast.functions.text import column
from panelcast.operators.features import (
    SORTABLE_TIME_COLUMN,
    Recipe,
    Series,
    add_features,
)
from panelcast.operators.history import STEPS_BACK, get_history_tail
from panelcast.operators.skew import build_lookup_table
from panelcast.sources.stored_table import Snapshot, StoredTable, month_partition
from panelcast.streaming.buckets import DEFAULT_BUCKET_ROWS, BucketedTable
from panelcast.streaming.job import StreamJob
from panelcast.workspace import cached

_NEEDED_UNTIL_COL = "needed_until"
# Sentinel partition for the trailing rows of each series; sorts after every month partition.
_OPEN_ENDED_PARTITION = 99_999_999


class _SeriesJob(StreamJob):
    def __init__(self, rows: DataFrame, path: str, series: Series, recipe: Recipe):
        # Filter and prune columns on the stream, since a micro-batch cannot push down to its scan.
        pruned_df = select_columns(
            series.placeable(rows), [*series.columns, *recipe.columns]
        )
        super().__init__(pruned_df, path)
        self.series, self.recipe = series, recipe

    def _schema(self, *features: str) -> StructType:
        """Build a schema of the source's series columns, then recipe columns and features as doubles."""
        numeric_fields = (
            StructField(name, DoubleType())
            for name in (*self.recipe.columns, *features)
        )
        return StructType(
            [
                *(self.source.schema[name] for name in self.series.columns),
                *numeric_fields,
            ]
        )


class SeriesHistoryJob(_SeriesJob):
    """Retains only the trailing rows of each series that the feature lookback window requires.

    A micro-batch rewrites the buckets containing its series, each roughly ``bucket_rows`` rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        series: Series,
        recipe: Recipe,
        bucket_rows: int = DEFAULT_BUCKET_ROWS,
    ):
        super().__init__(rows, path, series, recipe)
        schema = self._schema().add(STEPS_BACK, IntegerType())
        settings = f"{recipe.rows_behind} rows by {series.columns}"
        table = StoredTable(self.spark, f"{path}/tails", schema, settings=settings)
        self.tails = BucketedTable(table, series.keys, bucket_rows)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        previous = self.tails.snapshot(before=version)
        stale_buckets = previous.touched_by(batch_df)
        tails_df = get_history_tail(
            union_by_name([previous.read(stale_buckets), batch_df]),
            self.series,
            self.recipe,
        )
        self.tails.rewrite(previous, version, tails_df, stale_buckets)

    def read(self) -> DataFrame:
        return self.tails.snapshot().read()


class SeriesFeaturesJob(_SeriesJob):
    """Maintains features for every row, recomputing them when an earlier row arrives late.

    Rows are partitioned by ``needed_until``, the month of the last row whose lookback window
    includes them. The partitions from a given month onward therefore hold all rows from that month
    onward, plus exactly the earlier rows they depend on, regardless of age. A micro-batch
    recomputes features for each of its series from that series' earliest incoming month. It writes
    only new or changed rows, plus a tombstone in the old partition of any row that moved. Reads
    return each row's latest version, and a partition is compacted after ``max_additions`` appends.
    The series' keys, time and tiebreak must uniquely identify a row.
    """

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        series: Series,
        recipe: Recipe,
        max_additions: int = 32,
    ):
        if recipe.rows_ahead or not series.ascending:
            raise ValueError("features of a stream can only look at earlier rows")
        super().__init__(rows, path, series, recipe)
        schema = self._schema(*recipe.feature_names).add(
            _NEEDED_UNTIL_COL, IntegerType()
        )
        schema = schema.add("_version", "long").add("_has_left", "boolean")
        settings = f"versions of {recipe.feature_names} by {series.columns}"
        self.features = StoredTable(
            self.spark, f"{path}/features", schema, F.col(_NEEDED_UNTIL_COL), settings
        )
        self.max_additions = max_additions

    def apply(self, batch_df: DataFrame, version: int) -> None:
        previous = self.features.snapshot(before=version)
        metadata_cols = {"_version": F.lit(version), "_has_left": F.lit(False)}
        if not previous.folders:
            previous.commit(version, self._derive(batch_df).withColumns(metadata_cols))
            return

        feature_names = self.recipe.feature_names
        derived_values = F.struct(*map(column, feature_names), _NEEDED_UNTIL_COL)
        context_df = self._context(previous, batch_df).withColumn(
            "_stored", derived_values
        )
        features_df = self._derive(union_by_name([context_df, batch_df]))
        # Rows before their series' earliest incoming month are only lookback context. Their own
        # history is not loaded, so keep their stored features.
        is_lookback = F.col("_month") < F.col("_since")
        feature_cols = {
            n: F.when(is_lookback, F.col("_stored")[n]).otherwise(column(n))
            for n in feature_names
        }
        is_changed = ~derived_values.eqNullSafe(F.col("_stored"))

        with cached(
            features_df.withColumns(feature_cols | metadata_cols).filter(is_changed)
        ) as changed_df:
            old_partition = F.col("_stored")[_NEEDED_UNTIL_COL]
            moved_df = changed_df.filter(old_partition != F.col(_NEEDED_UNTIL_COL))
            tombstones_df = moved_df.withColumns(
                {_NEEDED_UNTIL_COL: old_partition, "_has_left": F.lit(True)}
            )
            to_compact = previous.added_to(at_least=self.max_additions)
            updates_df = union_by_name([changed_df, tombstones_df])
            should_compact = F.col(_NEEDED_UNTIL_COL).isin(to_compact)
            compacted_df = self._latest(
                union_by_name(
                    [previous.read(to_compact), updates_df.filter(should_compact)]
                )
            )
            previous.commit(
                version,
                union_by_name([updates_df.filter(~should_compact), compacted_df]),
                to_compact,
            )

    def read(self) -> DataFrame:
        snapshot = self.features.snapshot()
        uncompacted_parts = snapshot.added_to(at_least=1)
        compacted_df = snapshot.read(snapshot.folders.keys() - uncompacted_parts)
        latest_df = compacted_df.unionByName(
            self._latest(snapshot.read(uncompacted_parts))
        )
        return latest_df.drop(_NEEDED_UNTIL_COL, "_version", "_has_left")

    def _latest(self, rows: DataFrame) -> DataFrame:
        """Return the latest version of each row per partition, unless it is a tombstone."""
        key_cols = map(column, (*self.series.columns, _NEEDED_UNTIL_COL))
        latest_df = rows.groupBy(*key_cols).agg(
            F.max_by(F.struct("*"), "_version").alias("_row")
        )
        return latest_df.select("_row.*").filter("NOT _has_left")

    def _context(self, snapshot: Snapshot, batch_df: DataFrame) -> DataFrame:
        """Read the stored rows the batch may affect or depend on, with their series' ``_since``."""
        incoming_df = self._with_month(batch_df)
        [earliest_month] = incoming_df.agg(
            F.coalesce(F.min("_month"), F.lit(_OPEN_ENDED_PARTITION))
        ).first()
        start_months_df = build_lookup_table(
            incoming_df, self.series.keys, F.min("_month").alias("_since")
        )
        recent_df = snapshot.read(
            [part for part in snapshot.folders if part >= earliest_month]
        )
        matched_df = recent_df.join(start_months_df, list(self.series.keys))
        return self._latest(
            matched_df.filter(F.col(_NEEDED_UNTIL_COL) >= F.col("_since"))
        )

    def _derive(self, rows: DataFrame) -> DataFrame:
        """Add the features and ``needed_until``, which is computed as a lead of the month."""
        lead_spec = Recipe("_month", lags=-self.recipe.rows_behind, windows=())
        [lead_month] = map(column, lead_spec.feature_names)
        features_df = add_features(
            self._with_month(rows), self.series, self.recipe, lead_spec
        )
        return features_df.withColumn(
            _NEEDED_UNTIL_COL,
            F.coalesce(lead_month.cast("int"), F.lit(_OPEN_ENDED_PARTITION)),
        )

    def _with_month(self, rows: DataFrame) -> DataFrame:
        with_time_df = self.series.with_time(rows)
        return with_time_df.withColumn(
            "_month", month_partition(F.col(SORTABLE_TIME_COLUMN))
        ).drop(SORTABLE_TIME_COLUMN)
