"""Streaming jobs for monthly reports, which may be late, duplicated or restated."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.columns import drop_null_keys
from panelcast.ml.forecaster import Forecaster
from panelcast.operators.panel import (
    clean_reports,
    build_dense_panel,
    get_latest_reports,
    collect_distinct_months,
    get_latest_reports_for_months,
)
from panelcast.sources.stored_table import StoredTable, month_partition
from panelcast.streaming.buckets import DEFAULT_BUCKET_ROWS, BucketedTable
from panelcast.streaming.job import StreamJob

_CELLS_SCHEMA = "month date, sector string, amount double, reported_at timestamp_ntz"
_FORECASTS_SCHEMA = "sector string, month date, prediction double"


class AmountUpsertJob(StreamJob):
    """Maintains the latest report for each month and sector, using merge-on-read.

    Late reports span many months, and rewriting each partition for a few rows would cause heavy
    write amplification. Instead, each micro-batch appends its own latest reports, and reads
    deduplicate across batches. A month is compacted after ``max_additions`` appends.
    """

    def __init__(self, reports_df: DataFrame, path: str, max_additions: int = 32):
        super().__init__(reports_df, path)
        partition = month_partition(F.col("month"))
        self.cells = StoredTable(
            self.spark, f"{path}/cells", StructType.fromDDL(_CELLS_SCHEMA), partition
        )
        self.max_additions = max_additions

    def apply(self, batch_df: DataFrame, version: int) -> None:
        previous = self.cells.snapshot(before=version)
        to_compact = previous.added_to(at_least=self.max_additions)
        reports_df = drop_null_keys(clean_reports(batch_df), ["month", "sector"])
        previous.commit(
            version,
            get_latest_reports(previous.read(to_compact).unionByName(reports_df)),
            to_compact,
        )

    def read(self) -> DataFrame:
        snapshot = self.cells.snapshot()
        uncompacted_parts = snapshot.added_to(at_least=1)
        compacted_df = snapshot.read(snapshot.folders.keys() - uncompacted_parts)
        return compacted_df.unionByName(
            get_latest_reports(snapshot.read(uncompacted_parts))
        )


class ForecastRefreshJob(StreamJob):
    """Maintains each sector's forecast for the month after the latest one reported by any sector.

    Features look back only a few months, and months are never removed. The state therefore holds
    the reports in the lookback window, plus one null-month row per sector with older reports. A
    micro-batch rewrites its sectors' buckets, or all buckets if it adds a month to the window.
    """

    def __init__(
        self,
        reports_df: DataFrame,
        path: str,
        model_path: str,
        bucket_rows: int = DEFAULT_BUCKET_ROWS,
    ):
        super().__init__(reports_df, path)
        self.forecaster = Forecaster.load(self.spark, model_path)
        settings = f"the model at {model_path}"
        recent_table, self.forecasts = (
            StoredTable(
                self.spark, f"{path}/{name}", StructType.fromDDL(ddl), settings=settings
            )
            for name, ddl in (
                ("recent", _CELLS_SCHEMA),
                ("forecasts", _FORECASTS_SCHEMA),
            )
        )
        self.recent = BucketedTable(recent_table, ["sector"], bucket_rows)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        recipe = self.forecaster.recipe
        reports_df = clean_reports(batch_df)
        previous = self.recent.snapshot(before=version)
        known_months = [
            date.fromisoformat(month) for month in previous.notes.get("months", ())
        ]
        months = sorted({*known_months, *collect_distinct_months(reports_df)})[
            -recipe.rows_behind :
        ]
        stale_buckets = (
            list(previous.folders)
            if months != known_months
            else previous.touched_by(reports_df)
        )

        combined_df = previous.read(stale_buckets).unionByName(
            drop_null_keys(reports_df, ["sector"])
        )
        latest_df = get_latest_reports_for_months(combined_df, months)
        current = self.recent.rewrite(
            previous, version, latest_df, stale_buckets, months=list(map(str, months))
        )

        buckets = previous.folders.keys() | current.folders.keys()
        changed_buckets = [
            b for b in buckets if current.folders.get(b) != previous.folders.get(b)
        ]
        forecasts_df = self.forecaster.forecast(
            history=build_dense_panel(current.read(changed_buckets), months)
        )
        forecasts_table = replace(self.forecasts, partition=current.table.partition)
        forecasts_table.snapshot(before=version).commit(
            version, forecasts_df, changed_buckets
        )

    def read(self) -> DataFrame:
        return self.forecasts.snapshot().read()
