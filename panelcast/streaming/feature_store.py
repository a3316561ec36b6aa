"""An incrementally updated store of the panel and its features, equivalent to a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.columns import union_by_name
from panelcast.ml.forecaster import LABEL, STANDARD_RECIPE, add_panel_features
from panelcast.operators.features import Recipe
from panelcast.operators.panel import (
    fill_gaps,
    get_latest_reports,
    month_array,
    collect_distinct_months,
)
from panelcast.sources.stored_table import Snapshot, StoredTable, month_partition
from panelcast.workspace import checkpoint

# Reserved partition with one row per known sector, each with a null month.
_SECTORS_PARTITION = 0


class FeatureStore:
    """Panel features partitioned by month.

    Each row retains its source report, so earlier input batches never need to be reread.
    """

    def __init__(
        self, spark: SparkSession, path: str, recipe: Recipe = STANDARD_RECIPE
    ):
        if recipe.rows_ahead:
            raise ValueError("stored features can only look at earlier months")
        schema = StructType.fromDDL(
            "month date, sector string, amount double, reported_at timestamp_ntz"
        ).add("is_reported", "boolean")
        for name in recipe.feature_names:
            schema.add(name, "double")
        partition = F.coalesce(
            month_partition(F.col("month")), F.lit(_SECTORS_PARTITION)
        )
        self.table = StoredTable(
            spark, path, schema, partition, str(recipe.feature_names)
        )
        self.recipe = recipe

    def merge(self, reports_df: DataFrame) -> int:
        """Upsert cleaned reports and return the new version. Repeating a merge changes no rows.

        Only the incoming months, and months whose lookback window includes them, are rewritten.
        In all other months, zero-filled rows are appended for new sectors.
        """
        previous = self.table.snapshot()
        lookback = self.recipe.rows_behind
        incoming_df = checkpoint(get_latest_reports(reports_df))
        incoming_months = set(collect_distinct_months(incoming_df))
        months = sorted(incoming_months.union(_get_snapshot_months(previous)))
        changed_months = _get_affected_months(months, incoming_months, lookback)
        context_months = _get_affected_months(
            months[::-1], set(changed_months), lookback
        )[::-1]

        known_sectors_df = previous.read([_SECTORS_PARTITION])
        reported_df = previous.read(
            [month_partition(m) for m in context_months]
        ).filter("is_reported")
        latest_df = get_latest_reports(
            union_by_name([known_sectors_df, reported_df, incoming_df])
        )
        is_changed = F.array_contains(month_array(changed_months), F.col("month"))
        recomputed_df = self._derive(latest_df, context_months).filter(is_changed)

        new_sectors_df = (
            incoming_df.select("sector")
            .dropna()
            .distinct()
            .join(known_sectors_df, "sector", "left_anti")
            .withColumns({"month": F.lit(None).cast("date"), LABEL: F.lit(0.0)})
        )
        output_dfs = [recomputed_df, new_sectors_df]
        if len(changed_months) < len(months):
            output_dfs.append(self._derive(new_sectors_df, months).filter(~is_changed))

        replaced_parts = [month_partition(month) for month in changed_months]
        iso_months = [month.isoformat() for month in months]
        return previous.commit(
            previous.version + 1,
            union_by_name(output_dfs),
            replaced_parts,
            months=iso_months,
        ).version

    def read(self, since: int | None = None) -> DataFrame:
        """Read the panel with its features.

        If ``since`` is given, an ``is_new`` column flags rows that did not exist in that version.
        """
        current = self.table.snapshot()
        columns = ["month", "sector", LABEL, *self.recipe.feature_names]
        panel_df = current.read(
            [part for part in current.folders if part != _SECTORS_PARTITION]
        ).select(columns)
        if since is None:
            return panel_df
        baseline = self.table.snapshot(before=since + 1)
        sectors_df = baseline.read([_SECTORS_PARTITION]).select(
            "sector", F.lit(True).alias("_known")
        )
        is_known_month = F.array_contains(
            month_array(_get_snapshot_months(baseline)), F.col("month")
        )
        is_new = (F.col("_known").isNull() | ~is_known_month).alias("is_new")
        return panel_df.join(sectors_df, "sector", "left").select(*columns, is_new)

    def _derive(self, df: DataFrame, months: list[date]) -> DataFrame:
        return add_panel_features(
            fill_gaps(df, months).fillna({LABEL: 0.0}), self.recipe
        )


def _get_affected_months(
    months: list[date], seed_months: set[date], steps: int
) -> list[date]:
    """Return the seed months and those up to ``steps`` positions after one in ``months``."""
    return [
        m
        for i, m in enumerate(months)
        if seed_months.intersection(months[max(i - steps, 0) : i + 1])
    ]


def _get_snapshot_months(snapshot: Snapshot) -> list[date]:
    return [date.fromisoformat(month) for month in snapshot.notes.get("months", ())]
