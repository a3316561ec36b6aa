"""Densify sparse monthly reports into a panel of every observed month and sector.

The grid is built without a cross join. The list of months is bounded by the calendar, so it is
embedded in the query plan as an array literal, and each reported cell is exploded to fill the
adjacent gaps. Only reported cells are shuffled, however sparse the panel is.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelcast.columns import validate_required_columns, union_by_name, drop_null_keys
from panelcast.functions.dates import MAX_MONTHS
from panelcast.functions.headers import KEY_NAMES, find_column, find_target
from panelcast.functions.numbers import coerce_target, finite
from panelcast.functions.text import column
from panelcast.operators.keys import clean_key, strip_headers
from panelcast.partitioning import repartition_if_small


def resolve_main_columns(
    table: DataFrame,
    month_column: str | None = None,
    sector_column: str | None = None,
    target_column: str | None = None,
) -> tuple[str, str, str]:
    """Return a main table's month, sector and target column names, detecting any not given."""
    table = strip_headers(table)
    resolved = {
        "month": month_column or find_column(table.columns, KEY_NAMES["month"]),
        "sector": sector_column or find_column(table.columns, KEY_NAMES["sector"]),
        "target": target_column or find_target(table.columns),
    }
    missing = [role for role, name in resolved.items() if name is None]
    if missing:
        raise ValueError(
            f"main table has no {' or '.join(missing)} column in {table.columns}"
        )
    validate_required_columns(table, resolved.values())
    return resolved["month"], resolved["sector"], resolved["target"]


def clean_reports(
    table: DataFrame, month_format: str | None = None, **column_overrides: str
) -> DataFrame:
    """Normalize every main table row to ``month``, ``sector``, ``amount`` and ``reported_at``.

    Unparseable keys become null and unparseable amounts zero; other columns are dropped.
    ``column_overrides`` are passed to :func:`resolve_main_columns`.
    """
    table = strip_headers(table)
    month, sector, target = (
        table.schema[name] for name in resolve_main_columns(table, **column_overrides)
    )
    if isinstance(target.dataType, NumericType):
        amount = F.coalesce(finite(column(target.name)), F.lit(0.0))
    else:
        amount = coerce_target(column(target.name))
    null_reported_at = F.lit(None).cast("timestamp_ntz").alias("reported_at")
    return table.select(
        clean_key("month", month, month_format).alias("month"),
        clean_key("sector", sector).alias("sector"),
        amount.alias("amount"),
        "reported_at" if "reported_at" in table.columns else null_reported_at,
    )


def collect_distinct_months(df: DataFrame) -> list[date]:
    """The distinct months of a table in order. Refuses more than the calendar range can hold."""
    months_df = df.select("month").distinct().orderBy("month").limit(MAX_MONTHS + 2)
    months = [month for (month,) in months_df.collect() if month is not None]
    if len(months) > MAX_MONTHS:
        raise ValueError(
            f"more than {MAX_MONTHS} distinct months; is this the right column?"
        )
    return months


def month_array(months: Sequence[date]) -> Column:
    """Return the months as a date array literal."""
    literals = ", ".join(f"DATE'{month.isoformat()}'" for month in months)
    return F.expr(f"CAST(array({literals}) AS ARRAY<DATE>)")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per month and sector, breaking ties by the largest amount.

    A null ``reported_at`` counts as oldest. This is a plain ``max``, so it can be reapplied
    incrementally to earlier results and new reports. Rows with a null key are grouped like any
    others, since their other key still belongs to the panel.
    """
    latest_report = F.max(F.struct("reported_at", "amount")).alias("winner")
    cells = reports.groupBy("month", "sector").agg(latest_report)
    return cells.select("month", "sector", "winner.amount", "winner.reported_at")


def get_latest_reports_for_months(
    reports: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Return the latest reports for ``months``; others collapse to one null month per sector."""
    month = F.col("month")
    return get_latest_reports(
        reports.withColumn(
            "month", F.when(F.array_contains(month_array(months), month), month)
        )
    )


def sum_reports(reports: DataFrame) -> DataFrame:
    """Sum amounts per month and sector, for tables with one row per sale."""
    return reports.groupBy("month", "sector").agg(F.sum("amount").alias("amount"))


def fill_gaps(cells: DataFrame, months: Sequence[date]) -> DataFrame:
    """Fill gaps so that every sector has exactly one row for each of ``months``.

    ``cells`` must be unique by month and sector. A cell outside ``months`` contributes only its
    sector. Added rows have ``is_reported`` false and nulls in the remaining columns. The result
    is partitioned by sector, and downstream windows reuse that partitioning.
    """
    calendar = month_array(months)
    month_index = F.col("_at")
    sector_window = Window.partitionBy("sector").orderBy(month_index)
    previous_index = F.lag(month_index, 1, 0).over(sector_window)
    end_index = F.when(
        F.lead(month_index).over(sector_window).isNull(), len(months)
    ).otherwise(month_index)
    # Avoid a filter: Spark would push it below the aggregation and normalize every sector twice.
    span_length = F.when(F.col("sector").isNotNull(), end_index - previous_index)
    exploded = (
        repartition_if_small(cells, "sector")
        .withColumn(
            "_at", F.coalesce(F.array_position(calendar, F.col("month")), F.lit(0))
        )
        .withColumns({"_from": previous_index + 1, "_length": span_length})
        .withColumn("_month", F.explode(F.slice(calendar, "_from", "_length")))
    )
    is_reported = F.col("_month").eqNullSafe(F.col("month"))
    value_columns = [name for name in cells.columns if name not in ("month", "sector")]
    return exploded.select(
        F.col("_month").alias("month"),
        "sector",
        *(F.when(is_reported, column(name)).alias(name) for name in value_columns),
        is_reported.alias("is_reported"),
    )


def _select_panel_columns(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    amount = F.coalesce("amount", F.lit(0.0)).alias("amount")
    return df.select(*within, "month", "sector", F.year("month").alias("year"), amount)


def build_dense_panel(cells: DataFrame, months: Sequence[date]) -> DataFrame:
    """Build a zero-filled ``month``, ``sector``, ``year``, ``amount`` panel from unique cells."""
    return _select_panel_columns(
        fill_gaps(cells.select("month", "sector", "amount"), months)
    )


def build_series_panel(reports: DataFrame) -> DataFrame:
    """Build the dense panel with one amount per month and sector, for lags and training."""
    return build_dense_panel(
        get_latest_reports(reports), collect_distinct_months(reports)
    )


def build_panel_tail(reports: DataFrame, n_months: int) -> DataFrame:
    """Build the last ``n_months`` of :func:`build_series_panel` without shuffling earlier ones."""
    months = collect_distinct_months(reports)[-n_months:]
    return build_dense_panel(get_latest_reports_for_months(reports, months), months)


def densify(reports: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return all reports with non-null keys, duplicates included, plus a zero row per empty cell.

    Args:
        within: Columns that identify independent panels, each with its own set of months.
    """
    sector_months = reports.groupBy(*within, "sector").agg(
        F.collect_set("month").alias("_reported")
    )
    if within:
        calendars = reports.groupBy(*within).agg(
            F.collect_set("month").alias("_months")
        )
        sector_months = sector_months.join(calendars, list(within))
    else:
        sector_months = sector_months.withColumn(
            "_months", month_array(collect_distinct_months(reports))
        )
    missing_months = F.explode(F.array_except("_months", "_reported")).alias("month")
    combined = union_by_name(
        [reports, sector_months.select(*within, "sector", missing_months)]
    )
    return _select_panel_columns(drop_null_keys(combined, ["month", "sector"]), within)
