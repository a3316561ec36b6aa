"""Join side tables of mixed grain to a panel.

A side table is joined at the first grain whose keys it has: month and sector, month, year and
sector, year, sector, or city. Unmatched panel rows get nulls, and null keys never match.
No side table is assumed to be small: Spark broadcasts those whose measured size allows it.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelcast.columns import select_columns, union_by_name, drop_null_keys
from panelcast.functions.headers import GRAINS, KEY_NAMES, find_grain
from panelcast.functions.text import quoted
from panelcast.operators.skew import salted_left_join, build_lookup_table
from panelcast.workspace import materialize

log = logging.getLogger(__name__)

DUPLICATE_POLICIES = ("keep", "most_complete", "error")

# The coarser a table, the more often its values repeat in the result. Joining it later keeps
# those copies out of the shuffles for the finer-grained joins.
_JOIN_ORDER = ("month_sector", "year_sector", "sector", "city", "month", "year")


@dataclass(frozen=True)
class SideJoin:
    """A side table and its join grain, with columns already renamed to their output names."""

    name: str
    grain: str
    table: DataFrame

    @property
    def keys(self) -> list[str]:
        return list(GRAINS[self.grain])

    @property
    def brings_city(self) -> bool:
        return self.grain != "city" and "city" in self.table.columns

    @property
    def turn(self) -> int:
        """Rank in the join order. The table that provides ``city`` must precede joins on it."""
        rank = _JOIN_ORDER.index(self.grain)
        return min(rank, _JOIN_ORDER.index("sector")) if self.brings_city else rank


@dataclass(frozen=True)
class MergePlan:
    """The output columns, ordered joins and skipped tables of a merge."""

    header: list[str]
    joins: list[SideJoin]
    skipped: dict[str, str]


@dataclass(frozen=True)
class MergeResult:
    """The merged table and the reason for each skipped side table."""

    table: DataFrame
    skipped: dict[str, str]


def get_join_keys(side_df: DataFrame) -> list[str]:
    """Return the join keys of a table with canonical keys, or an empty list if it has none."""
    return list(GRAINS.get(find_grain(side_df.columns), ()))


def sector_city_map(tables: Iterable[DataFrame]) -> DataFrame | None:
    """Return the distinct sector-city pairs across tables, or None if no table has both keys."""
    pairs = [
        df.select("sector", "city")
        for df in tables
        if {"sector", "city"} <= set(df.columns)
    ]
    return (
        drop_null_keys(union_by_name(pairs), ["sector", "city"]).distinct()
        if pairs
        else None
    )


def select_keys_and_measures(side_df: DataFrame) -> DataFrame:
    """Select a side table's join keys and numeric columns, dropping text and unused keys."""
    numeric_columns = [
        f.name for f in side_df.schema if isinstance(f.dataType, NumericType)
    ]
    return select_columns(
        side_df,
        [*get_join_keys(side_df), *(n for n in numeric_columns if n not in KEY_NAMES)],
    )


def aggregate_by_key(
    side_df: DataFrame, keys: Sequence[str], aggregate: Column
) -> DataFrame:
    """Aggregate a side table to join to a dense panel, where only keys without sector can skew."""
    if "sector" in keys:
        return side_df.groupBy(*keys).agg(aggregate)
    return build_lookup_table(side_df, keys, aggregate)


def most_complete(side_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the fewest nulls per key; break ties by greatest values in column order."""
    value_columns = [quoted(name) for name in side_df.columns if name not in keys]
    non_null_count = " + ".join(
        ["0", *(f"int({name} IS NOT NULL)" for name in value_columns)]
    )
    best_row = F.expr(
        f"max(struct({', '.join([f'{non_null_count} AS _filled', *value_columns])}))"
    )
    deduplicated = aggregate_by_key(
        drop_null_keys(side_df, keys), keys, best_row.alias("_best")
    ).select(*keys, "_best.*")
    return select_columns(deduplicated, side_df.columns)


def plan_merge(
    panel_columns: Sequence[str],
    side_tables: Mapping[str, DataFrame],
    bridge: DataFrame | None = None,
) -> MergePlan:
    """Plan the side table joins and output column names, using only column names.

    Side columns follow the panel's in the order of ``side_tables``. A name that collides, ignoring
    case, is suffixed with ``_`` and its table's name. Before the first join on city, a panel
    without ``city`` is joined to the bridge: by default, the sector-city pairs of ``side_tables``.
    """
    output_columns = list(panel_columns)
    joins = []
    skipped = {}

    def add_join(name: str, grain: str, side_df: DataFrame) -> None:
        renamed_columns = []
        for column_name in side_df.columns:
            if column_name not in GRAINS[grain]:
                while column_name.lower() in map(str.lower, output_columns):
                    column_name = f"{column_name}_{name}"
                output_columns.append(column_name)
            renamed_columns.append(column_name)
        joins.append(SideJoin(name, grain, side_df.toDF(*renamed_columns)))

    for name, side_df in side_tables.items():
        grain = find_grain(side_df.columns)
        if grain == "city" and "city" not in output_columns:
            bridge_df = (
                sector_city_map(side_tables.values()) if bridge is None else bridge
            )
            if bridge_df is not None:
                add_join("sector_city_map", "sector", bridge_df)
        if grain is None or (grain == "city" and "city" not in output_columns):
            skipped[name] = "no_key" if grain is None else "no_bridge"
            log.warning("skipping side table %s: %s", name, skipped[name])
        else:
            add_join(name, grain, side_df)
    return MergePlan(output_columns, sorted(joins, key=lambda join: join.turn), skipped)


def merge_side_tables(
    panel: DataFrame,
    side_tables: Mapping[str, DataFrame],
    on_duplicate: str = "keep",
    bridge: DataFrame | None = None,
    materialize_result: bool = False,
) -> MergeResult:
    """Left-join side tables to a panel as planned by :func:`plan_merge`.

    Args:
        side_tables: Tables by name, with canonical keys. Those that cannot be joined are skipped.
        on_duplicate: How to handle duplicate join keys: ``keep`` emits a row for each match,
            ``most_complete`` deduplicates the side table, and ``error`` raises ``ValueError``.
        materialize_result: Compute the merge once, for a result that is read repeatedly. Tables
            keyed only by month or year are still joined lazily, to avoid storing them per sector.
    """
    if on_duplicate not in DUPLICATE_POLICIES:
        raise ValueError(f"on_duplicate must be one of {DUPLICATE_POLICIES}")
    if "year" not in panel.columns:
        panel = panel.withColumn("year", F.year("month"))
    plan = plan_merge(panel.columns, side_tables, bridge)
    n_location_joins = sum(
        join.turn < _JOIN_ORDER.index("month") for join in plan.joins
    )
    panel = _join_all(panel, plan.joins[:n_location_joins], on_duplicate)
    if materialize_result:
        panel = materialize(panel, "merged-table")
    panel = _join_all(panel, plan.joins[n_location_joins:], on_duplicate)
    return MergeResult(select_columns(panel, plan.header), plan.skipped)


def _join_all(
    panel: DataFrame, joins: Sequence[SideJoin], on_duplicate: str
) -> DataFrame:
    for join in joins:
        log.info("attaching %s by %s", join.name, join.grain)
        if on_duplicate == "keep":
            panel = salted_left_join(panel, join.table, join.keys)
        elif on_duplicate == "most_complete":
            panel = panel.join(most_complete(join.table, join.keys), join.keys, "left")
        else:
            require_unique_keys(join.table, join.keys, join.name)
            panel = panel.join(join.table, join.keys, "left")
    return panel


def join_side_table(
    panel: DataFrame,
    side_df: DataFrame,
    name: str,
    on_duplicate: str = "keep",
    bridge: DataFrame | None = None,
) -> DataFrame:
    """Left-join a single side table, raising ``ValueError`` if it cannot be joined."""
    result = merge_side_tables(panel, {name: side_df}, on_duplicate, bridge)
    if result.skipped:
        raise ValueError(f"cannot attach {name}: {result.skipped[name]}")
    return result.table


def require_unique_keys(df: DataFrame, keys: list[str], name: str) -> None:
    """Raise ``ValueError`` with an example if any non-null key is duplicated."""
    duplicate = (
        df.select(keys).dropna().groupBy(keys).count().filter("count > 1").first()
    )
    if duplicate is not None:
        raise ValueError(f"{name} repeats a key: {duplicate.asDict()}")
