"""DataFrame column utilities."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import column, quoted


def validate_required_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns missing from the table."""
    existing_cols = set(table.columns)
    missing_cols = [name for name in dict.fromkeys(names) if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"missing required column: {', '.join(missing_cols)}")


def select_columns(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by exact name, ignoring duplicates in ``names``."""
    return table.selectExpr(*map(quoted, dict.fromkeys(names)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(table: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    During predicate pushdown, Catalyst inlines a projected expression into each filter, which
    repeats expensive work such as decoding a whole file. Filters on a generator's output are not
    pushed below it, so the columns are produced by a single-row generator.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return table.select("*", F.inline(F.array(F.struct(*fields))))


def drop_null_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key, without re-evaluating the key expressions in the filter."""
    temp_cols = {f"_{key}": column(key) for key in keys}
    valid_df = with_columns_evaluated_once(table, **temp_cols).dropna(
        subset=list(map(quoted, temp_cols))
    )
    return valid_df.withColumns({key: column(f"_{key}") for key in keys}).drop(
        *temp_cols
    )
