"""Resolve a table's key and target columns by name.

The matching rules have two implementations. The Python functions take the column names of one
DataFrame. The ``find_column_index`` and ``target_position`` expressions take an array column of
header names, so millions of input files can be matched in one Spark job. Matching is
case-insensitive, earlier candidates take priority, and ties go to the rightmost column.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted source column names for each key, in priority order.
KEY_NAMES = {
    "month": ("month", "date"),
    "year": ("year", "data_year", "city_indicator_data_year", "stat_year"),
    "sector": ("sector", "sector_id"),
    "city": ("city", "city_id", "city_name"),
}

# Known target column names, and the keywords that a fallback match must contain.
TARGET_NAMES = (
    "amount_new_house_transactions",
    "amount_new_house_transaction",
    "amount_of_new_house_transactions",
    "amount_of_new_house_transaction",
)
TARGET_WORDS = ("amount", "new", "house", "trans")

# Join keys between a side table and the panel. A table's grain is the first entry it fully matches.
GRAINS = {
    "month_sector": ("month", "sector"),
    "month": ("month",),
    "year_sector": ("year", "sector"),
    "year": ("year",),
    "sector": ("sector",),
    "city": ("city",),
}


def find_column(names: Sequence[str], candidates: Sequence[str]) -> str | None:
    """Return the column name matching the highest-priority candidate, or None."""
    matches = (
        name
        for candidate in candidates
        for name in reversed(names)
        if name.lower() == candidate.lower()
    )
    return next(matches, None)


def find_target(names: Sequence[str]) -> str | None:
    """Find the target column by known name, falling back to the leftmost with all keywords."""
    keyword_matches = (
        name
        for name in names
        if all(word in name.lower().replace(" ", "") for word in TARGET_WORDS)
    )
    return find_column(names, TARGET_NAMES) or next(keyword_matches, None)


def find_grain(keys: Collection[str]) -> str | None:
    """Return the grain of a table with these keys, or None if it cannot be joined to the panel."""
    return next(
        (grain for grain, join_keys in GRAINS.items() if set(join_keys) <= set(keys)),
        None,
    )


def find_column_index(header: Column, candidates: Sequence[str]) -> Column:
    """Return the zero-based header index of the :func:`find_column` match, or null."""
    priority = F.array(*map(F.lit, reversed(candidates)))
    return _best_match_index(
        header, lambda name, index: (F.array_position(priority, F.lower(name)), index)
    )


def target_position(header: Column) -> Column:
    """Return the zero-based header index of the :func:`find_target` match, or null."""

    def score_keyword_match(name: Column, index: Column) -> tuple[Column, Column]:
        normalized_name = F.replace(F.lower(name), F.lit(" "))
        return (
            reduce(and_, map(normalized_name.contains, TARGET_WORDS)).cast("int"),
            -index,
        )

    return F.coalesce(
        find_column_index(header, TARGET_NAMES),
        _best_match_index(header, score_keyword_match),
    )


def _best_match_index(
    header: Column, score_fn: Callable[..., tuple[Column, Column]]
) -> Column:
    """Return the index of the name with the highest positive score, then the highest tiebreak."""

    def build_match(name: Column, index: Column) -> Column:
        score, tiebreak = score_fn(name, index)
        return F.struct(
            score.alias("score"), tiebreak.alias("tiebreak"), index.alias("at")
        )

    matches = F.filter(
        F.transform(header, build_match), lambda match: match["score"] > 0
    )
    return F.array_max(matches)["at"]
