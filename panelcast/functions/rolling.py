"""Rolling statistics as window expressions.

Each statistic is derived from a few base aggregates of the window, such as count and sum.
Statistics over the same window share these aggregates, so each is computed only once.
Nulls occupy a position in the window but are excluded from its values.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F

WindowAggregates = Mapping[str, Column] | Column

AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "count": F.count,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "variance": F.var_samp,
    "values": F.collect_list,
    "latest": F.last,
}

# Aggregates that can be merged from the partial aggregates of a window's two halves.
MERGEABLE_AGGREGATES = ("count", "sum", "min", "max", "variance")


@dataclass(frozen=True)
class Statistic:
    """A statistic's formula and the aggregates it requires in addition to the count."""

    parts: tuple[str, ...]
    formula: Callable[[WindowAggregates], Column]


def _median(window: WindowAggregates) -> Column:
    sorted_values = F.sort_array(window["values"])
    count = window["count"].cast("int")
    lower_index = F.shiftright(count - 1, 1)
    upper_index = F.shiftright(count, 1)
    return F.get(sorted_values, lower_index) / 2 + F.get(sorted_values, upper_index) / 2


def _rank(window: WindowAggregates) -> Column:
    """Return the rank of the window's latest value, using the average rank for ties."""
    asc_rank = F.array_position(F.sort_array(window["values"]), window["latest"])
    desc_rank = F.array_position(
        F.sort_array(window["values"], asc=False), window["latest"]
    )
    return (asc_rank + window["count"] + 1 - desc_rank) / 2


def _standardised_sum(window: WindowAggregates, power: int) -> Column:
    """Return the sum of the z-scores, each raised to ``power``, or null if all values are equal."""
    mean = F.try_divide(window["sum"], window["count"])
    deviations = F.transform(window["values"], lambda value: value - mean)
    total = F.aggregate(
        deviations, F.lit(0.0), lambda acc, d: acc + reduce(mul, [d] * power)
    )
    return F.try_divide(total, F.pow(window["variance"], power / 2))


def _sample_skewness(window: WindowAggregates) -> Column:
    n = window["count"].cast("double")
    return F.when(n > 2, _standardised_sum(window, 3) * n / ((n - 1) * (n - 2)))


def _sample_kurtosis(window: WindowAggregates) -> Column:
    n = window["count"].cast("double")
    numerator = _standardised_sum(window, 4) * n * (n + 1) / (n - 1) - 3 * (n - 1) * (
        n - 1
    )
    return F.when(n > 3, numerator / ((n - 2) * (n - 3)))


STATISTICS = {
    "mean": Statistic(("sum",), lambda w: F.try_divide(w["sum"], w["count"])),
    "std": Statistic(("variance",), lambda w: F.sqrt(w["variance"])),
    "min": Statistic(("min",), lambda w: w["min"]),
    "max": Statistic(("max",), lambda w: w["max"]),
    "sum": Statistic(("sum",), lambda w: F.coalesce(w["sum"], F.lit(0.0))),
    "count": Statistic((), lambda w: w["count"].cast("double")),
    "var": Statistic(("variance",), lambda w: w["variance"]),
    "sem": Statistic(
        ("variance",), lambda w: F.sqrt(F.try_divide(w["variance"], w["count"] - 1))
    ),
    "skew": Statistic(("values", "sum", "variance"), _sample_skewness),
    "kurt": Statistic(("values", "sum", "variance"), _sample_kurtosis),
    "median": Statistic(("values",), _median),
    "rank": Statistic(("values", "latest"), _rank),
    # Covariance and correlation of a column with itself.
    "cov": Statistic(("variance",), lambda w: w["variance"]),
    "corr": Statistic(("variance",), lambda w: F.when(w["variance"] > 0, 1.0)),
}


def get_required_aggregates(statistics: Iterable[str]) -> list[str]:
    """Return the names of the aggregates required by the given statistics."""
    return sorted({"count"}.union(*(STATISTICS[name].parts for name in statistics)))


def compute_aggregates(window: Column) -> dict[str, Column]:
    """Compute all aggregates for a window given as an array, ordered newest first."""
    values = F.array_compact(window)
    count = F.array_size(values)
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    mean = F.try_divide(total, count)
    sum_sq_dev = F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + (value - mean) ** 2
    )
    min_value = F.array_min(values)
    max_value = F.array_max(values)
    return {
        "count": count,
        "sum": total,
        "min": min_value,
        "max": max_value,
        "variance": _variance(sum_sq_dev, count, min_value == max_value),
        "values": values,
        "latest": F.get(window, 0),
    }


def _variance(sum_sq_dev: Column, count: Column, all_equal: Column) -> Column:
    return F.when(
        count > 1, F.when(all_equal, 0.0).otherwise(F.try_divide(sum_sq_dev, count - 1))
    )


def merge_aggregates(
    left: WindowAggregates, right: WindowAggregates
) -> dict[str, Column]:
    """Merge the partial aggregates of a window's two halves. Either half may be null.

    Variances are merged with the pairwise update of Chan, Golub and LeVeque (1979). Nothing is
    subtracted from a running total, so a large value causes no precision loss after it leaves
    the window.
    """
    zero = F.lit(0)
    count = F.coalesce(left["count"], zero) + F.coalesce(right["count"], zero)
    min_value = F.least(left["min"], right["min"])
    max_value = F.greatest(left["max"], right["max"])
    delta = F.try_divide(left["sum"], left["count"]) - F.try_divide(
        right["sum"], right["count"]
    )
    sum_sq_dev = (
        F.coalesce(left["variance"] * (left["count"] - 1), zero)
        + F.coalesce(right["variance"] * (right["count"] - 1), zero)
        + F.coalesce(
            delta * delta * F.try_divide(left["count"] * right["count"], count), zero
        )
    )
    return {
        "count": count,
        "sum": F.coalesce(left["sum"] + right["sum"], left["sum"], right["sum"]),
        "min": min_value,
        "max": max_value,
        "variance": _variance(sum_sq_dev, count, min_value == max_value),
    }
