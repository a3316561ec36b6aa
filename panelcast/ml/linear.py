"""Least-squares regression from aggregated moments.

A linear fit needs only the row count and the column means and covariances. Spark aggregates these
sufficient statistics per month in one pass. Any range of months and any subset of the features can
then be fitted and scored from them, so cross-validation, backtests and feature pruning scan the
data once instead of once per fit.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import MAX_MONTHS
from panelcast.functions.numbers import finite_or_zero
from panelcast.sources import files

# Relative singular value cutoff below which the standardised inputs are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``intercept`` plus a weighted sum of features, treating missing values as zero."""

    features: Sequence[str]
    weights: Sequence[float]
    intercept: float

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        return df.withColumn(
            output_col, weighted_sum(self.features, self.weights, self.intercept)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_document(spark, f"{path}/linear.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(**files.read_json_document(spark, f"{path}/linear.json"))


def weighted_sum(
    features: Sequence[str],
    weights: Iterable[Column | float],
    intercept: Column | float,
) -> Column:
    terms = (finite_or_zero(name) * weight for name, weight in zip(features, weights))
    return sum(terms, F.lit(intercept))


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of centred cross-products) of a dataset."""

    names: Sequence[str]
    count: int
    means: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def combine(parts: Iterable["Moments"]) -> "Moments":
        """Merge partial moments into the moments of the combined dataset."""
        parts = list(parts)
        if not parts:
            raise ValueError("there are no rows to learn from")
        count = sum(part.count for part in parts)
        # Shift by the first part's means so that constant columns stay exactly constant.
        shift = parts[0].means
        means = shift + sum(part.count * (part.means - shift) for part in parts) / count
        scatter = sum(
            part.scatter + part.count * np.outer(part.means - means, part.means - means)
            for part in parts
        )
        return Moments(parts[0].names, count, means, scatter)

    def fit(self, features: Sequence[str], label: str) -> LinearModel:
        """Fit least squares with an intercept, using the minimum-norm solution if not unique."""
        x_idx = [self.names.index(name) for name in features]
        y_idx = self.names.index(label)
        scale = np.sqrt(np.diag(self.scatter)[x_idx])
        scale[scale == 0] = 1
        correlations = self.scatter[np.ix_(x_idx, x_idx)] / np.outer(scale, scale)
        solution = np.linalg.lstsq(
            correlations, self.scatter[x_idx, y_idx] / scale, _COLLINEARITY_TOLERANCE
        )
        weights = solution[0] / scale
        intercept = self.means[y_idx] - self.means[x_idx] @ weights
        return LinearModel(list(features), weights.tolist(), float(intercept))

    def rmse(self, model: LinearModel, label: str) -> float:
        """Compute a linear model's root mean squared error from these moments."""
        indices = [self.names.index(name) for name in (*model.features, label)]
        coefficients = np.array([*model.weights, -1.0])
        bias = model.intercept + self.means[indices] @ coefficients
        variance = (
            coefficients
            @ self.scatter[np.ix_(indices, indices)]
            @ coefficients
            / self.count
        )
        return float(np.sqrt(max(variance, 0.0) + bias**2))


def monthly_moments(df: DataFrame, columns: Sequence[str]) -> dict[date, Moments]:
    """Compute the moments of the given columns for each month, in month order."""
    return _collect_moments(df, columns, F.col("month"))


def _collect_moments(df: DataFrame, columns: Sequence[str], group_key: Column) -> dict:
    n_cols = len(columns)
    values = (finite_or_zero(name).alias(f"x{i}") for i, name in enumerate(columns))
    pairs = combinations_with_replacement(range(n_cols), 2)
    stats_df = (
        df.select(group_key.alias("part"), *values)
        .groupBy("part")
        .agg(
            F.count("*"),
            F.expr(f"array({', '.join(f'avg(x{i})' for i in range(n_cols))})"),
            F.expr(f"array({', '.join(f'max(x{i})' for i in range(n_cols))})"),
            F.expr(f"array({', '.join(f'covar_pop(x{i}, x{j})' for i, j in pairs)})"),
        )
    )
    group_stats = stats_df.orderBy("part").limit(MAX_MONTHS + 1).collect()
    if len(group_stats) > MAX_MONTHS:
        raise ValueError(
            f"more than {MAX_MONTHS} distinct months; is this the right column?"
        )

    moments = {}
    for key, count, means, max_values, covariances in group_stats:
        upper = np.zeros((n_cols, n_cols))
        upper[np.triu_indices(n_cols)] = covariances
        # Use the maximum for constant columns: it is exact, while the mean can have rounding error.
        means = np.where(np.diag(upper) == 0, max_values, means)
        moments[key] = Moments(
            list(columns), count, means, count * (upper + np.triu(upper, 1).T)
        )
    return moments


@dataclass(frozen=True)
class LeastSquares:
    """Unregularised linear regression with an intercept, for up to a few dozen features."""

    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
        moments = _collect_moments(df, [*features, label], F.lit("all"))
        return Moments.combine(moments.values()).fit(features, label)
