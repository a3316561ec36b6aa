"""Time series cross-validation: models are evaluated only on months after their training period.

Features are backward-looking, so computing them once over the full panel is equivalent to
refitting the feature step on each fold's training months. The functions in this module therefore
expect a panel with precomputed features.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.ml.forecaster import LABEL
from panelcast.ml.linear import LinearModel, Moments, monthly_moments, weighted_sum
from panelcast.ml.metrics import score_columns
from panelcast.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class Fold:
    """A split that tests on ``test_start`` through ``test_end`` and trains on all prior months."""

    number: int
    test_start: date
    test_end: date

    def trains(self, month: Column | date) -> Column | bool:
        return month < self.test_start

    def tests(self, month: Column | date) -> Column | bool:
        return (month >= self.test_start) & (month <= self.test_end)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the DataFrame into training and test sets."""
        return df.filter(self.trains(F.col("month"))), df.filter(
            self.tests(F.col("month"))
        )

    def training_moments(self, moments_by_month: Mapping[date, Moments]) -> Moments:
        return Moments.combine(
            moments for month, moments in moments_by_month.items() if self.trains(month)
        )

    def test_rmse(
        self, model: LinearModel, moments_by_month: Mapping[date, Moments]
    ) -> float | None:
        test_moments = [
            moments for month, moments in moments_by_month.items() if self.tests(month)
        ]
        return (
            Moments.combine(test_moments).rmse(model, LABEL) if test_moments else None
        )


def make_holdout_fold(start: date) -> Fold:
    """Create a single fold that tests on all months from ``start`` onward."""
    return Fold(0, start, date.max)


def make_expanding_folds(months: Sequence[date], n_folds: int) -> list[Fold]:
    """Create expanding-window folds with equal test periods, ending at the last month.

    Splits by month rather than by row, so no month is in both the training and test set of a
    fold. Returns an empty list if there are too few months.
    """
    if n_folds < 1:
        raise ValueError("at least one fold is needed")
    test_size = len(months) // (n_folds + 1)
    starts = range(len(months) - n_folds * test_size, len(months), test_size or 1)
    return [
        Fold(i, months[start], months[start + test_size - 1])
        for i, start in enumerate(starts)
    ]


def assign_folds(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Emit each row once per fold it belongs to, prepending ``fold`` and appending ``role``."""
    month = F.col("month")
    roles = (
        F.when(f.trains(month), "train").when(f.tests(month), "test") for f in folds
    )
    exploded_df = df.select(
        "*", F.posexplode(F.array(*roles).cast("array<string>")).alias("fold", "role")
    )
    return exploded_df.filter(F.col("role").isNotNull()).select(
        "fold", *df.columns, "role"
    )


def predict_folds(
    df: DataFrame,
    features: Sequence[str],
    moments_by_month: Mapping[date, Moments],
    folds: Sequence[Fold],
) -> DataFrame:
    """Fit a linear model per fold and predict its test rows.

    Adds ``fold``, ``test_start``, ``n_train`` and ``prediction``.
    """
    model_rows = []
    for fold in folds:
        train_moments = fold.training_moments(moments_by_month)
        model = train_moments.fit(features, LABEL)
        fold_fields = (
            fold.number,
            fold.test_start,
            train_moments.count,
            model.weights,
            model.intercept,
        )
        model_rows += [
            (month, *fold_fields) for month in moments_by_month if fold.tests(month)
        ]
    schema = (
        "month date, fold int, test_start date, n_train bigint, "
        "_weights array<double>, _intercept double"
    )
    # One row per month, so the table is small enough to broadcast.
    models_df = F.broadcast(create_small_dataframe(df.sparkSession, model_rows, schema))
    weights = (F.col("_weights")[i] for i in range(len(features)))
    return (
        df.join(models_df, "month")
        .withColumn("prediction", weighted_sum(features, weights, F.col("_intercept")))
        .drop("_weights", "_intercept")
    )


def cross_validate(
    df: DataFrame, features: Sequence[str], n_folds: int = 5
) -> DataFrame:
    """Compute per-fold metrics for a linear model, in two passes regardless of the fold count."""
    moments_by_month = monthly_moments(df, [*features, LABEL])
    predictions_df = predict_folds(
        df,
        features,
        moments_by_month,
        make_expanding_folds(list(moments_by_month), n_folds),
    )
    metrics_df = predictions_df.groupBy("fold", "test_start", "n_train").agg(
        *score_columns(LABEL)
    )
    return metrics_df.withColumnRenamed("n_rows", "n_test")


def walk_forward(df: DataFrame, features: Sequence[str], start: date) -> DataFrame:
    """Backtest monthly retraining: predict each month from ``start`` using all prior months."""
    moments_by_month = monthly_moments(df, [*features, LABEL])
    test_months = [month for month in list(moments_by_month)[1:] if month >= start]
    folds = [Fold(i, month, month) for i, month in enumerate(test_months)]
    return predict_folds(df, features, moments_by_month, folds)
