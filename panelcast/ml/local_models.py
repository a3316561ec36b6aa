"""One linear forecaster for each of many independent panels, such as one per delivered folder.

Each task reduces its rows of a panel to the small R factor of their QR decomposition. A panel's
partial factors are then merged into the factor of all its rows, so a large panel is spread across
many tasks and a small one needs no separate job. Short panels often have fewer distinct rows than
features, and QR reveals this rank deficiency more reliably than the normal equations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numbers import finite_or_zero
from panelcast.ml.forecaster import LABEL, STANDARD_RECIPE, Forecaster
from panelcast.ml.linear import LinearModel, weighted_sum
from panelcast.operators import deliveries
from panelcast.operators.features import Series, add_features, build_next_row_features
from panelcast.operators.folder_tables import build_folder_panels
from panelcast.operators.history import get_history_tail
from panelcast.operators.skew import build_lookup_table
from panelcast.shipping import ship_package
from panelcast.sources.csv_files import MAIN_FILE
from panelcast.sources.sinks import write_json, write_parquet
from panelcast.workspace import materialize

_SERIES = Series(("folder", "sector"), "month", piece_rows=None)
_FEATURES = STANDARD_RECIPE.feature_names
# Singular values below this fraction of the feature matrix norm are treated as zero.
_EPSILON = 1e-12
_MODELS = "folder string, weights array<double>, intercept double, n_train bigint, test_rmse double"


@dataclass(frozen=True)
class LocalForecasters:
    """Per-folder ``weights`` and ``intercept`` in ``models``, plus each panel's latest rows."""

    models: DataFrame
    history: DataFrame

    @classmethod
    def fit(cls, panels: DataFrame) -> "LocalForecasters":
        """Fit a minimum-norm least-squares model on all rows of each ``folder``.

        ``test_rmse`` is the holdout error on the folder's last month when training on the earlier
        months, or null if there are none. Folders whose amounts cause overflow get no model.
        """
        ship_package(panels.sparkSession)
        features_df = materialize(
            add_features(panels, _SERIES, STANDARD_RECIPE), "folder-features"
        )
        last_months = build_lookup_table(
            features_df, ["folder"], F.max("month").alias("last_month")
        )
        train_df = features_df.join(last_months, "folder").select(
            "folder",
            (F.col("month") == F.col("last_month")).alias("is_last"),
            F.lit(1.0).alias("one"),
            *(finite_or_zero(name).alias(name) for name in (*_FEATURES, LABEL)),
        )
        factors_df = train_df.sortWithinPartitions("folder").mapInPandas(
            _factorize,
            "folder string, is_last boolean, n_rows bigint, factor array<double>",
        )
        models_df = factors_df.groupBy("folder").applyInPandas(
            _fit_folder_model, _MODELS
        )
        return cls(models_df, get_history_tail(features_df, _SERIES, STANDARD_RECIPE))

    def save(self, path: str) -> "LocalForecasters":
        """Overwrite both tables and return forecasters backed by the written data."""
        return LocalForecasters(
            write_parquet(self.models, f"{path}/models"),
            write_parquet(
                self.history.sortWithinPartitions("folder"), f"{path}/history"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LocalForecasters":
        return cls(
            spark.read.parquet(f"{path}/models"), spark.read.parquet(f"{path}/history")
        )

    def of(self, folder: str) -> Forecaster:
        """Return one folder's forecaster, for direct scoring or to save for the scoring jobs."""
        folder_filter = F.col("folder") == folder
        model_row = self.models.where(folder_filter).first()
        if model_row is None:
            raise ValueError(f"folder {folder} has no model")
        regressor = LinearModel(_FEATURES, model_row.weights, model_row.intercept)
        return Forecaster.from_regressor(regressor, self.history.where(folder_filter))

    def forecast(self) -> DataFrame:
        """Return a ``prediction`` per folder and sector for the month after the folder's last."""
        recent_amounts = F.sort_array(
            F.collect_list(F.struct("month", LABEL)), asc=False
        )[LABEL]
        next_df = self.history.groupBy("folder", "sector").agg(
            F.add_months(F.max("month"), 1).alias("month"),
            recent_amounts.alias("recent"),
        )
        features_df = next_df.withColumns(
            build_next_row_features(STANDARD_RECIPE, {LABEL: F.col("recent")})
        )
        weights = (F.col("weights")[i] for i in range(len(_FEATURES)))
        prediction = weighted_sum(_FEATURES, weights, F.col("intercept")).alias(
            "prediction"
        )
        return features_df.join(self.models, "folder").select(
            "folder", "sector", "month", prediction, "n_train", "test_rmse"
        )


def forecast_folders(
    files_df: DataFrame, output: str, main_file: str = MAIN_FILE
) -> DataFrame:
    """Fit a model per folder from the delivered files and return the forecasts.

    Overwrites ``models``, ``history``, ``forecasts`` and ``problems`` under ``output``.
    ``problems`` lists each folder that has no forecast, with the reason.
    """
    is_main = F.col("file_name") == main_file
    main_content_df = files_df.withColumn("content", F.when(is_main, F.col("content")))
    decoded = materialize(
        deliveries.decode_csv_files(main_content_df, main_file), "decoded-files"
    )
    fitted = LocalForecasters.fit(build_folder_panels(decoded)).save(output)

    status = F.col("status")
    reason = (
        F.when(status != "ok", status)
        .when(F.col("has_rows"), "overflow")
        .otherwise("no_rows")
    )
    non_empty = fitted.history.select(
        "folder", F.lit(True).alias("has_rows")
    ).distinct()
    failed = deliveries.resolve_main_file_columns(decoded).join(
        fitted.models, "folder", "left_anti"
    )
    problems = failed.join(non_empty, "folder", "left").select(
        "folder", reason.alias("reason")
    )
    write_json(problems, f"{output}/problems")
    return write_parquet(fitted.forecast(), f"{output}/forecasts")


def _factorize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = batch.iloc[:, 2:].to_numpy()
        yield pd.DataFrame(
            (
                *group_key,
                len(row_indices),
                np.linalg.qr(values[row_indices], "r").ravel(),
            )
            for group_key, row_indices in batch.groupby(
                ["folder", "is_last"]
            ).indices.items()
        )


def _fit_folder_model(parts: pd.DataFrame) -> pd.DataFrame:
    """Fit one folder's model from its partial R factors."""
    all_parts = parts
    test = parts[parts.is_last]
    train = parts[~parts.is_last]
    with np.errstate(over="ignore"):
        if not np.isfinite(np.linalg.norm(_stack_factors(all_parts))):
            return pd.DataFrame()
    test_rmse = None
    if len(train):
        errors = _stack_factors(test) @ np.append(
            _solve_least_squares(_stack_factors(train)), -1
        )
        test_rmse = np.linalg.norm(errors) / np.sqrt(test.n_rows.sum())
    intercept, *weights = _solve_least_squares(_stack_factors(all_parts))
    return pd.DataFrame(
        [(parts.folder.iloc[0], weights, intercept, parts.n_rows.sum(), test_rmse)]
    )


def _stack_factors(parts: pd.DataFrame) -> np.ndarray:
    return np.concatenate(parts.factor.tolist()).reshape(-1, len(_FEATURES) + 2)


def _solve_least_squares(stacked_factors: np.ndarray) -> np.ndarray:
    """Return the intercept and weights. Below its first row, R is the factor of centred data."""
    factor = np.linalg.qr(stacked_factors, "r")
    u, singular_values, vt = np.linalg.svd(factor[1:, 1:-1], full_matrices=False)
    nonzero = singular_values > _EPSILON * np.linalg.norm(factor[:, 1:-1])
    weights = vt[nonzero].T @ (
        u[:, nonzero].T @ factor[1:, -1] / singular_values[nonzero]
    )
    return np.append(
        (factor[0, -1] - factor[0, 1:-1] @ weights) / factor[0, 0], weights
    )
