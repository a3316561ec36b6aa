"""Forecaster that fits and saves a feature stage, its history and a regressor together."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.ml.linear import LeastSquares, LinearModel
from panelcast.ml.stages import LagRoller, LagRollerModel
from panelcast.ml.trees import Boosting, Forest, TreeModel
from panelcast.operators.features import (
    MISSING_FEATURE_POLICIES,
    Recipe,
    Series,
    add_features,
    build_next_row_features,
)
from panelcast.partitioning import repartition_if_small
from panelcast.sources import files
from panelcast.workspace import checkpoint

LABEL = "amount"

# A sector has one row per calendar month, so no series is long enough to need chunking.
SECTOR_MONTHS = Series("sector", "month", piece_rows=None)
STANDARD_RECIPE = Recipe(LABEL, lags=(1, 3), windows=(3, 6))

_REGRESSORS = {model_cls.__name__: model_cls for model_cls in (LinearModel, TreeModel)}


def add_panel_features(panel: DataFrame, spec: Recipe = STANDARD_RECIPE) -> DataFrame:
    """Add per-sector lag and rolling-window features to a dense panel."""
    return add_features(panel, SECTOR_MONTHS, spec)


@dataclass(frozen=True)
class Forecaster:
    """Predicts a sector's amount one month ahead from its earlier amounts."""

    features: LagRollerModel
    regressor: LinearModel | TreeModel

    @classmethod
    def fit(
        cls,
        panel: DataFrame,
        learner: LeastSquares | Forest | Boosting = Boosting(),
        spec: Recipe = STANDARD_RECIPE,
        policy: str = "fill_zero",
    ) -> "Forecaster":
        """Fit on a dense panel, handling missing features in warm-up rows per ``policy``."""
        features_df = checkpoint(
            add_panel_features(panel.select("month", "sector", LABEL), spec)
        )
        train_df = MISSING_FEATURE_POLICIES[policy](features_df, spec.feature_names)
        return cls.from_regressor(
            learner.fit(train_df, spec.feature_names, LABEL), features_df, spec
        )

    @classmethod
    def from_regressor(
        cls,
        regressor: LinearModel | TreeModel,
        panel: DataFrame,
        spec: Recipe = STANDARD_RECIPE,
    ) -> "Forecaster":
        """Build a forecaster from a fitted regressor, taking the history from ``panel``."""
        feature_model = LagRoller(SECTOR_MONTHS, spec).fit(
            panel.select("month", "sector", LABEL)
        )
        return cls(feature_model, regressor)

    @property
    def recipe(self) -> Recipe:
        return self.features.getRecipe()

    @property
    def history(self) -> DataFrame:
        return self.features.history

    def transform(self, panel: DataFrame) -> DataFrame:
        """Add features and a prediction to each panel row, based on the actual amounts."""
        return self.regressor.predict(self.features.transform(panel))

    def forecast(self, horizon: int = 1, history: DataFrame | None = None) -> DataFrame:
        """Recursively forecast the months after the history, feeding predictions back as amounts.

        Each sector's short history is collected into a single row that every step extends, so
        only one shuffle is needed for any horizon.

        Args:
            history: The last months of a newer panel, to use instead of the fitted history.

        Returns:
            ``sector``, ``horizon``, ``month``, the features and ``prediction``.
        """
        if horizon < 1:
            raise ValueError("horizon must be at least 1")
        newest_first = F.sort_array(F.collect_list(F.struct("month", LABEL)), asc=False)
        sectors_df = (
            repartition_if_small(self.history if history is None else history, "sector")
            .groupBy("sector")
            .agg(
                F.max("month").alias("last_month"), newest_first[LABEL].alias("recent")
            )
        )
        features = build_next_row_features(self.recipe, {LABEL: F.col("recent")})
        step_cols = [f"step{step}" for step in range(1, horizon + 1)]
        for step, step_col in enumerate(step_cols, 1):
            month = F.add_months("last_month", step).alias("month")
            step_forecast = F.struct(
                F.lit(step).alias("horizon"), month, *features, "prediction"
            )
            sectors_df = self.regressor.predict(
                sectors_df.withColumns(features)
            ).withColumns(
                {
                    step_col: step_forecast,
                    "recent": F.array_prepend("recent", F.col("prediction")),
                }
            )
        return sectors_df.select("sector", F.inline(F.array(*step_cols)))

    def save(self, path: str) -> None:
        """Save to a new path. Existing models are never overwritten, since they may be in use."""
        spark = self.history.sparkSession
        files.require_empty_folder(spark, path)
        self.features.write().session(spark).save(f"{path}/features")
        self.regressor.save(spark, f"{path}/regressor")
        metadata = {"regressor": type(self.regressor).__name__}
        files.write_document(spark, f"{path}/forecaster.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        """Load a saved forecaster. An incomplete save is treated as not found."""
        metadata = files.read_json_document(spark, f"{path}/forecaster.json")
        features = LagRollerModel.read().session(spark).load(f"{path}/features")
        return cls(
            features,
            _REGRESSORS[metadata["regressor"]].load(spark, f"{path}/regressor"),
        )
