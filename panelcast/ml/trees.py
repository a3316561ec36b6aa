"""Random forests and gradient-boosted trees, fitted on all training rows as MLlib models.

MLlib trains a forest's trees in parallel, in a few passes. Boosting needs one pass per level of
each tree, so it uses the compact binned blocks of :mod:`panelcast.ml.boosting`.
"""

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from panelcast.functions.numbers import finite, finite_or_zero
from panelcast.functions.text import column, quoted
from panelcast.ml import boosting
from panelcast.sources import files

_VALUES_PER_TASK = 1_500_000

_COLUMN_PARAMS = {"featuresCol": "_features", "predictionCol": "_prediction"}
_MODEL_CLASSES = {
    cls.__name__: cls for cls in (GBTRegressionModel, RandomForestRegressionModel)
}


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble over named features. Missing values are treated as zero."""

    features: Sequence[str]
    ensemble: GBTRegressionModel | RandomForestRegressionModel

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, reading only the features used in a split."""
        used_indices = set(
            map(int, re.findall(r"\(feature (\d+) ", self.ensemble.toDebugString))
        )
        input_cols = [
            name if i in used_indices else None for i, name in enumerate(self.features)
        ]
        vector_df = df.withColumn(
            "_features", array_to_vector(_build_feature_array(input_cols))
        )
        scored_df = self.ensemble.transform(vector_df).withColumn(
            output_col, F.col("_prediction")
        )
        return scored_df.drop("_features", "_prediction")

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share of the reduction in squared error."""
        return dict(
            zip(self.features, self.ensemble.featureImportances.toArray().tolist())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.ensemble.write().session(spark).save(f"{path}/ensemble")
        metadata = {
            "kind": type(self.ensemble).__name__,
            "features": list(self.features),
        }
        files.write_document(spark, f"{path}/trees.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        metadata = files.read_json_document(spark, f"{path}/trees.json")
        ensemble = (
            _MODEL_CLASSES[metadata["kind"]]
            .read()
            .session(spark)
            .load(f"{path}/ensemble")
        )
        return cls(metadata["features"], ensemble)


@dataclass(frozen=True)
class TrainingSet:
    """Training data in a deterministic order, reusable across any number of ensembles.

    ``points`` has the features as one vector; ``table`` has the same rows, partitioning and order
    with one column per feature. Neither is persisted, since each learner caches its own format.
    """

    features: Sequence[str]
    points: DataFrame
    table: DataFrame
    n_rows: int

    @classmethod
    def prepare(
        cls, df: DataFrame, features: Sequence[str], label: str
    ) -> "TrainingSet":
        n_rows = df.count()
        if n_rows == 0:
            raise ValueError("there are no rows to learn from")
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            parallelism, math.ceil(n_rows * len(features) / _VALUES_PER_TASK)
        )

        def partition_and_sort(points_df: DataFrame) -> DataFrame:
            # Sampling depends on partition and row position. Deriving both from the content hash
            # makes a seed produce the same trees regardless of the input partitioning.
            partitioned_df = points_df.repartition(n_partitions, "content")
            return partitioned_df.sortWithinPartitions("content").drop("content")

        array_df = _to_training_points(
            df, features, {"_features": _build_feature_array(features)}, label
        )
        points = array_df.withColumn("_features", array_to_vector(F.col("_features")))
        feature_exprs = {
            f"_value{i}": finite_or_zero(name) for i, name in enumerate(features)
        }
        table = _to_training_points(df, features, feature_exprs, label)
        return cls(
            list(features),
            partition_and_sort(points),
            partition_and_sort(table),
            n_rows,
        )

    def only(self, features: Sequence[str]) -> "TrainingSet":
        """Select a subset of the features, preserving the rows and their order."""
        indices = [self.features.index(name) for name in features]
        slicer = VectorSlicer(inputCol="_all", outputCol="_features", indices=indices)
        points = slicer.transform(
            self.points.withColumnRenamed("_features", "_all")
        ).drop("_all")
        table = self.table.select(*(self.table.columns[i] for i in indices), "label")
        return TrainingSet(list(features), points, table, self.n_rows)


def _build_feature_array(features: Sequence[str | None]) -> Column:
    """Build a feature array, using zero for missing values and for ``None`` feature names.

    NaN and infinity are replaced with ``transform``, since per-column expressions on a wide table
    would generate a method too large for the JVM to compile. Spark interprets ``transform``
    without codegen, so rows with only finite values skip it.
    """
    sql = ", ".join(
        "0D" if n is None else f"coalesce(double({quoted(n)}), 0D)" for n in features
    )
    values = F.expr(f"array({sql})")
    is_finite = (F.array_min(values) > -math.inf) & (F.array_max(values) < math.inf)
    cleaned = F.transform(values, lambda value: F.coalesce(finite(value), F.lit(0.0)))
    return F.when(is_finite, values).otherwise(cleaned)


def _to_training_points(
    df: DataFrame,
    features: Sequence[str],
    feature_exprs: Mapping[str, Column],
    label: str,
) -> DataFrame:
    """Select each row's feature values, label and ``content`` hash.

    The hash includes other atomic columns, such as keys, to distinguish otherwise identical rows.
    An array hashes the same as its elements, so ``content`` is the same whether ``feature_exprs``
    holds one array or one column per feature.
    """
    other_fields = [
        f
        for f in df.schema
        if f.name not in features and isinstance(f.dataType, AtomicType)
    ]
    return df.withColumns(dict(feature_exprs)).select(
        *feature_exprs,
        finite_or_zero(label).alias("label"),
        F.xxhash64(*feature_exprs, *(column(f.name) for f in other_fields)).alias(
            "content"
        ),
    )


class _Ensemble(ABC):
    def fit(self, df: DataFrame, features: Sequence[str], label: str) -> TreeModel:
        return self.grow(TrainingSet.prepare(df, features, label))

    @abstractmethod
    def grow(self, train_set: TrainingSet) -> TreeModel:
        """Fit an ensemble with this learner's hyperparameters."""


@dataclass(frozen=True)
class Forest(_Ensemble):
    """Trains a random forest.

    Each split considers a ``feature_share`` fraction of the features, each with up to ``max_bins``
    quantile bins.
    """

    trees: int = 12
    max_depth: int = 6
    feature_share: float = 0.7
    max_bins: int = 128
    seed: int = 7

    def grow(self, train_set: TrainingSet) -> TreeModel:
        return TreeModel(train_set.features, self._estimator().fit(train_set.points))

    def _estimator(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            **_COLUMN_PARAMS,
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxBins=self.max_bins,
            seed=self.seed,
        )


@dataclass(frozen=True)
class Boosting(_Ensemble):
    """Trains gradient-boosted trees, scaling each residual correction by ``learning_rate``."""

    trees: int = 8
    max_depth: int = 4
    learning_rate: float = 0.7
    subsample: float = 1.0
    max_bins: int = 128
    seed: int = 7

    def grow(self, train_set: TrainingSet) -> TreeModel:
        return fit_boosted_models(train_set, [self])[self]

    def _estimator(self) -> GBTRegressor:
        return GBTRegressor(
            **_COLUMN_PARAMS,
            maxIter=self.trees,
            maxDepth=self.max_depth,
            # Halve the rate because MLlib fits each tree to twice the residual.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.subsample,
            maxBins=self.max_bins,
            seed=self.seed,
        )


def fit_boosted_models(
    train_set: TrainingSet, learners: Sequence[Boosting]
) -> dict[Boosting, TreeModel]:
    """Fit one model per learner. Learners with the same binning share each pass over the data."""
    learners_by_binning: dict[tuple[int, int], list[Boosting]] = {}
    for learner in dict.fromkeys(learners):
        learners_by_binning.setdefault((learner.max_bins, learner.seed), []).append(
            learner
        )
    models = {}
    for group in learners_by_binning.values():
        estimators = [learner._estimator() for learner in group]
        models |= zip(
            group, boosting.fit_ensembles(estimators, train_set.table, train_set.n_rows)
        )
    return {
        learner: TreeModel(train_set.features, models[learner]) for learner in learners
    }
