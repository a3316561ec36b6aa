"""Tests for gradient boosting on binned blocks, using MLlib as the reference."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.ml import binning
from panelcast.ml.trees import Boosting, TrainingSet, TreeModel, fit_boosted_models

FEATURES = ["constant", "skewed", "sparse", "few"]


def create_noisy_df(spark, num_rows):
    def hash_to_uniform(salt):
        return F.pmod(F.xxhash64("id", F.lit(salt)), 10**6) / 10**6

    df = spark.range(num_rows).select(
        "id",
        F.lit(2.0).alias("constant"),
        F.exp(hash_to_uniform(0) * 9).alias("skewed"),
        F.when(hash_to_uniform(1) > 0.4, hash_to_uniform(2) - 0.5).alias("sparse"),
        (F.col("id") % 5).alias("few"),
    )
    signal = F.col("skewed") * (1 + F.col("few")) + 9000 * F.coalesce(
        "sparse", F.lit(0)
    )
    return df.withColumn("amount", signal * (0.5 + hash_to_uniform(3)))


@pytest.mark.parametrize("size", [1, 300, 40_000])
def test_boosted_trees_match_mllib(spark, size):
    training = TrainingSet.prepare(create_noisy_df(spark, size), FEATURES, "amount")
    learners = [
        Boosting(trees=2, max_depth=5),
        Boosting(trees=3, max_depth=3, subsample=0.7),
    ]
    for learner, model in fit_boosted_models(training, learners).items():
        mllib_model = TreeModel(FEATURES, learner._estimator().fit(training.points))
        predictions = mllib_model.predict(
            model.predict(create_noisy_df(spark, 5000)), "expected"
        ).toPandas()
        assert list(predictions.prediction) == pytest.approx(
            list(predictions.expected), rel=1e-9
        )
        assert model.importances() == pytest.approx(mllib_model.importances())


def test_blocks_store_every_row_as_one_byte_per_feature_plus_label(spark):
    df = create_noisy_df(spark, 40_000)
    training = TrainingSet.prepare(df, FEATURES, "amount")
    thresholds = binning.find_thresholds(training.table, training.n_rows, 128, 7)
    blocks = binning.to_blocks(training.table, thresholds, [(7, 0.5)]).collect()
    labels = np.concatenate([block.labels for block in blocks])
    assert sorted(labels) == sorted(df.toPandas().amount)
    assert len(pickle.dumps(blocks)) < len(labels) * (len(FEATURES) + 8 + 1)
