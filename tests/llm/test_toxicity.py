import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import jobs, toxicity
from panelcast.llm.ftrl import Ftrl, SparseRows
from panelcast.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def labels(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id bigint, toxic int")
    )


def make_synthetic_text(doc_id: int) -> str:
    """Generate a text with two marker words whose order makes every fourth document toxic."""
    filler = random.Random(doc_id).choice(["", f"w{doc_id}"])
    first, second = ("you", "toad") if doc_id % 4 == 0 else ("toad", "you")
    return f"{prose(doc_id, 20)} {first} {filler} {second} {prose(10_000 + doc_id, 20)}"


def test_ftrl_matches_published_per_row_update_rule():
    rng = np.random.default_rng(1)
    x = rng.random((40, 6)) * (rng.random((40, 6)) < 0.5)
    y = (x[:, 0] > x[:, 1]).astype(float)
    z, n, intercept, squared_error_sum = np.zeros(6), np.zeros(6), 0.0, 0.0

    def compute_weights():
        return np.where(
            abs(z) <= 0.8, 0, (np.sign(z) * 0.8 - z) / ((1 + np.sqrt(n)) / 0.5 + 0.1)
        )

    for row, label in zip(x, y):
        w = compute_weights()
        error = 1 / (1 + math.exp(-intercept - row @ w)) - label
        z += error * row - (np.sqrt(n + (error * row) ** 2) - np.sqrt(n)) / 0.5 * w
        n, squared_error_sum = n + (error * row) ** 2, squared_error_sum + error**2
        intercept -= 0.5 * error / (1 + math.sqrt(squared_error_sum))

    learner = Ftrl(
        0.5, 1, 0.8, 0.1, monotone=False, batch_rows=1, passes=1, min_steps=0
    )
    fitted_weights, fitted_intercept = learner.fit(
        SparseRows(*np.nonzero(x), x[x > 0]), y, 6, 0.0
    )
    assert [*fitted_weights, fitted_intercept] == pytest.approx(
        [*compute_weights(), intercept]
    )
    assert fitted_weights[0] > 0 > fitted_weights[1] and (fitted_weights == 0).any()


def test_sparse_model_learns_word_order_across_shards(spark, tmp_path):
    rows = [(n, make_synthetic_text(n)) for n in range(900)] + make_edge_case_rows()
    doc_labels = [(n, int(n % 4 == 0)) for n in range(700)] + [
        (n, 0) for n, _ in make_edge_case_rows()
    ]
    documents_df = create_documents_df(spark, rows)
    doc_labels = labels(spark, [*doc_labels, (1, None), (None, 1), (5000, 1)])
    toxicity.train(documents_df, doc_labels, shard_bytes=150_000).save(
        spark, str(tmp_path / "model.json")
    )
    model = toxicity.ToxicityModel.load(spark, str(tmp_path / "model.json"))
    training_features = set(
        toxicity.featurize(
            [make_synthetic_text(n).encode() for n in range(700)]
        ).columns
    )
    assert len(model.features) < len(training_features) / 200

    scores = toxicity.score_documents(documents_df, model).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert sorted(n for n, score in scores if score >= 0.5) == list(range(0, 900, 4))
    non_toxic_df = toxicity.drop_toxic(documents_df, model)
    assert non_toxic_df.columns == documents_df.columns
    assert_same_rows(
        non_toxic_df.select("doc_id"), [(n,) for n, score in scores if score < 0.5]
    )


@pytest.mark.parametrize("wanted", [1, 300, 9000])
def test_label_sampling_selects_smallest_hashes_despite_key_skew(spark, wanted):
    labels_df = labels(spark, [(n, 0) for n in range(5000)] + [(7, 0)] * 50_000)
    expected_ids_df = spark.range(5000).orderBy(F.xxhash64("id")).limit(wanted)
    assert_same_rows(
        toxicity.sample_labels(labels_df, wanted),
        [(n, 0.0) for (n,) in expected_ids_df.collect()],
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(2, 0)]])
def test_model_trained_without_toxic_labels_drops_no_documents(spark, marks):
    documents_df = create_documents_df(spark, [(1, "some words"), (2, None)])
    model = toxicity.train(documents_df, labels(spark, marks))
    assert toxicity.drop_toxic(documents_df, model).count() == 2
    assert toxicity.score_documents(create_documents_df(spark, []), model).count() == 0


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    labels_df = read_table(spark, data_dir, "labels")
    scores_df = jobs.toxicity_scores(spark, data_dir)
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out.predicted == held_out.toxic).mean() > 0.93
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.6

    flipped_label = F.when(F.col("held_out"), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    flipped_labels_df = labels_df.join(scores_df, "doc_id").select(
        "doc_id", flipped_label.alias("toxic")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_same_rows(jobs.toxicity_scores(spark, str(tmp_path)), scores_df)
