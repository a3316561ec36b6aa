"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

The features are unigrams, stems, bigrams and one-skip bigrams. Term frequencies are normalized by
text length, so a single word does not make a long text toxic. Examples are hash-partitioned into
shards of bounded size, each task trains on one, and Spark averages the weights. The L1 penalty
keeps the model sparse, so scoring broadcasts it and scans the corpus once without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.arrays import mix64, lengths_to_offsets, run_offsets
from panelcast.llm.documents import doc_id, parallel_filter, text_bytes
from panelcast.llm.ftrl import Ftrl, SparseRows, sigmoid
from panelcast.llm.tasks import map_batches, make_text_udf, split_text_batches
from panelcast.llm.words import STRIDE, hash_words
from panelcast.partitioning import repartition_if_small
from panelcast.sources.files import read_json_document, write_document
from panelcast.workspace import materialize

DEFAULT_MAX_EXAMPLES = 50_000
DEFAULT_SHARD_BYTES = 8 << 20
THRESHOLD = 0.5

# Unigrams and stems hash to the lower half of the feature space, word pairs to the upper half.
FEATURE_BITS = 22
_PAIR_FEATURE_OFFSET = 1 << (FEATURE_BITS - 1)
_STEM_BYTES = (4, 6)
_PAIR_DISTANCES = (1, 2)
_WORD_VALUE, _PAIR_VALUE = 4.0, 2.0
# The relative term frequency at which a feature reaches half its maximum value.
_HALF_VALUE_SHARE = 0.03
_PRIOR_EXAMPLES, _PRIOR_TOXIC = 10, 1
_SAMPLE_MARGIN = 100
_INTERCEPT = -1


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse linear model with at most ``2**FEATURE_BITS`` weights, usually a few thousand."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        rows, features, values = featurize(texts, self._is_weighted)
        weights = self.weights[np.searchsorted(self.features, features)]
        return sigmoid(self.intercept + np.bincount(rows, weights * values, len(texts)))

    def save(self, spark: SparkSession, path: str) -> None:
        params = {"features": self.features.tolist(), "weights": self.weights.tolist()}
        write_document(spark, path, params | {"intercept": self.intercept})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        params = read_json_document(spark, path)
        return cls(
            np.int32(params["features"]),
            np.float64(params["weights"]),
            params["intercept"],
        )

    @cached_property
    def _is_weighted(self) -> np.ndarray:
        mask = np.zeros(1 << FEATURE_BITS, bool)
        mask[self.features] = True
        return mask


def train(
    documents: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = DEFAULT_MAX_EXAMPLES,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> ToxicityModel:
    """Train on document texts, using the ``toxic`` column of ``labels`` (1 or 0) as the target.

    Up to ``max_examples`` labelled ids are sampled by hash and broadcast. Null ids and labels are
    ignored, conflicting labels are averaged, and examples are deduplicated by text and label.
    With no examples, the model gives every text the same low score.
    """
    sampled_labels = sample_labels(labels, max_examples)
    examples = documents.select(doc_id(), text_bytes()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(examples.select("text", "label").distinct(), "examples")
    n_shards = -(
        -(examples.agg(F.sum(F.length("text"))).first()[0] or 1) // shard_bytes
    )
    row_hash = F.xxhash64("text", "label")
    partitioned = examples.repartitionById(
        n_shards, F.pmod(row_hash, F.lit(n_shards)).cast("int")
    )

    def fit_partition(batches):
        if text_batches := list(split_text_batches(batches)):
            yield _fit_shard(text_batches, learner)

    schema = "feature int, weight double, examples bigint"
    shard_weights = map_batches(
        partitioned.sortWithinPartitions(row_hash), fit_partition, schema
    )
    sums = shard_weights.groupBy("feature").agg(
        F.expr("sum(weight * examples)"), F.sum("examples")
    )
    features, totals, counts = (
        c.to_numpy() for c in sums.toArrow().sort_by("feature").columns
    )
    if not len(features):
        return ToxicityModel(features, totals, _prior_log_odds(np.empty(0)))
    # The intercept sorts first and every shard emits it, so counts[0] is the total example count.
    return ToxicityModel(
        features[1:], totals[1:] / counts[0], float(totals[0] / counts[0])
    )


def sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample the ``max_examples`` labelled ids with the smallest hashes, with their mean ``label``.

    Hashes are uniform, so the distinct id count gives a cutoff for prefiltering. Only rows below
    it are shuffled and merged in a single task, regardless of how many labels there are.
    """
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("double")).dropna()
    n_ids = valid_labels.agg(F.approx_count_distinct("doc_id")).scalar()
    id_hash = F.xxhash64("doc_id")
    candidates = valid_labels.filter(
        (id_hash / 2.0**64 + 0.5) * n_ids <= 2 * max_examples + _SAMPLE_MARGIN
    )
    mean_labels = candidates.groupBy("doc_id").agg(F.avg("toxic").alias("label"))
    return mean_labels.orderBy(id_hash, "doc_id").limit(max_examples)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    A text that is null, empty or has no words gets the intercept-only score.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    return texts.select(
        doc_id(), _score_column(documents.sparkSession, model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return parallel_filter(
        documents, _score_column(documents.sparkSession, model) < threshold
    )


def featurize(
    texts: Sequence[bytes], feature_mask: np.ndarray | None = None
) -> SparseRows:
    """Extract hashed features from texts, optionally restricted to those in ``feature_mask``."""
    hashes, prefixes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    row_ids = np.repeat(np.arange(len(texts)), word_counts)
    entries = []

    def add_features(
        rows: np.ndarray, ngrams: np.ndarray, offset: int, mask: np.ndarray
    ) -> None:
        features = (ngrams >> (65 - FEATURE_BITS)).view(np.int64) + offset
        mask = mask if feature_mask is None else mask & feature_mask[features]
        entries.append(rows[mask] << FEATURE_BITS | features[mask])

    add_features(row_ids, hashes, 0, np.ones(len(hashes), bool))
    for size in _STEM_BYTES:
        add_features(
            row_ids,
            mix64((prefixes & ((1 << 8 * size) - 1)) + STRIDE),
            0,
            prefixes >> 8 * size > 0,
        )
    for distance in _PAIR_DISTANCES:
        pairs = mix64(hashes[:-distance] * STRIDE + hashes[distance:] + distance)
        add_features(
            row_ids[distance:],
            pairs,
            _PAIR_FEATURE_OFFSET,
            row_ids[distance:] == row_ids[:-distance],
        )

    entries = np.sort(np.concatenate(entries))
    runs = run_offsets(entries)
    rows, features = np.divmod(entries[runs[:-1]], 1 << FEATURE_BITS)
    term_freqs = np.diff(runs) / word_counts[rows]
    max_values = np.where(features < _PAIR_FEATURE_OFFSET, _WORD_VALUE, _PAIR_VALUE)
    values = max_values * term_freqs / (term_freqs + _HALF_VALUE_SHARE)
    return SparseRows(np.int32(rows), np.int32(features), np.float32(values))


def _fit_shard(batches: list, learner: Ftrl) -> dict:
    """Train on one shard, with each feature scaled by its smoothed log odds ratio.

    This scaling (Wang and Manning, ACL 2012) lets a rare but predictive word overcome the L1
    penalty before the many common words that merely co-occur with it. Texts are hashed a second
    time for training, so that only features that can get a nonzero weight are held in memory.
    """
    labels = np.concatenate([batch["label"].to_numpy() for batch in batches])
    prior = _prior_log_odds(labels)
    scales = _log_odds_ratios(batches, prior)
    feature_mask = scales > 0 if learner.monotone else scales != 0
    active_features = np.flatnonzero(feature_mask).astype(np.int32)
    scales = scales[active_features]

    def featurize_batch(batch, row_offset: int) -> SparseRows:
        rows, features, values = featurize(batch["text"].to_pylist(), feature_mask)
        columns = np.searchsorted(active_features, features).astype(np.int32)
        return SparseRows(rows + row_offset, columns, values * scales[columns])

    row_offsets = lengths_to_offsets(list(map(len, batches))).tolist()
    matrix = SparseRows(
        *map(np.concatenate, zip(*map(featurize_batch, batches, row_offsets)))
    )
    weights, intercept = learner.fit(matrix, labels, len(active_features), prior)
    nonzero = np.flatnonzero(weights)
    return {
        "feature": np.append(active_features[nonzero], _INTERCEPT),
        "weight": np.append(weights[nonzero] * scales[nonzero], intercept),
        "examples": np.full(len(nonzero) + 1, len(labels)),
    }


def _log_odds_ratios(batches: list, prior: float) -> np.ndarray:
    """Return each feature's smoothed log odds ratio for toxicity, or zero for unseen features."""
    toxic_counts, clean_counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for batch in batches:
        rows, features, _ = featurize(batch["text"].to_pylist())
        labels = batch["label"].to_numpy().astype(np.float32)[rows]
        np.add.at(toxic_counts, features, labels)
        np.add.at(clean_counts, features, 1 - labels)
    for counts, log_odds in ((toxic_counts, prior), (clean_counts, -prior)):
        counts /= _PRIOR_EXAMPLES * sigmoid(log_odds)
        np.log1p(counts, out=counts)
    return toxic_counts - clean_counts


def _prior_log_odds(labels: np.ndarray) -> float:
    toxic_count = float(labels.sum()) + _PRIOR_TOXIC
    return float(np.log(toxic_count / (len(labels) + _PRIOR_EXAMPLES - toxic_count)))


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    return make_text_udf(spark, lambda texts: model_bc.value.score(texts), "double")(
        text_bytes()
    )
