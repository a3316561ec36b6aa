"""Gradient-boosted tree training on blocks of binned rows.

MLlib's fit caches several objects per row and iteration for each ensemble, which exhausts cluster
memory long before the data itself would. Here each row takes one byte per feature plus its label,
and is shared by all ensembles. In each pass, tasks aggregate residuals into histograms, which the
driver uses to split the leaves. The result is an MLlib model with the same trees MLlib would fit.
"""

import json
import math
from collections.abc import Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.ml import binning, histograms
from panelcast.ml.histograms import Level, Node
from panelcast.parallel import parallel_map
from panelcast.sources.files import write_bytes
from panelcast.workspace import new_scratch_path

# Bounds on feature values per task. Below the minimum, task startup overhead dominates.
_MIN_TASK_VALUES = 100_000
_MAX_TASK_VALUES = 16_000_000
# Maximum number of partial histograms merged by a single reducer.
_FAN_IN = 64
# Smaller leaves never use histogram subtraction: rounding errors could break ties between splits.
_LARGE_LEAF_ROWS = 10_000

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def fit_ensembles(
    estimators: Sequence[GBTRegressor], train_df: DataFrame, n_rows: int
) -> list[GBTRegressionModel]:
    """Fit squared-error ensembles in shared passes. All must have the same seed and ``maxBins``."""
    spark = train_df.sparkSession
    first = estimators[0]
    thresholds = binning.find_thresholds(
        train_df, n_rows, first.getMaxBins(), first.getSeed()
    )
    n_bins = max(map(len, thresholds)) + 1
    ensembles = [_EnsembleBuilder(estimator, thresholds) for estimator in estimators]
    subsamples = sorted(
        {subsample for ensemble in ensembles for subsample in ensemble.subsamples}
    )

    n_values = n_rows * len(thresholds)
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_values // _MIN_TASK_VALUES
    )
    n_tasks = max(parallelism, math.ceil(n_values / _MAX_TASK_VALUES))
    blocks = binning.to_blocks(train_df, thresholds, subsamples).coalesce(n_tasks)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while active := [ensemble for ensemble in ensembles if ensemble.open]:
            levels = [ensemble.level(subsamples) for ensemble in active]
            partials = blocks.mapPartitions(
                partial(histograms.total, levels=levels, n_bins=n_bins)
            )
            leaf_hists = iter(
                partials.treeReduce(add, 1 + int(math.log(n_tasks, _FAN_IN)))
            )
            for ensemble in active:
                ensemble.deepen(leaf_hists)
    finally:
        blocks.unpersist()
    return parallel_map(spark, partial(_to_mllib_model, spark), ensembles)


def _variance(stats: Sequence) -> np.ndarray:
    count, total, sum_squares = np.asarray(stats)
    with np.errstate(all="ignore"):
        return np.where(count > 0, (sum_squares - total * total / count) / count, 0.0)


class _EnsembleBuilder:
    """Training state of one ensemble: its finished trees, their weights and the current tree."""

    def __init__(self, estimator: GBTRegressor, thresholds: Sequence[np.ndarray]):
        self.estimator = estimator
        self.thresholds = thresholds
        seed = estimator.getSeed()
        rate = estimator.getSubsamplingRate()
        self.subsamples = [
            (seed + i, rate) for i in range(estimator.getMaxIter()) if rate < 1
        ]
        self.finished: list[tuple[list[Node], float]] = []
        # Leaves computed by histogram subtraction: leaf ID -> (parent histogram, sibling ID).
        self.remainders: dict[int, tuple[np.ndarray, int]] = {}
        self.tree = [Node()]
        self.open = [0]
        self.depth = 0

    def level(self, subsamples: list[tuple[int, float]]) -> Level:
        index = (
            subsamples.index(self.subsamples[len(self.finished)])
            if self.subsamples
            else None
        )
        return Level(self.finished, self.tree, self._to_total(), index)

    def deepen(self, leaf_hists: Iterator[np.ndarray]) -> None:
        """Split each open leaf using its histogram, and start the next tree when none remain."""
        hists = dict(zip(self._to_total(), leaf_hists))
        for leaf, (parent_hist, sibling) in self.remainders.items():
            difference = parent_hist - hists[sibling]
            hists[leaf] = difference * (difference[0] > 0)
        children = [
            child for leaf in self.open for child in self._split(leaf, hists[leaf])
        ]
        self.depth += 1
        impure = [
            c for c in children if not abs(_variance(self.tree[c].totals)) < math.ulp(1)
        ]
        self.open = impure if self.depth < self.estimator.getMaxDepth() else []
        self.remainders = dict(self._find_remainders(hists))
        if not self.open:
            weight = self.estimator.getStepSize() if self.finished else 1.0
            self.finished.append((self.tree, weight))
            if len(self.finished) < self.estimator.getMaxIter():
                self.tree, self.open, self.depth = [Node()], [0], 0

    def _to_total(self) -> list[int]:
        return [leaf for leaf in self.open if leaf not in self.remainders]

    def _find_remainders(self, parent_hists: dict[int, np.ndarray]) -> Iterator[tuple]:
        """Yield the leaves whose histograms can be computed as parent minus sibling.

        Doing this for the larger of two siblings saves most of a pass.
        """
        for parent_id, parent_hist in parent_hists.items():
            parent = self.tree[parent_id]
            if parent.left in self.open and parent.left + 1 in self.open:
                smaller, larger = sorted(
                    (parent.left, parent.left + 1), key=self.tree.__getitem__
                )
                count, _, sum_squares = self.tree[larger].totals
                # Subtraction loses too much precision if the sibling's residuals are far larger.
                if count >= _LARGE_LEAF_ROWS and sum_squares > 1e-4 * parent.totals[2]:
                    yield larger, (parent_hist, smaller)

    @np.errstate(all="ignore")
    def _split(self, leaf: int, hist: np.ndarray) -> list[int]:
        """Apply the split with the largest variance reduction, if any, and return the child IDs."""
        left = np.cumsum(hist, axis=2)
        right = left[:, :, -1:] - left
        if leaf == 0:
            splittable_feature = np.argmax(
                [len(splits) > 0 for splits in self.thresholds]
            )
            self.tree[0] = Node(
                tuple((left + right)[:, splittable_feature, 0].tolist())
            )
        node = self.tree[leaf]
        gains = _variance(node.totals)
        for side in (left, right):
            gains = gains - side[0] / node.totals[0] * _variance(side)
        gains[(left[0] == 0) | (right[0] == 0)] = -np.inf
        feature, bin_idx = divmod(int(np.argmax(gains)), gains.shape[1])
        if gains[feature, bin_idx] <= 0 or self.depth == self.estimator.getMaxDepth():
            return []
        child = len(self.tree)
        self.tree[leaf] = Node(
            node.totals, feature, bin_idx, float(gains[feature, bin_idx]), child
        )
        self.tree += [
            Node(tuple(side[:, feature, bin_idx].tolist())) for side in (left, right)
        ]
        return [child, child + 1]


def _to_mllib_model(
    spark: SparkSession, ensemble: _EnsembleBuilder
) -> GBTRegressionModel:
    """Write the trees in MLlib's persistence format and load them back as a model.

    MLlib has no other public API for building a model from existing trees.
    """
    path = new_scratch_path(spark, "boosted-trees")
    estimator = ensemble.estimator

    def build_metadata(class_name: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": estimator.uid,
        }
        save_info = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            header | save_info | {"paramMap": params, "defaultParamMap": {}} | extra
        )

    def to_record(node_id: int, node: Node) -> tuple:
        is_leaf = node.left < 0
        threshold = [] if is_leaf else [ensemble.thresholds[node.feature][node.bin]]
        stats = (
            node.mean,
            float(_variance(node.totals)),
            node.totals,
            int(node.totals[0]),
        )
        children = node.left, -1 if is_leaf else node.left + 1
        return node_id, *stats, node.gain, *children, (node.feature, threshold, -1)

    def write_table(name: str, rows: list[tuple], schema: str) -> None:
        records = pa.array(rows, pa.struct(to_arrow_schema(StructType.fromDDL(schema))))
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_struct_array(records), buffer)
        write_bytes(
            spark, f"{path}/{name}/part-0.parquet", buffer.getvalue().to_pybytes()
        )

    trees, weights = zip(*ensemble.finished)
    nodes = [
        (i, to_record(j, node))
        for i, tree in enumerate(trees)
        for j, node in enumerate(tree)
    ]
    write_table("data", nodes, _NODES_SCHEMA)
    tree_meta = build_metadata("DecisionTreeRegressionModel", {})
    write_table(
        "treesMetadata",
        [(i, tree_meta, w) for i, w in enumerate(weights)],
        _TREES_SCHEMA,
    )
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    counts = {"numFeatures": len(ensemble.thresholds), "numTrees": len(trees)}
    model_meta = build_metadata("GBTRegressionModel", params, **counts)
    write_bytes(spark, f"{path}/metadata/part-0.txt", model_meta.encode())
    return GBTRegressionModel.read().session(spark).load(path)
