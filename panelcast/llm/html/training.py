"""Train the node classifier on labelled pages using MLlib's gradient-boosted trees."""

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.html import dom
from panelcast.llm.html.features import (
    FEATURE_NAMES,
    SLICE_BYTES,
    Forest,
    feature_matrix,
)
from panelcast.llm.html.model import NodeClassifier, Tree
from panelcast.llm.tasks import map_batches, split_text_batches
from panelcast.workspace import new_scratch_path, materialize

_MIN_TASKS, _NODES_PER_TASK = 8, 100_000


def train(
    pages: DataFrame,
    num_trees: int = 110,
    max_depth: int = 6,
    learning_rate: float = 0.2,
) -> NodeClassifier:
    """Train a classifier on pages whose ``html`` labels main text with the ``data-main`` attribute.

    Within a labelled element, ``data-main="false"`` excludes a subtree. Training uses all nodes of
    all pages, and the model is independent of the input partitioning.
    """

    def build_examples(batches):
        for batch in split_text_batches(batches, SLICE_BYTES):
            forest = Forest(
                [dom.parse(html, dom.MARKER) for html in batch["text"].to_pylist()]
            )
            has_main_text = forest.below(forest.of_nodes(lambda node: node.marked)) > 0
            yield {
                "label": has_main_text[forest.chars > 0].astype(float),
                "features": list(feature_matrix(forest, FEATURE_NAMES).T.copy()),
            }

    spark = pages.sparkSession
    texts = pages.select(F.col("html").alias("text")).dropna()
    nodes = materialize(
        map_batches(texts, build_examples, "label double, features array<float>"),
        "dom-nodes",
    )
    estimator = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        minInstancesPerNode=50,
        featureSubsetStrategy="0.3",
        seed=1,
    )
    # MLlib's threshold sampling depends on partitioning and row order, so derive both from content.
    num_partitions = max(_MIN_TASKS, nodes.count() // _NODES_PER_TASK)
    feature_hash = F.xxhash64("features")
    nodes = nodes.repartition(num_partitions, feature_hash).sortWithinPartitions(
        feature_hash, "label"
    )
    model = estimator.fit(nodes.withColumn("features", array_to_vector("features")))
    return _export_classifier(spark, model)


def _export_classifier(
    spark: SparkSession, model: GBTClassificationModel
) -> NodeClassifier:
    """Export the trees as nested lists via the saved model, MLlib's only public access to them."""
    model_path = new_scratch_path(spark, "boosted-trees")
    model.save(model_path)
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes_by_id = {(node.treeID, node.id): node for node in node_rows}

    def export_node(tree_id: int, node_id: int, weight: float) -> Tree:
        node = nodes_by_id[tree_id, node_id]
        if node.leftChild < 0:
            return round(2 * weight * node.prediction, 4)
        subtrees = (
            export_node(tree_id, child, weight)
            for child in (node.leftChild, node.rightChild)
        )
        threshold = round(node.split.leftCategoriesOrThreshold[0], 6)
        return [FEATURE_NAMES[node.split.featureIndex], threshold, *subtrees]

    return NodeClassifier(
        [export_node(tree_id, 0, w) for tree_id, w in enumerate(model.treeWeights)]
    )
