"""Connected components for distributed DataFrame graphs and small in-memory graphs in a task."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with a representative node, ``component``.

    Each iteration contracts the graph by mapping every node to the lowest-ranked node among itself
    and its neighbors, then dropping self-loops. The first iteration ranks nodes by id, which
    immediately collapses a star centered on its smallest node. Later iterations rank by a new hash
    each time, which shrinks any graph, even a long chain, by a constant factor in expectation
    (Bögeholz, Brand and Todor, ICDE 2020).
    """
    edges_df, mappings = edges_df.filter("a != b"), []
    while not mappings or not edges_df.isEmpty():
        neighbors_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        rank = F.xxhash64(F.lit(len(mappings)), "other") if mappings else F.col("other")
        mapping_df = neighbors_df.groupBy("node").agg(
            F.min_by("other", rank).alias("component")
        )
        mappings.append(materialize(mapping_df, "components"))
        for endpoint in ("a", "b"):
            joined_df = edges_df.join(
                mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges_df = joined_df.drop(endpoint).withColumnRenamed("component", endpoint)
        edges_df = edges_df.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges_df = materialize(edges_df.distinct(), "edges")
    return reduce(_propagate_labels, reversed(mappings))


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    final_labels_df = later.selectExpr("node AS component", "component AS final")
    joined_df = earlier.join(final_labels_df, "component", "left")
    return joined_df.select("node", F.coalesce("final", "component").alias("component"))


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
