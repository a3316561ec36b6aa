"""Vectorized inference for boosted trees that predict whether a DOM node contains main text."""

import json
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
from pyspark.sql import SparkSession

from panelcast.llm.html.features import FEATURE_NAMES, Forest, feature_matrix
from panelcast.sources.files import read_json_document, write_bytes

# A leaf's log odds, or a split [feature, threshold, left, right]; values <= threshold go left.
type Tree = float | list


@dataclass(frozen=True)
class NodeClassifier:
    trees: list[Tree]

    def log_odds(self, forest: Forest) -> np.ndarray:
        """Return the log odds that each node's subtree contains main text (0 if it has no text)."""
        matrix = feature_matrix(forest, FEATURE_NAMES)
        features = dict(zip(FEATURE_NAMES, matrix))
        logits = np.zeros(matrix.shape[1])
        all_indices = np.arange(len(logits))
        stack = [(tree, all_indices) for tree in self.trees]
        while stack:
            tree, indices = stack.pop()
            if not isinstance(tree, list):
                logits[indices] += tree
            elif len(indices):
                feature_name, threshold, left, right = tree
                left_mask = features[feature_name][indices] <= threshold
                stack += [(left, indices[left_mask]), (right, indices[~left_mask])]
        scores = np.zeros(len(forest.nodes))
        scores[forest.chars > 0] = logits
        return scores

    def save(self, spark: SparkSession, path: str) -> None:
        lines = ",\n".join(map(json.dumps, self.trees))
        write_bytes(spark, path, f"[\n{lines}\n]\n".encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NodeClassifier":
        return cls(read_json_document(spark, path))

    @classmethod
    def bundled(cls) -> "NodeClassifier":
        """Load the model built by ``training.train`` on ``layouts.generate_pages`` with defaults."""
        return cls(json.loads(files(__package__).joinpath("trees.json").read_bytes()))
