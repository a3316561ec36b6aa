"""Executor-side boosting logic: aggregate residuals by tree node, feature and bin."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np


class Block(NamedTuple):
    """A batch of rows: ``bins`` per feature, ``labels``, and a packed bitmask per subsample."""

    bins: np.ndarray
    labels: np.ndarray
    subsamples: np.ndarray


class Node(NamedTuple):
    """A decision tree node. A tree is a list of nodes, root first.

    ``totals`` holds the count, sum and sum of squares of the node's targets. Rows whose bin for
    ``feature`` exceeds ``bin`` go to the right child at ``left + 1``. For a leaf, ``left`` is -1.
    """

    totals: tuple[float, float, float] = (0.0, 0.0, 0.0)
    feature: int = -1
    bin: int = -1
    gain: float = -1.0
    left: int = -1

    @property
    def mean(self) -> float:
        return self.totals[1] / self.totals[0] if self.totals[0] else 0.0


class Level(NamedTuple):
    """The ``leaves`` of the current ``tree`` to aggregate, and the weighted ``earlier`` trees."""

    earlier: Sequence[tuple[list[Node], float]]
    tree: list[Node]
    leaves: list[int]
    subsample: int | None


# Finished trees, each paired with its nodes' weighted contributions to a prediction.
_Steps = Sequence[tuple[list[Node], np.ndarray]]


def total(
    blocks: Iterable[Block], levels: Sequence[Level], n_bins: int
) -> Iterator[np.ndarray]:
    """Yield one array with the leaf histograms of all levels, or nothing for an empty partition."""
    steps = [
        [
            (tree, np.array([node.mean * weight for node in tree]))
            for tree, weight in level.earlier
        ]
        for level in levels
    ]
    totals = None
    for block in blocks:
        hists = np.concatenate(
            [_build_histogram(block, *pair, n_bins) for pair in zip(levels, steps)]
        )
        totals = hists if totals is None else totals + hists
    if totals is not None:
        yield totals


def _compute_targets(bins: np.ndarray, labels: np.ndarray, steps: _Steps) -> np.ndarray:
    """Return the labels for the first tree, or the negative squared-error gradient after that."""
    if not steps:
        return labels
    return 2 * (
        labels - sum(values.take(_assign_leaves(tree, bins)) for tree, values in steps)
    )


def _build_histogram(
    block: Block, level: Level, steps: _Steps, n_bins: int
) -> np.ndarray:
    leaf_ids = _assign_leaves(level.tree, block.bins)
    mask = reduce(or_, (leaf_ids == leaf for leaf in level.leaves))
    if level.subsample is not None:
        mask &= np.unpackbits(
            block.subsamples[level.subsample], count=len(leaf_ids)
        ).view(bool)
    row_indices = np.flatnonzero(mask)
    bins = block.bins.take(row_indices, axis=1)
    targets = _compute_targets(bins, block.labels.take(row_indices), steps)

    leaf_offsets = np.zeros(len(level.tree), np.intp)
    leaf_offsets[level.leaves] = n_bins * np.arange(len(level.leaves))
    offsets = leaf_offsets.take(leaf_ids.take(row_indices))
    size = n_bins * len(level.leaves)
    indices = (offsets + bin_ids for bin_ids in bins)
    weights = (None, targets, targets * targets)
    sums = np.array(
        [[np.bincount(idx, w, size) for w in weights] for idx in indices], float
    )
    return sums.reshape(len(bins), len(weights), -1, n_bins).transpose(2, 1, 0, 3)


def _assign_leaves(tree: list[Node], bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf ID. Vectorised byte arithmetic is far faster than tree traversal."""
    dtype = np.min_scalar_type(len(tree))

    def evaluate_subtree(node_id: int) -> np.ndarray:
        node = tree[node_id]
        if node.left < 0:
            return np.array([node_id], dtype)
        left = evaluate_subtree(node.left)
        right = evaluate_subtree(node.left + 1)
        return left + (bins[node.feature] > node.bin).view(np.uint8) * (right - left)

    return np.broadcast_to(evaluate_subtree(0), bins.shape[1])
