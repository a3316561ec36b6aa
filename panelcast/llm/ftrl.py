"""Sparse logistic regression trained with FTRL-Proximal (McMahan et al., KDD 2013)."""

from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-coordinate learning rate ``rate / (damping + sqrt(sum(grad**2)))``.

    A weight stays exactly zero until its accumulated gradient exceeds ``l1``. ``monotone`` keeps
    weights non-negative. Training runs for ``passes`` epochs and at least ``min_steps`` batches.
    """

    rate: float = 1.0
    damping: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    monotone: bool = True
    batch_rows: int = 16
    passes: int = 5
    min_steps: int = 400

    def fit(
        self, matrix: SparseRows, labels: np.ndarray, n_features: int, intercept: float
    ) -> tuple[np.ndarray, float]:
        """Fit the model and return ``n_features`` weights and the unregularised intercept."""
        starts = range(0, len(labels), self.batch_rows)
        batches = [self._batch(matrix, labels, start) for start in starts]
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        z = np.zeros(n_features)
        n = np.zeros(n_features)
        intercept_n = 0.0
        steps = max(self.passes * len(batches), self.min_steps)
        for active_cols, (rows, columns, values), batch_labels in islice(
            cycle(batches), steps
        ):
            old_n = n[active_cols]
            weights = self.weights(z[active_cols], old_n)
            margins = intercept + np.bincount(
                rows, weights[columns] * values, len(batch_labels)
            )
            errors = sigmoid(margins) - batch_labels
            gradient = np.bincount(columns, errors[rows] * values, len(active_cols))
            n[active_cols] = new_n = old_n + gradient**2
            z[active_cols] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.rate * weights
            )
            intercept_n += errors.sum() ** 2
            intercept -= self.rate * errors.sum() / (self.damping + intercept_n**0.5)
        return self.weights(z, n), float(intercept)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss (the proximal step).

        ``z`` and ``n`` are the per-coordinate sums of adjusted and squared gradients.
        """
        thresholded = np.maximum(-z - self.l1, 0)
        if not self.monotone:
            thresholded -= np.maximum(z - self.l1, 0)
        return thresholded / ((self.damping + np.sqrt(n)) / self.rate + self.l2)

    def _batch(self, matrix: SparseRows, labels: np.ndarray, start: int) -> tuple:
        """Return a mini-batch's active columns, its rows reindexed to them, and its labels."""
        entries = slice(
            *np.searchsorted(matrix.rows, np.int32([start, start + self.batch_rows]))
        )
        active_cols, columns = np.unique(matrix.columns[entries], return_inverse=True)
        rows = SparseRows(
            matrix.rows[entries] - start, np.int32(columns), matrix.values[entries]
        )
        return active_cols, rows, labels[start : start + self.batch_rows]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
