"""Gradient-boosted trees with logistic loss, for small integer features.

The trees are oblivious: all nodes at the same level share one split. The split outcomes form the
bits of a row's leaf index, so a task can score a batch with a few vectorized operations.
"""

from typing import NamedTuple

import numpy as np

# Feature values are clipped to the range [0, N_FEATURE_BINS).
N_FEATURE_BINS = 32

_LEAF_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """A tree ensemble: a `row[feature] > threshold` split per tree and level, plus leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
    ):
        """Fit trees sequentially, each taking a Newton step on the current ensemble's loss."""
        columns = np.ascontiguousarray(rows.clip(0, N_FEATURE_BINS - 1).T)
        shape = (trees, depth)
        model = cls(
            np.zeros(shape, int), np.zeros(shape, int), np.zeros((trees, 2**depth))
        )
        margins = np.zeros(len(rows))
        for tree in range(trees):
            probabilities = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            leaf_ids = np.zeros(len(rows), np.intp)
            for level in range(depth):
                feature, threshold = _find_best_split(
                    columns, leaf_ids, 2**level, residuals, hessians
                )
                model.features[tree, level], model.thresholds[tree, level] = (
                    feature,
                    threshold,
                )
                leaf_ids += (columns[feature] > threshold) << level
            residual_sum, hessian_sum = (
                np.bincount(leaf_ids, values, 2**depth)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = rate * residual_sum / (hessian_sum + _LEAF_PENALTY)
            margins += model.leaves[tree, leaf_ids]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        rows, margins = rows.clip(0, N_FEATURE_BINS - 1), np.zeros(len(rows))
        for features, thresholds, leaves in zip(*self):
            margins += leaves[
                (rows[:, features] > thresholds) @ (1 << np.arange(len(features)))
            ]
        return margins


def _find_best_split(
    columns: np.ndarray,
    leaf_ids: np.ndarray,
    n_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the (feature, threshold) split with the highest total gain across all leaves."""
    bin_ids = columns + leaf_ids * N_FEATURE_BINS

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.array(
            [np.bincount(ids, values, n_leaves * N_FEATURE_BINS) for ids in bin_ids]
        )
        return sums.reshape(len(columns), n_leaves, N_FEATURE_BINS).cumsum(axis=2)

    cum_residual = cumulative_histogram(residuals)
    cum_hessian = cumulative_histogram(hessians)
    left_gain = cum_residual**2 / (cum_hessian + _LEAF_PENALTY)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _LEAF_PENALTY
    )
    return divmod(int((left_gain + right_gain).sum(axis=1).argmax()), N_FEATURE_BINS)
