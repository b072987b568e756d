"""Isotonic calibration: the best-fitting non-decreasing mapping from scores to probabilities."""

from typing import NamedTuple

import numpy as np


class Calibration(NamedTuple):
    """Breakpoints of a piecewise linear calibration curve that is constant outside their range."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
    ) -> "Calibration":
        """Fit the curve using the pool adjacent violators algorithm (PAVA).

        For each score, `counts` is the number of examples and `positives` the number with label 1.
        If there are no examples, every score maps to a probability of 0.5.
        """
        if not len(scores):
            return cls(np.zeros(1), np.full(1, 0.5))
        unique_scores, inverse_indices = np.unique(scores, return_inverse=True)
        pools: list[_Pool] = []
        totals = np.bincount(inverse_indices, positives), np.bincount(
            inverse_indices, counts
        )
        for pool in map(_Pool, unique_scores, unique_scores, *totals):
            while pools and pools[-1].rate >= pool.rate:
                pool = pools.pop().joined(pool)
            pools.append(pool)
        breakpoints = [bound for pool in pools for bound in (pool.low, pool.high)]
        return cls(np.array(breakpoints), np.repeat([pool.rate for pool in pools], 2))

    def apply(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each score."""
        return np.interp(scores, self.scores, self.probabilities)


class _Pool(NamedTuple):
    low: float
    high: float
    positives: float
    examples: float

    @property
    def rate(self) -> float:
        return self.positives / self.examples

    def joined(self, next_pool: "_Pool") -> "_Pool":
        totals = (
            self.positives + next_pool.positives,
            self.examples + next_pool.examples,
        )
        return _Pool(self.low, next_pool.high, *totals)
