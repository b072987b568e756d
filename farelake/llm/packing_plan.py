"""Planning of sequence packing patterns and their repeat counts from a length histogram.

Implements the least-squares histogram packing of Krell et al., "Efficient sequence packing without
cross-contamination" (2021). Its cost depends on the window size, not on the number of documents.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

# Convergence tolerance. Repeat counts are rounded afterwards, so smaller gains are negligible.
_MIN_GAIN = 0.01

# Solver iteration limit per length. Stopping early is safe: any non-negative counts give a valid plan.
_STEPS_PER_LENGTH = 8


class Pattern(NamedTuple):
    """A layout shared by `repeats` sequences. `pieces` maps each length to its count per sequence."""

    pieces: Counter[int]
    repeats: int


def plan_packing(histogram: np.ndarray, depth: int) -> list[Pattern]:
    """Return patterns with exactly one slot per piece. `histogram[n]` counts pieces of length n.

    The window size is the histogram's last index. Combinations of at most `depth` lengths that fill
    the window get the repeat counts that best fit the histogram. Counts are rounded and capped by
    the available pieces, and the remaining pieces are packed greedily with no depth limit.
    """
    remaining = histogram.astype(np.int64)
    combinations = enumerate_exact_fits(remaining > 0, depth)
    counts = solve_repeats(combinations, remaining)
    patterns = [
        _allocate_pattern(
            remaining,
            Counter(filter(None, combinations[index].tolist())),
            round(counts[index]),
        )
        for index in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ]
    while remaining.any():
        patterns.append(
            _allocate_pattern(
                remaining, _select_longest_fitting(remaining), int(remaining.max())
            )
        )
    return [pattern for pattern in patterns if pattern.repeats]


def enumerate_exact_fits(length_mask: np.ndarray, depth: int) -> np.ndarray:
    """List all combinations of up to `depth` available lengths that fill the window; 0 is an empty slot."""
    window = len(length_mask) - 1
    lengths = np.union1d(np.flatnonzero(length_mask), [0])
    # Each row is non-decreasing and starts with a sentinel 0 that is dropped from the result.
    prefixes = np.zeros((1, 1), np.int64)
    for remaining_slots in range(depth, 1, -1):
        capacity = window - prefixes.sum(axis=1, keepdims=True)
        prefix_indices, length_indices = np.nonzero(
            (lengths >= prefixes[:, -1:]) & (lengths * remaining_slots <= capacity)
        )
        prefixes = np.column_stack((prefixes[prefix_indices], lengths[length_indices]))
    last_lengths = window - prefixes.sum(axis=1)
    return np.column_stack((prefixes[:, 1:], last_lengths))[length_mask[last_lengths]]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts to the histogram using non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method, which selects no more combinations than there are
    lengths and therefore keeps the rounding error small.
    """
    active_set = _ActiveSet(combinations, histogram)
    min_gain = max(_MIN_GAIN, 1e-9 * histogram.max())
    lengths_by_slot = np.ascontiguousarray(combinations.T)
    for _ in range(_STEPS_PER_LENGTH * len(histogram)):
        gains = active_set.residual()[lengths_by_slot].sum(axis=0)
        if gains.max(initial=0) < min_gain or not active_set.add(int(gains.argmax())):
            break
        active_set.settle()
    counts = np.zeros(len(combinations))
    counts[active_set.members] = active_set.counts
    return counts


class _ActiveSet:
    """The combinations in use, with their counts and the inverse of their Gram matrix."""

    def __init__(self, combinations: np.ndarray, histogram: np.ndarray):
        self._combinations = combinations
        self._histogram = histogram
        self._space = np.zeros((len(histogram), len(histogram)))
        self.members = np.empty(0, np.int64)
        self.counts = np.empty(0)

    @property
    def _inverse(self) -> np.ndarray:
        return self._space[: len(self.members), : len(self.members)]

    def residual(self) -> np.ndarray:
        """Return the number of unassigned pieces of each length."""
        return self._histogram - self._use(self.members, self.counts)

    def add(self, combination_index: int) -> bool:
        """Add a combination with count 0, or return False if it is linearly dependent on the members."""
        column = self._use(np.array([combination_index]), np.ones(1))
        dot_products = self._products(column)
        update_vector = np.append(self._inverse @ dot_products, -1)
        schur_complement = column @ column - dot_products @ update_vector[:-1]
        if schur_complement < 1e-9:
            return False
        self.members, self.counts = np.append(
            self.members, combination_index
        ), np.append(self.counts, 0)
        inverse = self._inverse
        inverse[-1] = inverse[:, -1] = 0
        inverse += np.outer(update_vector, update_vector / schur_complement)
        return True

    def settle(self) -> None:
        """Step to the least-squares solution, dropping members whose count reaches 0 along the way."""
        while True:
            step = self._inverse @ self._products(self.residual())
            blocking = np.flatnonzero(self.counts + step < 0)
            if not len(blocking):
                self.counts += step
                return
            step_sizes = self.counts[blocking] / -step[blocking]
            self.counts = np.maximum(self.counts + step_sizes.min() * step, 0)
            self._drop(blocking[step_sizes.argmin()])

    def _drop(self, index: int) -> None:
        inverse = self._inverse
        inverse -= np.outer(inverse[index], inverse[index] / inverse[index, index])
        inverse[index] = inverse[-1]
        inverse[:, index] = inverse[:, -1]
        self.members[index], self.counts[index] = self.members[-1], self.counts[-1]
        self.members, self.counts = self.members[:-1], self.counts[:-1]

    def _use(self, combination_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        lengths = self._combinations[combination_indices]
        weights = counts[:, None] * (lengths > 0)
        return np.bincount(lengths.ravel(), weights.ravel(), len(self._histogram))

    def _products(self, values_by_length: np.ndarray) -> np.ndarray:
        return values_by_length[self._combinations[self.members]].sum(axis=1)


def _allocate_pattern(
    remaining: np.ndarray, piece_counts: Counter[int], max_repeats: int
) -> Pattern:
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // copies for length, copies in piece_counts.items())
    )
    for length, copies in piece_counts.items():
        remaining[length] -= copies * repeats
    return Pattern(piece_counts, repeats)


def _select_longest_fitting(remaining: np.ndarray) -> Counter[int]:
    piece_counts = Counter()
    capacity = len(remaining) - 1
    for length in np.flatnonzero(remaining)[::-1].tolist():
        if length <= capacity:
            piece_counts[length] = min(capacity // length, int(remaining[length]))
            capacity -= length * piece_counts[length]
    return piece_counts
