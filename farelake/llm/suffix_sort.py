"""Sort a bucket of suffixes using a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only suffixes at
cover positions are ranked to the full depth. For any two positions, a common shift of less than one
period moves both into the cover. Suffixes that match up to that shift can therefore be ordered with
a single rank comparison, regardless of the length of their common prefix.
"""

import numpy as np

from farelake.llm.arrays import lengths_to_offsets, run_start_mask

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

_IN_COVER = np.isin((np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, COVER)

# Lookup table of the smallest shift that moves a pair of remainders into the cover.
_STEP_TO_COVER = (_IN_COVER[:, None] & _IN_COVER).argmax(axis=2)


def flag_first_occurrences(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask marking the first suffix in `starts` for each distinct `length`-byte prefix."""
    order = build_suffix_array(text, starts, length)
    group_starts = np.flatnonzero(
        run_start_mask(_extract_prefixes(text, starts[order], length))
    )
    is_first = np.zeros(len(starts), bool)
    is_first[np.minimum.reduceat(order, group_starts)] = True
    return is_first


def build_suffix_array(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes at `starts` by at least their first `depth` bytes.

    Suffixes are first sorted by their leading `PERIOD` bytes. Ties are then broken with a
    vectorised quicksort over all groups, comparing cover ranks. The text is treated as zero-padded.
    """
    cover_ranks = _compute_cover_ranks(text, depth)
    prefixes = _extract_prefixes(text, starts, PERIOD)
    _, group, group_sizes = np.unique(prefixes, return_inverse=True, return_counts=True)
    ranks = lengths_to_offsets(group_sizes)[group]
    tied = np.random.default_rng(0).permutation(np.flatnonzero(group_sizes[group] > 1))
    pivots = np.empty_like(starts)
    while len(tied):
        group, tied_starts = ranks[tied], starts[tied]
        pivots[group] = tied_starts
        pivot = pivots[group]
        shift = _STEP_TO_COVER[tied_starts % PERIOD, pivot % PERIOD]
        rank_diff = cover_ranks[tied_starts + shift] - cover_ranks[pivot + shift]
        n_smaller = np.bincount(group[rank_diff < 0], minlength=len(starts))[group]
        n_equal = np.bincount(group[rank_diff == 0], minlength=len(starts))[group]
        ranks[tied] += n_smaller * (rank_diff >= 0) + n_equal * (rank_diff > 0)
        tied = tied[rank_diff != 0]
    return np.argsort(ranks)


def _compute_cover_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank the cover suffixes by at least `depth` bytes and return the ranks by text position.

    Cover positions repeat every period, so prefix doubling does not need the ranks of any
    suffixes outside the cover.
    """
    n_periods = len(text) // PERIOD + 2
    cover_positions = (np.arange(n_periods)[:, None] * PERIOD + COVER).ravel()
    ranks = np.unique(
        _extract_prefixes(text, cover_positions, PERIOD), return_inverse=True
    )[1]
    ranked_periods = 1
    while ranked_periods * PERIOD < depth:
        next_ranks = np.append(
            ranks, np.zeros(ranked_periods * len(COVER), ranks.dtype)
        )[-len(ranks) :]
        ranks = np.unique(ranks * len(ranks) + next_ranks, return_inverse=True)[1]
        ranked_periods *= 2
    ranks_by_position = np.zeros(n_periods * PERIOD, np.int32)
    ranks_by_position[cover_positions] = ranks
    return ranks_by_position


def _extract_prefixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the `length` bytes at each start offset as sortable, fixed-width NumPy strings."""
    n_positions = len(text) + 2 * PERIOD
    padded = np.pad(text, (0, 2 * PERIOD + length))
    return np.ndarray(n_positions, f"S{length}", padded, strides=1)[starts]
