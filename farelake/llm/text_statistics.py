"""Language-agnostic document statistics that distinguish prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.arrays import parent_row_indices, run_start_mask, text_bytes
from farelake.llm.words import Words

# Character classes, each measured as a fraction of the text's bytes.
_BYTE_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`|~",
    "brackets_and_quotes": "\"'()-/[]{}",
    "line_breaks": "\n",
    "spaces": " \t",
}

STATISTICS = (
    "log_bytes",
    "log_word_length",
    *_BYTE_KINDS,
    "short_words",
    "capitalised_words",
    "commonest_word",
    "repeated_words",
    "words_as_before",
    "repeated_trigrams",
    "repeated_lines",
)

_SHORT_WORD_BYTES = 3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text, with all zeros for null or empty texts.

    All features except the first two are ratios, square-rooted to spread out small values.
    """
    data, offsets = text_bytes(texts)
    text_lengths = np.diff(offsets)
    words = Words.of(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    row_indices = parent_row_indices(n_words)
    vocab_bytes, vocab_offsets = text_bytes(words.vocabulary)
    word_lengths = np.diff(vocab_offsets)[words.numbers]
    first_bytes = vocab_bytes[vocab_offsets[words.numbers]]

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(texts)) / np.maximum(n_words, 1)

    word_ids = words.numbers.astype(np.int64)
    # The first two words of a text complete no trigram, so they get distinct sentinel ids.
    positions = np.arange(len(row_indices)) - words.offsets[row_indices]
    bigrams = np.unique(word_ids << 32 | np.roll(word_ids, 1), return_inverse=True)[1]
    trigrams = np.where(
        positions >= 2,
        bigrams * len(vocab_offsets) + np.roll(word_ids, 2) + 2,
        positions,
    )
    repeated_word_ratio, top_word_ratio = _compute_repetition_ratios(word_ids, n_words)
    ratios = (
        *(_count_bytes_by_kind(data, text_lengths) / np.maximum(text_lengths, 1)),
        mean_over_words(word_lengths <= _SHORT_WORD_BYTES),
        mean_over_words((first_bytes >= ord("A")) & (first_bytes <= ord("Z"))),
        top_word_ratio,
        repeated_word_ratio,
        mean_over_words(~run_start_mask(word_ids) & (positions > 0)),
        _compute_repetition_ratios(trigrams, n_words)[0],
        _compute_repetition_ratios(lines.numbers, n_lines)[0],
    )
    return np.column_stack(
        (
            np.log1p(text_lengths),
            np.log1p(mean_over_words(word_lengths)),
            *np.sqrt(ratios),
        )
    )


def _count_bytes_by_kind(data: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
    """Return byte counts with one row per character class and one column per text."""
    byte_to_kind = np.zeros(256, np.uint8)
    for kind, chars in enumerate(_BYTE_KINDS.values(), 1):
        byte_to_kind[list(chars.encode())] = kind
    n_kinds = len(_BYTE_KINDS) + 1
    bin_indices = np.repeat(
        np.arange(len(text_lengths)) * n_kinds, text_lengths
    ) + byte_to_kind.take(data)
    return (
        np.bincount(bin_indices, minlength=len(text_lengths) * n_kinds)
        .reshape(-1, n_kinds)
        .T[1:]
    )


def _compute_repetition_ratios(
    item_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratio and the relative frequency of its most common item."""
    stride = int(item_ids.max(initial=0)) + 1
    keys, frequencies = np.unique(
        parent_row_indices(counts) * stride + item_ids, return_counts=True
    )
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, keys // stride, frequencies)
    duplicate_counts = np.bincount(keys // stride, frequencies - 1, len(counts))
    return duplicate_counts / np.maximum(counts, 1), max_frequencies / np.maximum(
        counts, 1
    )
