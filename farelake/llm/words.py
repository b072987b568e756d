"""Word splitting and 64-bit hashing of word shingles."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from farelake.llm.arrays import lengths_to_offsets, row_sums, run_start_mask

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words: `numbers` index into `vocabulary`, and `offsets` delimit texts."""

    numbers: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. Null texts yield no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        """Dictionary-encode lists of strings, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_ids]
        counts = row_sums(
            is_word,
            lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
        )
        return cls(word_ids[is_word], lengths_to_offsets(counts), encoded.dictionary)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes, ignoring ASCII case.

    A text shorter than `width` words yields a single shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.numbers]
    # Zero-pad each text so that short texts still produce a full-width shingle.
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(max(len(padded) - width, 0), np.uint64)
    for position in range(width):
        shingles = (
            shingles + padded[position : position + len(shingles)]
        ) * _HASH_FACTOR
        shingles ^= shingles >> 32
    shingle_sets = []
    for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        offset = start + row * width
        count = max(end - start - width + 1, end > start)
        text_shingles = np.sort(shingles[offset : offset + count].view(np.int64))
        shingle_sets.append(text_shingles[run_start_mask(text_shingles)])
    return shingle_sets
