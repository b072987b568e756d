"""Test packing plans and sequence packing."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelake.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from farelake.llm.packing_plan import enumerate_exact_fits, plan_packing, solve_repeats
from farelake.llm.recipe import packing_encoder
from farelake.llm.tokenizing import TOKEN_DTYPE, get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


def build_length_histogram(lengths, window: int) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=window + 1)


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_enumerates_each_exact_fit_once(depth):
    lengths = [1, 2, 3, 5, 8, 9, 10, 15, 20]
    expected = [
        c for c in combinations_with_replacement([0, *lengths], depth) if sum(c) == 20
    ]
    actual = enumerate_exact_fits(build_length_histogram(lengths, 20) > 0, depth)
    assert sorted(map(tuple, actual.tolist())) == expected


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_satisfy_nnls_optimality_conditions(seed):
    histogram = build_length_histogram(
        np.random.default_rng(seed).geometric(0.03, 9000) % 60 + 1, 60
    )
    combinations = enumerate_exact_fits(histogram > 0, 3)
    counts = solve_repeats(combinations, histogram)
    packing_matrix = np.array(
        [build_length_histogram(lengths, 60)[1:] for lengths in combinations]
    )
    negative_gradient = packing_matrix @ (histogram[1:] - counts @ packing_matrix)
    assert counts.min() >= 0
    assert negative_gradient.max() < 0.01
    assert np.abs(negative_gradient[counts > 0]).max() < 1e-6


def test_plan_finds_exact_fits_missed_by_greedy_longest_first():
    histogram = build_length_histogram([44, 32, 24] * 1000, 100)
    assert plan_packing(histogram, 3) == [(Counter([44, 32, 24]), 1000)]


@pytest.mark.parametrize(
    "lengths",
    [[], [1] * 1000, [64] * 5, [33] * 9, [*range(1, 65)] * 3, [40] * 300 + [3] * 2000],
)
@pytest.mark.parametrize("scale", [1, 10**9])
def test_plan_allocates_exactly_one_slot_per_piece(lengths, scale):
    slot_counts = Counter()
    for pattern, repeats in plan_packing(
        build_length_histogram(lengths, 64) * scale, 3
    ):
        assert sum(pattern.elements()) <= 64
        slot_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert slot_counts == {
        length: count * scale for length, count in Counter(lengths).items()
    }


def test_packs_every_token_exactly_once_with_little_padding(spark):
    rng, window = Random(1), 128
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *["many equal lengths"] * 200,
    ]
    rows = [
        *enumerate(texts + [generate_text(rng, rng.randrange(90)) for _ in range(400)])
    ]
    rows += [rows[-1], (3, "same id, other text"), (None, "no id")]
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for start in range(0, len(ids), window):
            piece = ids[start : start + window]
            expected.append((doc_id, start, len(piece), len(ids), piece.tobytes()))

    packed = pack_documents(documents(spark, rows), packing_encoder(), window)

    pieces = packed.collect()
    sequences = defaultdict(list)
    assert_same_rows((piece[:5] for piece in pieces), expected)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(piece.length for piece in pieces) > 0.99 * window * len(sequences)
    for sequence in assemble_sequences(packed, pad_id=9, window=window).collect():
        sequence_pieces = sequences.pop(sequence.sequence_id)
        boundaries = list(accumulate(sequence.lengths, initial=0))
        assert [
            *(piece.offset for piece in sequence_pieces),
            sequence.n_tokens,
        ] == boundaries
        padding = np.full(window - sequence.n_tokens, 9, TOKEN_DTYPE).tobytes()
        assert (
            sequence.token_ids
            == b"".join(piece.token_ids for piece in sequence_pieces) + padding
        )
    assert not sequences
    rerun = pack_documents(
        documents(spark, rows[::-1]).coalesce(1), packing_encoder(), window
    )
    assert_same_rows(rerun.collect(), pieces)


def test_assignment_separates_duplicate_rows_and_interleaves_patterns(spark):
    unique_pieces = spark.range(600).selectExpr("id", "IF(id < 200, 8L, 4L) AS length")
    assigned = assign_pieces_to_sequences(
        unique_pieces.union(unique_pieces), window=8
    ).collect()

    sequence_ids_by_piece = defaultdict(list)
    for piece in assigned:
        sequence_ids_by_piece[piece.id].append(piece.sequence_id)
    distances = [
        abs(first - second) for first, second in sequence_ids_by_piece.values()
    ]
    assert min(distances) > 0
    assert np.median(distances) > 50
    full_pieces_per_bucket = Counter(
        piece.sequence_id // 40 for piece in assigned if piece.length == 8
    )
    assert all(18 <= count <= 22 for count in full_pieces_per_bucket.values())


def test_assignment_handles_conflicting_columns_and_rejects_invalid_lengths(spark):
    pieces = spark.sql("SELECT 3L AS length, 'r' AS rank, 'd' AS draw, 99 AS offset")
    assert assign_pieces_to_sequences(pieces, window=4).collect() == [
        (3, "r", "d", 0, 0)
    ]
    with pytest.raises(ValueError, match="no length"):
        assign_pieces_to_sequences(pieces, window=2)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), packing_encoder()).collect() == []
