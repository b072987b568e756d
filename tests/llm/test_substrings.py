"""Tests for suffix sorting and substring deduplication against a brute-force reference."""

import re
from random import Random

import numpy as np
import pytest

from farelake.llm.substrings import remove_repeated_passages
from farelake.llm.suffix_sort import COVER, PERIOD, build_suffix_array
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text


def run_reference_removal(rows, min_length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(content[start : start + min_length])
        deduplicated = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append((doc_id, len(content), spans, deduplicated))
    return results


def run_substring_removal(spark, rows, *args) -> list[tuple]:
    results = remove_repeated_passages(documents(spark, rows), *args).collect()
    return [
        (doc_id, size, list(map(tuple, spans)), deduplicated)
        for doc_id, size, spans, deduplicated in results
    ]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("depth", [1, 33, 100, 700])
def test_sorts_suffixes_with_long_common_prefixes(depth):
    rng = Random(depth)
    parts = [bytes(rng.choices(b"\0a\xff", k=size)) for size in (1, 1, 40, 90, 250)]
    text = b"".join(rng.choices(parts, k=60)) + b"ab" * 400
    offsets = rng.sample(range(len(text) - depth), 2000)
    sorted_indices = build_suffix_array(
        np.frombuffer(text, np.uint8), np.array(offsets), depth
    )
    prefixes = [text[offsets[index] :][:depth] for index in sorted_indices]
    assert sorted(sorted_indices) == list(range(2000))
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("bucket_bytes", [2**20, 4000], ids=["roomy", "crowded"])
def test_removes_duplicate_passages_and_keeps_first_occurrences(spark, bucket_bytes):
    rng = Random(1)
    passages = [generate_text(rng, 200)[:size] for size in (60, 80, 95, 100, 130, 600)]
    texts = [
        "".join(
            rng.choice(passages) + generate_text(rng, rng.randrange(9))
            for _ in range(3)
        )
        for _ in range(60)
    ]
    exact_duplicates = [rng.randbytes(50).hex()] * 2
    long_text = generate_text(rng, 12_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *exact_duplicates,
        exact_duplicates[0][1:],
        "To " * 500,
        long_text + long_text[5000:45_000],
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    assert_same_rows(
        run_substring_removal(spark, rows, 100, bucket_bytes),
        run_reference_removal(rows, 100),
    )


@pytest.mark.parametrize("length", [1, 12])
def test_removal_matches_reference_on_two_letter_alphabet(spark, length):
    rng = Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aé", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    assert_same_rows(
        run_substring_removal(spark, rows, length, 2000),
        run_reference_removal(rows, length),
    )


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    text = generate_text(Random(2), 50)
    size = len(text.encode())
    unchanged = (size, [], text.encode())
    removed = (size, [(0, size)], b"")
    actual = run_substring_removal(
        spark, [(1, text), (1, text), (2, text), (2, text), (None, text)]
    )
    assert_same_rows(
        actual,
        [
            (1, *unchanged),
            (1, *unchanged),
            (2, *removed),
            (2, *removed),
            (None, *unchanged),
        ],
    )


def test_deduplicates_passage_across_distinct_texts_with_same_id(spark):
    text = generate_text(Random(3), 50)
    output_lengths = sorted(
        len(row[3])
        for row in run_substring_removal(spark, [(1, f"<{text}"), (1, f">{text}")])
    )
    assert output_lengths == [1, len(text.encode()) + 1]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_removal(spark, []) == []
