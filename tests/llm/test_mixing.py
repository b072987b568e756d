"""Test source mixing against an iterative reference allocation."""

import re
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from farelake.llm.mixing import mix_sources
from farelake.llm.ranking import with_exclusive_prefix_sum
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

BLOCK_SIZE = 16


def count_tokens(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_reference_allocation(
    sizes: dict, weights: dict, budget_ratio: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def corpus(spark, rows):
    return documents(spark, rows, ", source string")


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = rng.choices(
        ("hot", "Zed", "a", "é", "", None), (30, 1, 10, 8, 6, 5), k=300
    )
    generated = [
        (n, generate_text(rng, rng.randrange(60)), source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [(-n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 1)]
    edge_cases += [
        generated[0],
        (None, "no id", "a"),
        (900, None, "blank"),
        (901, "w " * 2000, "é"),
    ]
    return generated + edge_cases


@pytest.fixture(scope="module")
def mix(spark, rows):
    keep_columns = ["doc_id", "text", "source", "size"]
    return mix_sources(
        corpus(spark, rows),
        (3, 1, 2),
        1.5,
        2,
        block_words=BLOCK_SIZE,
        keep=keep_columns,
    )


def test_each_source_meets_its_capped_and_redistributed_target(rows, mix):
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += count_tokens(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_reference_allocation(
        sizes, dict(zip(sorted_sources, cycle((3, 1, 2)))), 1.5, 2
    )

    actual = mix.documents.collect()

    expected = [
        (n, s, count_tokens(text), sizes[s], float(targets[s])) for n, text, s in rows
    ]
    assert_same_rows((doc[:5] for doc in actual), expected)
    for doc in actual:
        assert 0 <= doc.taken <= 2 * doc.size
        sampled_tokens[doc.source] += doc.taken
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_blocks_are_full_and_every_prefix_preserves_source_proportions(mix):
    slots = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "offset").collect():
        assert piece.offset == sum(previous.length for previous in slots[piece.slot])
        slots[piece.slot].append(piece)
    sources = [pieces[0].source for pieces in slots.values()]
    partial_block_sources = [
        pieces[0].source
        for pieces in slots.values()
        if sum(p.length for p in pieces) != BLOCK_SIZE
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    totals = Counter(sources)
    prefix_counts = Counter()
    for prefix_length, source in enumerate(sources, 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[s] - prefix_length * totals[s] / len(sources)) < 5
            for s in totals
        )


def test_rows_repeat_whole_documents_by_rounded_epoch_count(mix):
    expected_counts = Counter()
    for doc in mix.documents.where("size > 0").collect():
        expected_counts[doc.doc_id] += int(doc.taken / doc.size + 0.5)
    actual = mix.rows.collect()
    assert Counter(row.doc_id for row in actual) == +expected_counts
    assert {row.size for row in actual} == {"clash"}


def test_mix_is_deterministic_regardless_of_partitioning(spark, rows, mix, configure):
    configure("spark.sql.shuffle.partitions", 3)
    rerun = mix_sources(
        corpus(spark, rows[::-1]), (3, 1, 2), 1.5, 2, block_words=BLOCK_SIZE
    )
    assert_same_rows(rerun.pieces.collect(), mix.pieces.collect())


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(n, "w " * 100, source) for n, source in enumerate(("a", "b", "c", None))]
    mix = mix_sources(
        corpus(spark, rows), {"a": 3, "b": 0, None: 1}, share=0.25, max_epochs=1
    )
    sampled_tokens = dict(mix.documents.select("source", "taken").collect())
    assert sampled_tokens == {"a": 75, "b": 0, "c": 0, None: 25}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_tokens_returns_empty_mix(spark, rows):
    mix = mix_sources(corpus(spark, rows), (1,), 1.5, 2)
    assert mix.documents.collect() == [(1, None, 0, 0, 0.0, 0)] * len(rows)
    assert mix.pieces.collect() == mix.rows.collect() == []


def test_prefix_sum_on_skewed_key_matches_window_function(spark):
    df = spark.range(3000).selectExpr(
        "id", "least(id % 7, 2) AS key", "xxhash64(id) AS draw"
    )
    actual = with_exclusive_prefix_sum(df, "before", F.col("id"), ["key"], ["draw"])
    expected = df.selectExpr("id", "sum(id) OVER (PARTITION BY key ORDER BY draw) - id")
    assert_same_rows(actual.select("id", "before").collect(), expected.collect())
