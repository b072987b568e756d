"""Test near-duplicate clustering and connected components against brute-force references."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from farelake.llm import jaccard
from farelake.llm.components import connected_components
from farelake.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicates,
    jaccard_join,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, words
from tests.plain_graphs import compute_reference_components


def shingles(text: str | None, width: int) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def assert_groups_equal_all_pairs(spark, rows, width: int, threshold: str) -> list:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
    }
    edges = {
        pair: float(j) for pair, j in similarities.items() if j >= Fraction(threshold)
    }
    component_ids = compute_reference_components(list(edges))

    result = find_near_duplicates(documents(spark, rows), width, float(threshold))

    expected = [
        (doc_id, len(doc_shingles), component_ids.get(doc_id, doc_id))
        for doc_id, doc_shingles in shingle_sets.items()
    ]
    assert_same_rows(result.documents.drop("copy_of").collect(), expected)
    verified_edges = result.links.collect()
    assert all(
        edges[a, b] == pytest.approx(similarity) for a, b, similarity in verified_edges
    )
    return verified_edges


def apply_random_edits(rng: Random, original: list[str], n_edits: int) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


def test_clusters_match_brute_force_for_duplicates_chains_and_boilerplate(spark):
    rng = Random(1)
    original, boilerplate, chain, borderline = (
        words(rng, size) for size in (130, 70, 400, 104)
    )
    texts = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(150)]
    texts += [boilerplate + words(rng, rng.randrange(4, 30)) for _ in range(40)]
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        borderline,
        borderline[:84],
        borderline[21:],
        (long_doc := words(rng, 30_000)),
        apply_random_edits(rng, long_doc, 99),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tB\n",
        "b a",
        "É",
        "é",
    ]
    rows = list(zip(rng.sample(range(-99, 10**12), len(texts)), texts))
    verified_edges = assert_groups_equal_all_pairs(spark, rows, 5, "0.8")
    assert len(verified_edges) < 3 * len(rows)


@pytest.mark.parametrize("threshold", ["0.5", "0.8"])
def test_clusters_match_brute_force_for_small_vocabulary(spark, monkeypatch, threshold):
    monkeypatch.setattr(jaccard, "_LOT_SETS", 8)
    rng = Random(2)
    vocabulary = [f"w{number}" for number in range(14 if threshold == "0.8" else 36)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 10)))) for n in range(250)
    ]
    assert assert_groups_equal_all_pairs(spark, rows, 1, threshold)


def test_jaccard_join_finds_all_edges_and_counts_exact_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_LOT_SETS", 8)
    rng = Random(4)
    original = words(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randrange(4))) for _ in range(60)
    ]
    rows = list(enumerate([*texts, *texts[:9], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    shingle_sets = {
        doc_id: doc_shingles
        for doc_id, text in rows
        if (doc_shingles := shingles(text, 5))
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    duplicate_ids = {b for a, b in edges if shingle_sets[a] == shingle_sets[b]}
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    rows += [(None, texts[0]), (999, None), (999, "")]

    result = jaccard_join(documents(spark, rows))

    assert_same_rows(
        result.links.select("a", "b").collect(),
        list(filter(duplicate_ids.isdisjoint, edges)),
    )
    expected = [(doc_id, degrees[doc_id]) for doc_id, _ in rows]
    assert_same_rows(result.documents.select("doc_id", "n_links").collect(), expected)


def test_deduplication_keeps_one_document_per_cluster_and_preserves_schema(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a b"),
        (3, None),
        (4, None),
        (5, "c"),
    ]
    docs = documents(spark, [*rows, (6, "c"), (6, "d"), (7, "d"), (8, "e"), (8, "f")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "text").collect(), [*rows[2:], (8, "e"), (8, "f")]
    )


@pytest.mark.parametrize("join", [find_near_duplicates, jaccard_join])
def test_empty_input_returns_no_rows(spark, join):
    result = join(documents(spark, []))
    assert result.documents.collect() == result.links.collect() == []


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((999, leaf) for leaf in range(900, 999)),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)]
    result = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    )
    expected = [
        (node, component_id)
        for node, component_id in compute_reference_components(edges).items()
        if node != component_id
    ]
    assert_same_rows(result.collect(), expected)
