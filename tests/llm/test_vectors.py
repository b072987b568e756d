"""Tests for top-k search and embedding deduplication against all-pairs references."""

import math
from collections import Counter

import numpy as np
import pytest

from farelake.llm.embedding_dedup import CollisionPlan, group_similar_embeddings
from farelake.llm.impact_search import (
    Shard,
    build_impact_index,
    quantise_embeddings,
    search_top_k,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import create_embeddings_df
from tests.plain_graphs import compute_reference_components

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def compute_reference_top_k(rows, query_ids, k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    hits = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], v))
            for vec_id, v in vectors.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_with_similarity(
    rng, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("shard_components", [2**19, 2000])
def test_search_matches_brute_force_with_ties_and_edge_cases(spark, shard_components):
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(500, 12))
    tied = rng.integers(-1, 2, (300, 12)) * 2.0
    edge_cases = [[0.0] * 12, [], [1.5, -2.0], [0.1] * 20, [30.0] * 12]
    rows = list(
        enumerate(
            [*edge_cases, *dense.tolist(), *tied.tolist(), *[tied[0].tolist()] * 40]
        )
    )
    excluded_rows = [
        *enumerate([*INVALID_VECTORS, [1e30]], 1000),
        (None, [9.0] * 12),
        rows[20],
    ]
    query_ids = [*range(5), *range(20, len(rows), 20)]

    vectors_df = quantise_embeddings(create_embeddings_df(spark, rows + excluded_rows))
    queries_df = vectors_df.where(vectors_df.vec_id.isin(*query_ids, 1000, 1001))
    hits_df = search_top_k(
        build_impact_index(vectors_df, shard_components), queries_df, 10, 300
    )

    assert_same_rows(hits_df.collect(), compute_reference_top_k(rows, query_ids, 10))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_vectors(spark, count):
    rows = [(n, [n - 1.5, 1e6 * n]) for n in range(count)]
    vectors_df = quantise_embeddings(create_embeddings_df(spark, rows))
    hits_df = search_top_k(build_impact_index(vectors_df), vectors_df, 10)
    assert_same_rows(hits_df.collect(), compute_reference_top_k(rows, range(count), 10))


def test_search_terminates_early_with_exact_results_on_skewed_vectors(spark):
    rows = list(
        enumerate((np.random.default_rng(2).exponential(size=(3000, 16)) ** 2).tolist())
    )
    shard = Shard(
        build_impact_index(
            quantise_embeddings(create_embeddings_df(spark, rows))
        ).toArrow()
    )
    vec_ids, _ = shard.top_k(
        0, np.floor(np.array(rows[0][1]) * 1024).astype(np.int64), 10
    )
    assert vec_ids.tolist() == [
        hit[2] for hit in compute_reference_top_k(rows, [0], 10)
    ]
    assert 0 < shard.postings_read < shard.postings_held / 2


def test_collision_counts_use_query_centred_windows():
    plan = CollisionPlan.calibrated(0.9, 0.99, projections=20, cells=1, seed=0)
    vectors = normalize_vectors(np.random.default_rng(3).normal(size=(200, 5)))
    projections = plan._projected(vectors, 20, purpose=1)
    expected = (
        np.abs(projections[:70, None] - projections[70:]) < plan.half_window
    ).sum(axis=2)
    assert (plan.collisions(vectors[:70], vectors[70:]) == expected).all()


def test_candidate_filter_meets_recall_at_threshold_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(4)
    plan = CollisionPlan.calibrated(0.95, 0.99, projections=32, cells=10**6, seed=0)
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    neighbours = generate_vectors_with_similarity(rng, vectors, 0.95)
    is_candidate = plan.collisions(vectors, neighbours) >= plan.min_collisions
    shares_bucket = (plan.cells(vectors) == plan.cells(neighbours)).any(axis=1)
    assert (is_candidate.diagonal() & shares_bucket).mean() >= 0.985
    assert is_candidate.mean() < 0.002


def test_groups_match_brute_force_across_hash_tables_and_tiles(spark):
    rng = np.random.default_rng(5)
    base_vectors = normalize_vectors(rng.normal(size=(300, 24)))
    cluster = generate_vectors_with_similarity(
        rng, np.repeat(base_vectors[:1], 200, axis=0), 0.998
    )
    chain = [base_vectors[1:2]]
    for _ in range(8):
        chain.append(generate_vectors_with_similarity(rng, chain[-1], 0.97))
    above_threshold = generate_vectors_with_similarity(rng, base_vectors[2:40], 0.96)
    below_threshold = generate_vectors_with_similarity(rng, base_vectors[40:80], 0.949)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            *chain,
            above_threshold * 7,
            below_threshold,
            cluster[:5],
            cluster[:5],
        ]
    )
    vec_ids = rng.permutation(len(vectors)).tolist()
    similar_pairs = np.argwhere(
        np.triu(normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95, 1)
    )
    edges = [(vec_ids[a], vec_ids[b]) for a, b in similar_pairs]
    component_ids = compute_reference_components(edges)
    degrees = Counter(node for edge in edges for node in edge)

    embeddings_df = create_embeddings_df(spark, zip(vec_ids, vectors.tolist()))
    groups_df = group_similar_embeddings(embeddings_df, recall=0.99999, tile_vectors=64)

    expected = [
        (n, degrees[n], component_ids.get(n, n), component_ids.get(n, n) == n)
        for n in vec_ids
    ]
    assert_same_rows(groups_df.collect(), expected)


def test_invalid_vectors_are_singletons_and_extreme_magnitudes_group_by_direction(
    spark,
):
    singleton_rows = list(enumerate([*INVALID_VECTORS, [], [0.0, 0.0]] * 2, 10))
    singleton_rows += [(None, [1.0, 1.0]), (9, [1.0, 1.0, 0.0])]
    grouped_rows = [
        (1, [1e-200, 1e-200]),
        (2, [1e200, 1e200]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
    ]
    groups_df = group_similar_embeddings(
        create_embeddings_df(spark, singleton_rows + grouped_rows)
    )
    expected = [(n, 0, n, True) for n, _ in singleton_rows] + [
        (n, 3, 1, n == 1) for n, _ in grouped_rows
    ]
    assert_same_rows(groups_df.collect(), expected)


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(create_embeddings_df(spark, [])).collect() == []
