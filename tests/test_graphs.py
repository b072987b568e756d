"""Tests for graph operators and the reports built on them."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from statistics import median_low

import pytest

from farelake.analytics.queries import cell_flow_rank, cell_travel_times
from farelake.operators import joins
from farelake.operators.graphs import (
    NotConvergedError,
    connected_components,
    pagerank,
    shortest_paths,
)
from farelake.quality.near_duplicates import near_duplicate_groups
from farelake.schemas import CLEAN_TRIP, COORDINATES, DROPOFF, PICKUP
from farelake.sources.catalog import CORE
from tests.builders import (
    DROPOFF_TIME,
    PICKUP_TIME,
    clean_trip,
    export,
    read_exported_rows,
    create_df,
)
from tests.comparison import assert_same_rows
from tests.plain_graphs import (
    compute_reference_components,
    compute_reference_shortest_paths,
    compute_reference_pagerank,
)


def create_weighted_edges_df(spark, weights: dict):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    return spark.createDataFrame(rows, "src long, dst long, weight long")


def generate_edge_weights(seed: int, nodes: int, edges: int) -> dict:
    randrange = random.Random(seed).randrange
    return {
        (randrange(nodes), randrange(nodes + 5)): 1 + randrange(20)
        for _ in range(edges)
    }


def test_connected_components_handles_long_chain_and_hub_across_blocks(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(900, 1000)),
        (2000, 2000),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "src long, dst long"), 60
    )
    assert dict(result_df.collect()) == compute_reference_components(edges)


def test_pagerank_converges_with_hubs_sinks_and_cycles(spark):
    weights = generate_edge_weights(2, nodes=30, edges=400) | {
        (leaf, 0): 1 for leaf in range(100, 300)
    }
    weights |= {
        (0, 50): 1,
        (50, 50): 1,
        (1, 60): 1,
        (60, 61): 1,
        (61, 62): 1,
        (62, 60): 1,
    }
    result_df = pagerank(create_weighted_edges_df(spark, weights))
    assert dict(result_df.collect()) == pytest.approx(
        compute_reference_pagerank(weights), abs=1e-12
    )


def test_shortest_paths_handles_indirect_routes_and_long_chains(spark):
    chain = dict.fromkeys(pairwise(range(20, 400)), 1)
    weights = (
        generate_edge_weights(3, nodes=20, edges=150)
        | chain
        | {(0, 399): 1000, (500, 0): 1}
    )
    start_df = spark.createDataFrame([(0,)], "node long")
    result_df = shortest_paths(create_weighted_edges_df(spark, weights), start_df)
    expected = {
        node: cost
        for node, (cost, _) in compute_reference_shortest_paths(weights, 0).items()
    }
    assert dict(result_df.collect()) == expected


def test_shortest_paths_raises_on_negative_cycle(spark):
    start_df = spark.range(1).toDF("node")
    with pytest.raises(NotConvergedError):
        shortest_paths(
            create_weighted_edges_df(spark, {(0, 1): 1, (1, 0): -2}), start_df
        )


@pytest.fixture
def trips(data_root, messy_dir) -> list[dict]:
    return read_exported_rows(data_root / "sf0.001", CORE) + read_exported_rows(
        messy_dir, CORE
    )


def aggregate_by_leg(trips: list[dict]) -> dict:
    durations_by_leg = defaultdict(list)
    for trip in trips:
        if all(trip[name] for name in COORDINATES):
            cells = tuple(math.floor(trip[name] * 100) for name in COORDINATES)
            durations_by_leg[cells[:2], cells[2:]].append(trip[DROPOFF] - trip[PICKUP])
    return durations_by_leg


def test_cell_flow_rank_matches_reference_pagerank(spark, trips, tmp_path):
    counts = {leg: len(durations) for leg, durations in aggregate_by_leg(trips).items()}
    departures, arrivals = Counter(), Counter()
    for (src, dst), count in counts.items():
        departures[src] += count
        arrivals[dst] += count
    scores = compute_reference_pagerank(counts)
    expected = [
        (*cell, departures[cell], arrivals[cell], scores[cell]) for cell in scores
    ]
    assert_same_rows(
        cell_flow_rank(spark, str(export(tmp_path, CORE, trips))).collect(), expected
    )


def test_cell_travel_times_match_shortest_paths_over_median_durations(
    spark, trips, tmp_path
):
    second = timedelta(seconds=1)
    valid_trips = [
        trip for trip in trips if 60 <= (trip[DROPOFF] - trip[PICKUP]) / second <= 10800
    ]
    medians, pickups = {}, Counter()
    for leg, durations in aggregate_by_leg(valid_trips).items():
        medians[leg] = median_low(durations) // second
        pickups[leg[0]] += len(durations)
    expected = compute_reference_shortest_paths(
        medians, start=min(pickups, key=lambda cell: (-pickups[cell], cell))
    )
    result_df = cell_travel_times(spark, str(export(tmp_path, CORE, trips)))
    assert_same_rows(
        result_df.collect(), [(*cell, *cost) for cell, cost in expected.items()]
    )


def test_near_duplicate_groups_match_brute_force_comparison(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(4)
    tolerance = timedelta(seconds=10)

    def jitter():
        return timedelta(
            seconds=rng.randrange(0, 250, 5), microseconds=rng.randrange(-1, 2)
        )

    records = {(PICKUP_TIME + jitter(), DROPOFF_TIME + jitter()) for _ in range(400)}
    edges = [
        (a, b)
        for a, b in combinations(records, 2)
        if abs(a[0] - b[0]) <= tolerance and abs(a[1] - b[1]) <= tolerance
    ]
    components = compute_reference_components(edges)
    group_sizes = Counter(components.values())

    trips_df = create_df(
        spark, CLEAN_TRIP, [clean_trip(*times) for times in records] * 2
    )
    result_df = near_duplicate_groups(trips_df).select(
        PICKUP, DROPOFF, "group_pickup", "group_dropoff", "group_size"
    )
    expected = [
        (*record, *root, group_sizes[root]) for record, root in components.items()
    ]
    assert_same_rows(result_df.collect(), expected)
