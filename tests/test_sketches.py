"""Test that sketch estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from farelake.analytics import queries
from farelake.analytics.sketches import hot_pickup_points
from farelake.functions.times import PLACEHOLDER_TIMESTAMP
from farelake.schemas import (
    CLEAN_TRIP,
    COORDINATES,
    DROPOFF,
    LOAD_TIME,
    PICKUP,
    PICKUP_POINT,
    TRIP_KEY,
)
from farelake.sources.catalog import CORE, STAGING
from tests.builders import clean_trip, read_exported_rows, create_df


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root, messy_dir):
    return messy_dir if request.param == "messy" else data_root / "sf0.1"


def complete(trips: list[dict], columns) -> list[tuple]:
    projected_rows = (tuple(trip[column] for column in columns) for trip in trips)
    return [row for row in projected_rows if None not in row]


def test_approx_distinct_routes_error_is_within_five_percent(spark, data_dir):
    trips_by_load = defaultdict(list)
    seen_routes = set()
    for trip in read_exported_rows(data_dir, CORE):
        trips_by_load[trip[LOAD_TIME]].append(trip)
    actual = sorted(queries.approx_distinct_routes(spark, str(data_dir)).collect())
    assert [row.load_time for row in actual] == sorted(trips_by_load)
    for row in actual:
        routes = complete(trips_by_load[row.load_time], COORDINATES)
        seen_routes.update(routes)
        assert row.trips == len(routes)
        assert row.routes_in_load == pytest.approx(len(set(routes)), rel=0.05, abs=2)
        assert row.routes_so_far == pytest.approx(len(seen_routes), rel=0.05, abs=2)


def test_approx_quantiles_rank_error_is_within_half_percent(spark, data_dir):
    exact_values = defaultdict(list)
    for trip in read_exported_rows(data_dir, CORE):
        start, end = (
            trip[column].replace(second=0, microsecond=0)
            for column in (PICKUP, DROPOFF)
        )
        if trip["trip_distance"] >= 0:
            exact_values[trip["vendor_id"], "trip_distance"].append(
                trip["trip_distance"]
            )
        if end > start and PLACEHOLDER_TIMESTAMP not in (trip[PICKUP], trip[DROPOFF]):
            minutes = (end - start).total_seconds() / 60
            exact_values[trip["vendor_id"], "trip_duration_minutes"].append(minutes)
        if trip["total_amount"] is not None:
            exact_values[trip["vendor_id"], "total_amount"].append(
                float(trip["total_amount"])
            )

    actual = queries.approx_trip_quantiles(spark, str(data_dir)).collect()
    assert Counter(row[:2] for row in actual) == dict.fromkeys(exact_values, 6)
    for vendor_id, measure, percentile, count, estimate in actual:
        sorted_values = sorted(exact_values[vendor_id, measure])
        assert count == len(sorted_values)
        assert (
            bisect_left(sorted_values, estimate)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_hot_pickup_points_include_all_heavy_hitters_and_no_rare_points(
    spark, data_dir
):
    exact_counts = Counter(complete(read_exported_rows(data_dir, CORE), PICKUP_POINT))
    error_bound = exact_counts.total() * 0.0025
    hot_points = queries.approx_hot_pickup_points(spark, str(data_dir)).collect()
    estimates = {row[:2]: row.estimated_trips for row in hot_points}
    assert {point for point, n in exact_counts.items() if n >= 2 * error_bound} <= set(
        estimates
    )
    for point, estimate in estimates.items():
        assert exact_counts[point] >= error_bound
        assert estimate == pytest.approx(exact_counts[point], abs=error_bound)


@pytest.mark.parametrize("trips", [0, 2])
def test_hot_pickup_points_handles_empty_partitions(spark, configure, trips):
    configure("spark.sql.adaptive.enabled", False)
    actual_df = hot_pickup_points(create_df(spark, CLEAN_TRIP, [clean_trip()] * trips))
    assert [point.estimated_trips for point in actual_df.collect()] == (
        [trips] if trips else []
    )


def test_known_key_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    core_keys = set(complete(read_exported_rows(data_dir, CORE), TRIP_KEY))
    staging_keys = set(complete(read_exported_rows(data_dir, STAGING), TRIP_KEY))
    actual = queries.approx_known_key_screen(spark, str(data_dir)).collect()
    flagged_keys = {row[:4] for row in actual if row.maybe_known}
    assert sorted(row[:4] for row in actual) == sorted(staging_keys)
    assert staging_keys & core_keys <= flagged_keys
    assert len(flagged_keys - core_keys) <= 0.01 * len(staging_keys - core_keys) + 3
