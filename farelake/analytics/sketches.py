"""Approximate analytics using compact sketches that can be stored and merged."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null, alias_columns
from farelake.functions.times import is_known, count_minute_boundaries
from farelake.operators.bloom import BloomFilter, build_filter, might_contain
from farelake.schemas import (
    COORDINATES,
    DEGREES,
    DROPOFF,
    LOAD_TIME,
    LONG,
    PICKUP,
    PICKUP_POINT,
    TRIP_KEY,
    schema,
)
from farelake.sources.table import TableSpec
from farelake.sources.warehouse import Warehouse

KEY_FILTER = TableSpec("trip_key_filter", schema(word=LONG, bits=LONG))

# 2^14 registers: 8 kB to 16 kB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Per-task sketches are merged in this many groups first, so that no task has to merge them all.
_MERGE_GROUPS = 256


def route_sketches(trips: DataFrame) -> DataFrame:
    """Count `trips` with a route and build a HyperLogLog `sketch` of those routes per load."""
    route_hash = F.when(all_not_null(*COORDINATES), F.xxhash64(*COORDINATES))
    return trips.groupBy(F.col(LOAD_TIME).alias("load_time")).agg(
        F.count(route_hash).alias("trips"),
        F.hll_sketch_agg(route_hash, _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_route_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct route counts from `route_sketches` output."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("load_time"))
    return sketches.select(
        "load_time",
        "trips",
        F.hll_sketch_estimate("sketch").alias("routes_in_load"),
        F.hll_sketch_estimate(cumulative_sketch).alias("routes_so_far"),
    )


def trip_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of distance, duration and billed amount per vendor."""
    distance = F.col("trip_distance")
    minutes = count_minute_boundaries()
    measures = alias_columns(
        trip_distance=F.when(distance >= 0, distance),
        trip_duration_minutes=F.when(
            is_known(PICKUP, DROPOFF) & (minutes > 0), minutes
        ),
        total_amount=F.col("total_amount"),
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        "value", probabilities, accuracy=math.ceil(1 / rank_error)
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        trips.select("vendor_id", *measures)
        .unpivot("vendor_id", None, "measure", "value")
        .where(F.isnotnull("value"))
        .groupBy("vendor_id", "measure")
        .agg(*alias_columns(value_count=F.count("*"), estimates=estimates))
        .select("*", F.explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select("vendor_id", "measure", "percentile", "value_count", "estimate")
    )


def hot_pickup_points(trips: DataFrame, share: float = 0.005) -> DataFrame:
    """Return every exact pickup point with at least `share` of trips, and none below `share / 2`.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count,
    regardless of row order. The sketch is sized to keep the error below `share / 4`, and the
    threshold is set midway between the two bounds.
    """
    num_counters = F.lit(math.ceil(16 / share))
    max_points = F.lit(math.ceil(2 / share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.concat_ws(" ", *PICKUP_POINT), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_points
    )
    point_cols = (
        F.split("item", " ")[index].cast(DEGREES).alias(name)
        for index, name in enumerate(PICKUP_POINT)
    )
    return (
        trips.where(all_not_null(*PICKUP_POINT))
        .select(
            *PICKUP_POINT, (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(*alias_columns(trips=F.count("*"), sketch=sketch))
        # Group by a constant: a global aggregate would merge empty partitions' sketches and fail.
        .groupBy(F.lit("all"))
        .agg(*alias_columns(trips=F.sum("trips"), sketch=merged_sketch))
        .select("trips", F.inline(frequent_items))
        .where(F.col("count") >= F.col("trips") * (0.75 * share))
        .select(*point_cols, F.col("count").alias("estimated_trips"))
    )


def store_key_filter(warehouse: Warehouse, trips: DataFrame) -> None:
    """Store a Bloom filter of the trip keys that contain no nulls, using a few bytes per trip."""
    bloom = build_filter(
        trips.where(all_not_null(*TRIP_KEY)), TRIP_KEY, capacity=trips.count()
    )
    warehouse.open(KEY_FILTER).replace(
        bloom.words, notes={"word_count": bloom.word_count}
    )


def probe_key_filter(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Probe the stored Bloom filter with the trip keys that contain no nulls.

    A key is definitely new if `maybe_known` is false.
    """
    filter_table = warehouse.existing(KEY_FILTER)
    bloom = BloomFilter(filter_table.read(), filter_table.note("word_count"))
    return might_contain(
        bloom, trips.where(all_not_null(*TRIP_KEY)), TRIP_KEY, "maybe_known"
    )
