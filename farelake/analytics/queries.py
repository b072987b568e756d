"""Entry points that run each report on the core table in a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import network, revenue, sketches, traffic, volume
from farelake.sources.catalog import CORE, STAGING
from farelake.sources.exports import (
    read_export,
    save_to_scratch_warehouse,
    create_scratch_warehouse,
)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trips and revenue by month, vendor and payment type, with subtotals and a grand total."""
    return revenue.revenue_rollup(read_export(spark, data_dir, CORE))


def payment_mix_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly trip share and tip metrics for each payment type."""
    return revenue.payment_mix(read_export(spark, data_dir, CORE))


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals against the sum of their charges, by vendor and month."""
    return revenue.total_reconciliation(read_export(spark, data_dir, CORE))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare outliers among trips with the same rate code and distance bucket."""
    return revenue.fare_outliers(read_export(spark, data_dir, CORE))


def vendor_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's weekly trip count, market share and week-over-week growth."""
    return volume.vendor_weekly_growth(read_export(spark, data_dir, CORE))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue with a 7-day average, month-to-date revenue and date gaps."""
    return volume.daily_trend(read_export(spark, data_dir, CORE))


def top_routes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes of each month."""
    return volume.top_routes(read_export(spark, data_dir, CORE))


def speed_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of speed and duration for each weekday and hour."""
    return traffic.speed_by_hour_of_week(read_export(spark, data_dir, CORE))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per vendor and day."""
    return traffic.peak_concurrent_trips(read_export(spark, data_dir, CORE))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue, share of origin trips and reverse trip count per cell pair."""
    return network.origin_destination_flows(read_export(spark, data_dir, CORE))


def pickup_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-volume pickup cells into hotspot regions of any shape."""
    return network.hotspot_regions(read_export(spark, data_dir, CORE))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells by PageRank over the trip graph."""
    return network.cell_flow_rank(read_export(spark, data_dir, CORE))


def cell_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from the busiest pickup cell over the trip graph."""
    return network.cell_travel_times(read_export(spark, data_dir, CORE))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each load's routes, and estimate how the location dimension grows."""
    load_sketches = sketches.route_sketches(read_export(spark, data_dir, CORE))
    return sketches.estimate_route_growth(
        save_to_scratch_warehouse("route_sketches", load_sketches)
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of distance, duration and billed amount per vendor."""
    return sketches.trip_quantiles(read_export(spark, data_dir, CORE))


def approx_hot_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: exact pickup points that account for a large share of all trips."""
    return sketches.hot_pickup_points(read_export(spark, data_dir, CORE))


def approx_known_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of core trip keys and flag which staging keys are definitely new."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    sketches.store_key_filter(warehouse, read_export(spark, data_dir, CORE))
    return sketches.probe_key_filter(warehouse, read_export(spark, data_dir, STAGING))
