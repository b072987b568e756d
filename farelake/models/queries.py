"""Entry points that run individual models against a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from farelake.models import dimensions, fact, growth, parsing, repair
from farelake.models.staging import version_history
from farelake.models.star import build_star_schema, trip_details
from farelake.sources.catalog import CORE, RAW, STAGING, MALFORMED
from farelake.sources.exports import read_export, save_to_scratch_warehouse


def trips_typed(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse raw rows into typed trips. Malformed rows are quarantined, and raise if `strict`."""
    raw = read_export(spark, data_dir, RAW)
    save_to_scratch_warehouse(MALFORMED.name, parsing.get_malformed_rows(raw))
    return parsing.parse_trips(raw, strict=strict)


def trips_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed trips with vendor, timestamps, distance and passenger count repaired."""
    fill_value = repair.passenger_fill(read_export(spark, data_dir, STAGING))
    return repair.repair_trips(
        parsing.parse_trips(read_export(spark, data_dir, RAW)), fill_value
    )


def trips_invalid_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the trips dropped for a missing pickup or drop-off location."""
    typed_trips = parsing.parse_trips(read_export(spark, data_dir, RAW))
    return save_to_scratch_warehouse(
        "invalid_location_trips", repair.invalid_location_trips(typed_trips)
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each trip's version history, which upserts do not preserve."""
    return save_to_scratch_warehouse(
        "trip_versions", version_history(read_export(spark, data_dir, RAW))
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the date dimension: one row per pickup date, with its ISO week."""
    return save_to_scratch_warehouse(
        "dim_date", dimensions.dim_date(read_export(spark, data_dir, CORE))
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the location dimension: one row per pickup and drop-off pair."""
    return save_to_scratch_warehouse(
        "dim_location", dimensions.dim_location(read_export(spark, data_dir, CORE))
    )


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the payment type dimension: the distinct codes and their names."""
    trips = read_export(spark, data_dir, CORE)
    return save_to_scratch_warehouse(
        "dim_payment_type", dimensions.dim_payment_type(trips)
    )


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the vendor dimension: the distinct codes and their names."""
    return save_to_scratch_warehouse(
        "dim_vendor", dimensions.dim_vendor(read_export(spark, data_dir, CORE))
    )


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the trip fact table, with hashed ids, date key, duration and speed."""
    return save_to_scratch_warehouse(
        "fact_trips", fact.fact_trips(read_export(spark, data_dir, CORE))
    )


def trip_detail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a denormalized table of the facts joined to all dimensions."""
    return save_to_scratch_warehouse(
        "trip_details",
        trip_details(build_star_schema(read_export(spark, data_dir, CORE))),
    )


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of weekly trip counts and week-over-week growth."""
    trips = read_export(spark, data_dir, CORE)
    return growth.publish_weekly_growth(
        fact.fact_trips(trips), dimensions.dim_date(trips)
    )


def whole_week_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week growth for full ISO weeks, without splitting at month boundaries."""
    trips = read_export(spark, data_dir, CORE)
    return growth.whole_week_growth(fact.fact_trips(trips), dimensions.dim_date(trips))
