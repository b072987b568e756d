"""The four dimensions of the star schema, each with one row per id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null
from farelake.functions.keys import location_id
from farelake.functions.labels import payment_type_name, vendor_name
from farelake.functions.times import date_key, iso_year, week_end, week_start
from farelake.operators.sieve import Sieve
from farelake.schemas import COORDINATES, LOAD_TIME, PICKUP


def dim_date(trips: DataFrame) -> DataFrame:
    """Build the pickup date dimension, with ISO year and week and calendar month and day."""
    return _get_latest_load_times(trips, F.to_date(PICKUP).alias("date")).select(
        date_key("date").alias("date_id"),
        "date",
        iso_year("date").alias("year"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("week"),
        F.dayofmonth("date").alias("day"),
        week_start("date").alias("week_start_date"),
        week_end("date").alias("week_end_date"),
        "updated_ts",
    )


def dim_location(trips: DataFrame, repeated: Sieve | None = None) -> DataFrame:
    """Build the location dimension, with one row per route and a hashed surrogate key.

    Routes are deduplicated first, so each is hashed once. Routes with a null coordinate have no
    id, and only the latest of them is kept. Pass the result of `build_duplicate_route_filter` as
    `repeated` to shuffle only the routes that match it.
    """
    has_id = all_not_null(*COORDINATES)
    updated_ts = F.col(LOAD_TIME).alias("updated_ts")
    null_id_route = (
        trips.where(~has_id)
        .select(*COORDINATES, updated_ts)
        .orderBy(F.desc("updated_ts"), *map(F.asc_nulls_last, COORDINATES))
        .limit(1)
    )
    trips_with_id = trips.where(has_id)
    if repeated is None:
        routes = _get_latest_load_times(trips_with_id, *COORDINATES)
    else:
        unique_routes = repeated.besides(trips_with_id).select(*COORDINATES, updated_ts)
        routes = unique_routes.unionByName(
            _get_latest_load_times(repeated.among(trips_with_id), *COORDINATES)
        )
    return routes.unionByName(null_id_route).select(
        location_id().alias("location_id"), "*"
    )


def build_duplicate_route_filter(trips: DataFrame) -> Sieve:
    """Build a filter for routes that appear in more than one trip."""
    return Sieve.of_repeated(trips, COORDINATES)


def dim_payment_type(trips: DataFrame) -> DataFrame:
    """Return the distinct payment type codes, including null, with their names."""
    return _get_latest_load_times(trips, "payment_type").select(
        F.col("payment_type").alias("payment_type_id"),
        payment_type_name().alias("payment_type_name"),
        "updated_ts",
    )


def dim_vendor(trips: DataFrame) -> DataFrame:
    """Return the distinct vendor codes with their names."""
    vendors = _get_latest_load_times(trips, "vendor_id")
    return vendors.select("vendor_id", vendor_name().alias("vendor_name"), "updated_ts")


def _get_latest_load_times(trips: DataFrame, *group_columns: Column | str) -> DataFrame:
    return trips.groupBy(*group_columns).agg(F.max(LOAD_TIME).alias("updated_ts"))
