"""Star schema construction and denormalization."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from farelake.models.dimensions import (
    dim_date,
    dim_location,
    dim_payment_type,
    dim_vendor,
)
from farelake.models.fact import fact_trips
from farelake.operators.joins import Lookup, join_lookup, salted_join
from farelake.schemas import COORDINATES
from farelake.session import run_concurrently


class StarSchema(NamedTuple):
    """The four dimensions and the fact table. Field names match the table names."""

    dim_date: DataFrame
    dim_location: DataFrame
    dim_payment_type: DataFrame
    dim_vendor: DataFrame
    fact_trips: DataFrame


def build_star_schema(trips: DataFrame) -> StarSchema:
    """Build the star schema from cleaned trips."""
    models = (dim_date, dim_location, dim_payment_type, dim_vendor, fact_trips)
    return StarSchema(*(model(trips) for model in models))


def trip_details(star: StarSchema) -> DataFrame:
    """Join the fact table to all four dimensions, returning one denormalized row per fact.

    The location dimension is nearly as large as the fact table, so it uses a shuffle join, salted
    to handle skew from popular routes and null ids. The other three dimensions are broadcast.
    """
    broadcast_dims = {
        "date_id": star.dim_date.select("date_id", "date", "week_start_date"),
        "vendor_id": star.dim_vendor.drop("updated_ts"),
        "payment_type_id": star.dim_payment_type.drop("updated_ts"),
    }
    routes = star.dim_location.drop("updated_ts")
    details, *lookups = run_concurrently(
        routes.sparkSession,
        partial(salted_join, star.fact_trips, routes, ["location_id"], "left"),
        *(partial(Lookup.of, dimension) for dimension in broadcast_dims.values()),
    )
    for join_key, lookup in zip(broadcast_dims, lookups, strict=True):
        details = join_lookup(details, lookup, [join_key], "left")
    return details.select(
        "trip_id",
        "date",
        "week_start_date",
        "vendor_name",
        "payment_type_name",
        *COORDINATES,
        "passenger_count",
        "trip_distance",
        "total_amount",
        "trip_duration_minutes",
        "trip_speed_mph",
    )
