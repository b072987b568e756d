"""Cleaning rules for typed trips: value repairs and location validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import all_non_zero, all_of, all_not_null
from farelake.functions.geo import great_circle_km, is_missing_point
from farelake.functions.numbers import round_half_away
from farelake.functions.times import PLACEHOLDER_TIMESTAMP, timestamp_ntz_literal
from farelake.operators.frames import filter_without_pushdown
from farelake.schemas import COORDINATES, DROPOFF, DROPOFF_POINT, PICKUP, PICKUP_POINT

# Defaults and assumptions used to impute missing or invalid meter data.
DEFAULT_VENDOR = 1
ASSUMED_MPH = 12
UNKNOWN_DISTANCE = -1.0


def repairs() -> dict[str, Column]:
    """Return the condition for each repair rule. All are evaluated on the unrepaired values."""
    pickup = F.col(PICKUP)
    dropoff = F.col(DROPOFF)
    distance = F.col("trip_distance")
    can_estimate_pickup = all_not_null(DROPOFF, "trip_distance")
    can_estimate_dropoff = all_not_null(PICKUP, "trip_distance")
    coordinate_pairs = zip(PICKUP_POINT, DROPOFF_POINT, strict=True)
    all_coordinates_differ = all_of(
        F.col(start) != F.col(end) for start, end in coordinate_pairs
    )
    return {
        "pickup_estimated": can_estimate_pickup
        & (pickup.isNull() | (pickup > dropoff)),
        "pickup_placeholder": ~can_estimate_pickup & pickup.isNull(),
        "dropoff_estimated": can_estimate_dropoff & dropoff.isNull(),
        "dropoff_placeholder": ~can_estimate_dropoff & dropoff.isNull(),
        "distance_computed": (distance == 0)
        & all_non_zero(*COORDINATES)
        & all_coordinates_differ,
        "distance_unknown": distance.isNull(),
        "passengers_filled": F.col("passenger_count") == 0,
    }


def estimated_minutes() -> Column:
    """Estimate trip duration in whole minutes from the distance and the assumed speed.

    Hours are rounded to six decimals, so 0.10 miles gives 0.49998 minutes, which rounds to 0.
    """
    hours = F.round(F.col("trip_distance") / ASSUMED_MPH, 6)
    return F.round(hours * 60).cast("int")


def valid_passenger_count() -> Column:
    """Return the passenger count if it is positive, otherwise null."""
    return F.when(F.col("passenger_count") > 0, F.col("passenger_count"))


def passenger_fill_from_mean(mean_passengers: Column) -> Column:
    """Round the mean `valid_passenger_count` to get the fill value for zero passenger counts."""
    return round_half_away(mean_passengers, 1)


def passenger_fill(history: DataFrame) -> float | None:
    """Compute the passenger fill value from previously cleaned trips, or None if there are none."""
    return history.agg(
        passenger_fill_from_mean(F.avg(valid_passenger_count()))
    ).first()[0]


def repair_trips(
    typed_trips: DataFrame,
    fill_value: Column | float | None = None,
    minutes: Column | None = None,
) -> DataFrame:
    """Repair the vendor, timestamps, distance and passenger count of typed trips.

    * A missing vendor is set to the default vendor.
    * A missing timestamp, or a pickup after the drop-off, is estimated from the other timestamp
      and the distance. A missing timestamp that cannot be estimated gets the 1900 placeholder.
    * A zero distance between two different points is replaced by the great-circle distance. This
      value is in kilometres although meters report miles; existing tables depend on it.
    * A missing distance is set to -1, and a zero passenger count to `fill_value`.

    `minutes` overrides the fixed-speed duration estimate, for example with a model prediction.
    """
    conditions = repairs()
    duration = F.make_dt_interval(
        mins=estimated_minutes() if minutes is None else minutes
    )
    placeholder_ts = timestamp_ntz_literal(PLACEHOLDER_TIMESTAMP)
    # Use a single projection so that every rule reads the original values.
    return typed_trips.withColumns(
        {
            "vendor_id": F.coalesce("vendor_id", F.lit(DEFAULT_VENDOR)),
            PICKUP: F.when(
                conditions["pickup_estimated"], F.col(DROPOFF) - duration
            ).otherwise(F.coalesce(PICKUP, placeholder_ts)),
            DROPOFF: F.when(
                conditions["dropoff_estimated"], F.col(PICKUP) + duration
            ).otherwise(F.coalesce(DROPOFF, placeholder_ts)),
            "trip_distance": F.when(
                conditions["distance_computed"], great_circle_km()
            ).otherwise(F.coalesce("trip_distance", F.lit(UNKNOWN_DISTANCE))),
            "passenger_count": F.when(
                conditions["passengers_filled"], F.lit(fill_value)
            ).otherwise(F.col("passenger_count").cast("double")),
        }
    )


def has_location() -> Column:
    """Return true if both the pickup and drop-off have at least one non-zero coordinate."""
    return ~(is_missing_point(PICKUP_POINT) | is_missing_point(DROPOFF_POINT))


def invalid_location_trips(typed_trips: DataFrame) -> DataFrame:
    """Return trips missing a location, with a `reason` of 'both', 'pickup' or 'dropoff'."""
    pickup_missing = is_missing_point(PICKUP_POINT)
    dropoff_missing = is_missing_point(DROPOFF_POINT)
    reason = (
        F.when(pickup_missing & dropoff_missing, "both")
        .when(pickup_missing, "pickup")
        .otherwise("dropoff")
    )
    return filter_without_pushdown(
        typed_trips, pickup_missing | dropoff_missing
    ).withColumn("reason", reason)
