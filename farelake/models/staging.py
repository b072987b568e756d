"""Staging transformations that clean raw rows and deduplicate them by trip key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.models.parsing import (
    select_typed_columns,
    parse_numeric_columns,
    parse_numeric_columns_unchecked,
    parse_trips,
)
from farelake.models.repair import has_location, repair_trips
from farelake.operators.frames import filter_without_pushdown
from farelake.operators.sieve import Sieve
from farelake.operators.versions import latest_per_key
from farelake.schemas import CLEAN_TRIP, LOAD_TIME, RAW_TRIP, TRIP_KEY

# Non-key columns that can differ between records of the same trip, in tiebreak order.
TRIP_VALUE_COLUMNS = [
    name for name in CLEAN_TRIP.names if name not in (*TRIP_KEY, LOAD_TIME)
]


def clean_trips(raw: DataFrame, fill_value: Column | float | None = None) -> DataFrame:
    """Parse and repair raw rows, dropping those that are malformed or missing a location."""
    return repair_trips(
        filter_without_pushdown(parse_trips(raw), has_location()), fill_value
    )


def latest_trips(trips: DataFrame, **apart: Column) -> DataFrame:
    """Return the latest record for each trip. A null load time is treated as the latest.

    Columns passed as keyword arguments are added to the deduplication key.
    """
    keyed_trips = trips.withColumns(apart) if apart else trips
    return latest_per_key(
        keyed_trips, (*TRIP_KEY, *apart), LOAD_TIME, ties=TRIP_VALUE_COLUMNS
    ).drop(*apart)


def clean_trips_with_malformed(
    raw: DataFrame, fill_value: Column | float | None = None
) -> DataFrame:
    """Return the output of `clean_trips` plus the malformed raw rows, in a single scan.

    Malformed rows are preserved in the `unreadable` struct column, which is null for valid trips.
    """
    malformed_record = F.when(
        ~F.col("readable"), F.expr(f"struct({', '.join(RAW_TRIP.names)})")
    )
    typed_trips = select_typed_columns(
        parse_numeric_columns(raw).withColumn("unreadable", malformed_record),
        "readable",
        "unreadable",
    )
    # Referencing `readable` prevents the filter from being pushed down below the parsing step.
    return repair_trips(
        typed_trips.where(~F.col("readable") | has_location()), fill_value
    ).drop("readable")


def get_latest_trips_with_malformed(
    raw: DataFrame, fill_value: Column | float | None = None, **apart: Column
) -> DataFrame:
    """Deduplicate `clean_trips_with_malformed` with `latest_trips`, keeping all malformed rows."""
    malformed_row_id = F.when(
        F.isnotnull("unreadable"), F.monotonically_increasing_id()
    )
    return latest_trips(
        clean_trips_with_malformed(raw, fill_value), own_key=malformed_row_id, **apart
    )


def build_duplicate_trip_filter(raw: DataFrame) -> Sieve:
    """Build a filter for trip keys that are duplicated after repair. Parses only the keys."""
    return Sieve.of_repeated(
        repair_trips(select_typed_columns(parse_numeric_columns_unchecked(raw))),
        TRIP_KEY,
    )


def deduplicate_per_load(trips: DataFrame) -> DataFrame:
    """Keep one record per trip and load, as if each load were deduplicated independently."""
    tiebreakers = [name for name in TRIP_VALUE_COLUMNS if name in trips.columns]
    return latest_per_key(trips, (*TRIP_KEY, LOAD_TIME), LOAD_TIME, tiebreakers)


def version_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each trip, with validity intervals based on load time.

    Records are first deduplicated per trip and load, so each window partition has at most one
    row per load, even for a hot key caused by a stuck meter.
    """
    deduplicated = deduplicate_per_load(clean_trips(raw.where(F.isnotnull(LOAD_TIME))))
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy(LOAD_TIME)
    unbounded_window = trip_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = F.struct(*TRIP_VALUE_COLUMNS)
    changes = deduplicated.withColumns(
        {
            "is_change": ~tracked_values.eqNullSafe(
                F.lag(tracked_values).over(trip_window)
            ),
            "delivery": F.row_number().over(trip_window),
            "all_deliveries": F.count("*").over(unbounded_window),
        }
    ).where("is_change")
    next_change = F.coalesce(
        F.lead("delivery").over(trip_window), F.col("all_deliveries") + 1
    )
    return changes.select(
        *TRIP_KEY,
        F.row_number().over(trip_window).alias("version"),
        F.col(LOAD_TIME).alias("valid_from"),
        F.lead(LOAD_TIME).over(trip_window).alias("valid_to"),
        (next_change - F.col("delivery")).alias("deliveries"),
        "payment_type",
        "tip_amount",
        "total_amount",
    )
