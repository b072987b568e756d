"""The data quality check suite for the warehouse tables, and reports on failing rows."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.labels import VENDORS
from farelake.functions.times import is_known
from farelake.models.growth import GROWTH_VIEW, WEEK_COLUMNS, weekly_growth
from farelake.models.star import StarSchema
from farelake.operators.frames import union_labelled
from farelake.quality import checks
from farelake.quality.checks import Check, RowCheck
from farelake.schemas import (
    CLEAN_TRIP,
    COORDINATES,
    DROPOFF,
    LOAD_TIME,
    PICKUP,
    TRIP_KEY,
)
from farelake.sources.catalog import CORE, DIM_DATE, DIMENSIONS, FACT, STAGING

QUALITY_REPORT = "quality_report"

MAX_PASSENGERS = 9

# Columns exempt from not-null checks.
_NULLABLE_COLUMNS = (
    "passenger_count",
    "location_id",
    "week_start_date",
    "week_end_date",
)


def _build_trip_checks(table: str) -> Iterator[Check]:
    yield checks.unique_combination(table, TRIP_KEY)
    yield checks.expression_is_true(table, "time_order", f"{PICKUP} <= {DROPOFF}")
    yield checks.accepted_values(table, "vendor_id", list(VENDORS))
    yield checks.between(table, "passenger_count", 0, MAX_PASSENGERS)
    yield from (checks.non_zero(table, name) for name in COORDINATES)
    yield from (
        checks.not_null(table, name)
        for name in CLEAN_TRIP.names
        if name not in _NULLABLE_COLUMNS
    )


def _build_star_checks() -> Iterator[Check]:
    for dimension in DIMENSIONS:
        yield checks.unique(dimension.name, *dimension.key)
        yield checks.relationships(FACT.name, *dimension.key, dimension.name)
        required_cols = (
            name for name in dimension.schema.names if name not in _NULLABLE_COLUMNS
        )
        yield from (checks.not_null(dimension.name, name) for name in required_cols)


def _build_view_checks() -> Iterator[Check]:
    yield checks.relationships(GROWTH_VIEW, "week_start_date", DIM_DATE.name)
    yield from (
        checks.not_null(GROWTH_VIEW, name) for name in (*WEEK_COLUMNS, "total_trips")
    )


SUITE = (
    *_build_trip_checks(STAGING.name),
    *_build_trip_checks(CORE.name),
    *_build_star_checks(),
    *_build_view_checks(),
)

_TRIP_ROW_CHECKS = [
    check for check in _build_trip_checks(CORE.name) if isinstance(check, RowCheck)
]


def build_suite_report(
    staged: DataFrame, core: DataFrame, star: StarSchema, suite: Iterable[Check] = SUITE
) -> DataFrame:
    """Run every check on staging, core, the star schema and the growth view."""
    growth_df = weekly_growth(star.fact_trips, star.dim_date)
    tables = {
        STAGING.name: staged,
        CORE.name: core,
        GROWTH_VIEW: growth_df,
        **star._asdict(),
    }
    return checks.run_checks(tables, suite)


def failing_trips(trips: DataFrame) -> DataFrame:
    """Return the key, load time and `failed_checks` of each trip that fails a row-level check."""
    failing_df = checks.with_failed_checks(trips, _TRIP_ROW_CHECKS)
    return failing_df.select(*TRIP_KEY, LOAD_TIME, "failed_checks")


def failures_by_load(trips: DataFrame) -> DataFrame:
    """Compare each row-level check's failure rate per load with its rate across all earlier loads.

    Use this to trace a failure in the suite report to the load that introduced it.
    """
    check_window = Window.partitionBy("check_label").orderBy(LOAD_TIME)
    earlier_loads = check_window.rowsBetween(Window.unboundedPreceding, -1)
    return checks.count_failing_rows_by(trips, LOAD_TIME, _TRIP_ROW_CHECKS).withColumns(
        {
            "failure_rate": F.col("failing_rows") / F.col("row_count"),
            "earlier_rate": F.sum("failing_rows").over(earlier_loads)
            / F.sum("row_count").over(earlier_loads),
        }
    )


def repeated_trip_keys(trips: DataFrame) -> DataFrame:
    """Return duplicate trip keys. `distinct_rows` is 1 if all rows for a key are identical.

    Grouping by all columns first distributes a skewed key's distinct rows across tasks.
    """
    return (
        trips.groupBy(*trips.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*TRIP_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.min(LOAD_TIME).alias("first_load"),
            F.max(LOAD_TIME).alias("last_load"),
        )
        .where(F.col("row_count") > 1)
    )


def trips_out_of_order(trips: DataFrame) -> DataFrame:
    """Return trips with drop-off at or before pickup, by `kind`: placeholder, equal or reversed."""
    kind = (
        F.when(~is_known(PICKUP, DROPOFF), "placeholder")
        .when(F.col(PICKUP) == F.col(DROPOFF), "equal")
        .otherwise("reversed")
    )
    failing_df = trips.where(
        checks.pickup_before_dropoff(CORE.name, PICKUP, DROPOFF).fails
    )
    return failing_df.select(*TRIP_KEY, DROPOFF, kind.alias("kind"))


def find_orphan_facts(star: StarSchema) -> DataFrame:
    """Return the fact foreign keys missing from each dimension, with their `fact_rows` count."""
    orphans = {}
    for dimension in DIMENSIONS:
        check = checks.relationships(FACT.name, *dimension.key, dimension.name)
        orphans[dimension.name] = check.offenders(star._asdict()).select(
            F.col(check.column).cast("string").alias("missing_id"),
            F.col("row_count").alias("fact_rows"),
        )
    return union_labelled(orphans, "dimension")
