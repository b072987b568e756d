"""Warehouse table definitions, including merge keys and partitioning."""

from datetime import date, timedelta

from farelake import schemas
from farelake.schemas import (
    DEGREES,
    DROPOFF,
    LOAD_TIME,
    PICKUP,
    TIMESTAMP,
    TRIP_KEY,
    schema,
)
from farelake.sources.table import NULL_PARTITION, TableSpec

# In tables partitioned by load time, the partition for rows whose load time is still null.
NULL_LOAD_TIME_PARTITION = NULL_PARTITION


def month_partition_sql(time_expr: str) -> str:
    """Return the SQL expression for a timestamp's yyyyMM partition."""
    return f"year({time_expr}) * 100 + month({time_expr})"


def month_partition(day: date) -> int:
    """Return a date's yyyyMM partition, matching `month_partition_sql`."""
    return day.year * 100 + day.month


LANDING_FILES = TableSpec("landing_files", schemas.LANDING_FILE)
LANDING_LINES = TableSpec("landing_lines", schemas.LANDING_LINE)
LOAD_HISTORY = TableSpec("load_history", schemas.LOAD_ATTEMPT)
REJECTED_LINES = TableSpec(
    "rejected_lines", schemas.REJECTED_LINE, partition="batch_id"
)

RAW = TableSpec(
    "raw_trips",
    schemas.RAW_TRIP,
    partition=month_partition_sql(LOAD_TIME),
    load_time=LOAD_TIME,
    partition_of_load=month_partition,
    bookkeeping=schema(filename=schemas.TEXT, batch_id=schemas.LONG),
)

# Quarantine tables. No job reads them incrementally, so they need no watermark.
MALFORMED = TableSpec(
    "unreadable_trips", schemas.RAW_TRIP, partition=month_partition_sql(LOAD_TIME)
)
WITHDRAWN = TableSpec(
    "withdrawn_trips",
    schemas.RAW_TRIP,
    partition=month_partition_sql(LOAD_TIME),
    bookkeeping=RAW.bookkeeping,
)

# The pickup time is part of the trip key, so a merge touches only the months in its source.
STAGING = TableSpec(
    "staged_trips",
    schemas.CLEAN_TRIP,
    TRIP_KEY,
    month_partition_sql(PICKUP),
    load_time=LOAD_TIME,
)
CORE = TableSpec(
    "core_trips",
    schemas.CLEAN_TRIP,
    TRIP_KEY,
    month_partition_sql(PICKUP),
    load_time=LOAD_TIME,
)

# The bookkeeping columns let a stream break ties between trip versions just as the batch job does.
FACT = TableSpec(
    "fact_trips",
    schemas.FACT_TRIP,
    ("trip_id",),
    partition="date_id DIV 100",
    load_time="updated_ts",
    bookkeeping=schema(
        **dict.fromkeys((PICKUP, DROPOFF), TIMESTAMP),
        **dict.fromkeys(schemas.DROPOFF_POINT, DEGREES),
    ),
)

# Hashed IDs are evenly distributed, so partitioning by ID would make every merge a full rewrite.
# Partitioning by month of last use keeps busy routes in the latest partition while older ones go cold.
DIM_LOCATION = TableSpec(
    "dim_location",
    schemas.DIM_LOCATION,
    ("location_id",),
    partition=month_partition_sql("updated_ts"),
    key_fixes_partition=False,
    load_time="updated_ts",
    partition_of_load=month_partition,
)
DIM_DATE = TableSpec("dim_date", schemas.DIM_DATE, ("date_id",), load_time="updated_ts")
DIM_PAYMENT_TYPE = TableSpec(
    "dim_payment_type",
    schemas.DIM_PAYMENT_TYPE,
    ("payment_type_id",),
    load_time="updated_ts",
)
DIM_VENDOR = TableSpec(
    "dim_vendor", schemas.DIM_VENDOR, ("vendor_id",), load_time="updated_ts"
)

# Tables maintained only by streaming jobs.
SEEN_TRIPS = TableSpec(
    "seen_trip_keys",
    schema(**{name: schemas.CLEAN_TRIP[name].dataType for name in TRIP_KEY}),
    partition=month_partition_sql(PICKUP),
)
LIVE_GROWTH = TableSpec("live_weekly_growth", schemas.WEEKLY_GROWTH)
LOAD_METRICS = TableSpec("load_metrics", schemas.LOAD_METRICS)
DEMAND = TableSpec(
    "demand_windows",
    schemas.DEMAND_WINDOW,
    ("window_start", "cell_x", "cell_y"),
    partition=month_partition_sql("window_start"),
)
VENDOR_ACTIVITY = TableSpec("vendor_activity", schemas.VENDOR_RUN)

# Sessions are partitioned by month. The few that a pickup from another month could extend share one
# partition, so a batch reads only that partition and its own months, however long sessions grow.
SESSION_GAP = timedelta(minutes=30)
MONTH_BOUNDARY_PARTITION = 0
_FIRST_MONTH = month_partition_sql(
    f"first_time - INTERVAL {SESSION_GAP.seconds} SECONDS"
)
_LAST_MONTH = month_partition_sql(f"last_time + INTERVAL {SESSION_GAP.seconds} SECONDS")
PICKUP_SESSIONS = TableSpec(
    "pickup_spells",
    schemas.PICKUP_SESSION,
    schemas.PICKUP_POINT,
    key_fixes_partition=False,
    partition=f"IF({_FIRST_MONTH} = {_LAST_MONTH}, {_FIRST_MONTH}, {MONTH_BOUNDARY_PARTITION})",
)

SMALL_DIMENSIONS = (DIM_DATE, DIM_PAYMENT_TYPE, DIM_VENDOR)
DIMENSIONS = (DIM_DATE, DIM_LOCATION, DIM_PAYMENT_TYPE, DIM_VENDOR)
STAR_TABLES = (*DIMENSIONS, FACT)
STREAMING_TABLES = (
    SEEN_TRIPS,
    LIVE_GROWTH,
    LOAD_METRICS,
    DEMAND,
    VENDOR_ACTIVITY,
    PICKUP_SESSIONS,
)
TABLES = (
    LOAD_HISTORY,
    REJECTED_LINES,
    RAW,
    MALFORMED,
    WITHDRAWN,
    STAGING,
    CORE,
    *STAR_TABLES,
    *STREAMING_TABLES,
)
