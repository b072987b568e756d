"""Timezone-naive timestamp arithmetic and ISO calendar helpers.

Trip timestamps have no time zone. Spark's `date_format`, `date_trunc` and `timestampdiff` convert
such values through the session time zone, which shifts them around daylight saving transitions.
This module uses only operations that avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, all_of, as_column
from farelake.schemas import DROPOFF, PICKUP

# Sentinel for a missing timestamp that could not be imputed.
PLACEHOLDER_TIMESTAMP = datetime(1900, 1, 1)

# Minimum and maximum trip duration for which the recorded timestamps are considered valid.
PLAUSIBLE_MINUTES = (1, 180)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal for the given datetime."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def is_known(*names: str) -> Column:
    """Return true if none of the named columns holds the placeholder timestamp."""
    return all_of(
        F.col(name) != timestamp_ntz_literal(PLACEHOLDER_TIMESTAMP) for name in names
    )


def micros_since_year_one(time: ColumnOrName) -> Column:
    """Return the number of microseconds since 0001-01-01 00:00:00."""
    return (_interval_since_year_one(time).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def time_bucket(time: ColumnOrName, seconds: int) -> Column:
    """Return the timestamp's bucket index, using fixed buckets that are `seconds` wide."""
    return F.floor(_interval_since_year_one(time).cast("long") / seconds)


def count_minute_boundaries(
    start: ColumnOrName = PICKUP, end: ColumnOrName = DROPOFF
) -> Column:
    """Count the minute boundaries between two timestamps, e.g. 1 for 10:00:59 to 10:01:00."""
    return time_bucket(end, 60) - time_bucket(start, 60)


def elapsed_seconds(
    start: ColumnOrName = PICKUP, end: ColumnOrName = DROPOFF
) -> Column:
    """Return the exact number of seconds between two timestamps as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_minutes(
    start: ColumnOrName = PICKUP, end: ColumnOrName = DROPOFF
) -> Column:
    """Return the unrounded number of minutes between two timestamps."""
    return elapsed_seconds(start, end).cast("double") / 60


def has_plausible_duration() -> Column:
    """Return true if the exact trip duration is within PLAUSIBLE_MINUTES (inclusive)."""
    min_duration, max_duration = (
        F.lit(timedelta(minutes=minutes)) for minutes in PLAUSIBLE_MINUTES
    )
    return (F.col(DROPOFF) - F.col(PICKUP)).between(min_duration, max_duration)


def format_timestamp_millis(time: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSS, truncating to milliseconds."""
    timestamp_str = as_column(time).cast("string")
    return F.substring(
        F.overlay(F.lit("0000-00-00 00:00:00.000"), timestamp_str, 1), 1, 23
    )


def millisecond_parts(time: ColumnOrName) -> list[Column]:
    """Split a timestamp into date, hour, minute and seconds, truncated to milliseconds.

    Comparing these is a cheaper equivalent of comparing `format_timestamp_millis` strings.
    """
    seconds = F.floor(F.date_part(F.lit("SECOND"), time), F.lit(3))
    return [as_column(time).cast("date"), F.hour(time), F.minute(time), seconds]


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(time, "month")


def month_text(time: ColumnOrName) -> Column:
    """Format the calendar month as yyyy-MM."""
    return F.substring(as_column(time).cast("date").cast("string"), 1, 7)


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, e.g. 2015 for 2016-01-01."""
    return F.date_part(F.lit("YEAROFWEEK"), day)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the date's ISO week."""
    return F.date_sub(day, F.weekday(day))


def week_end(day: ColumnOrName) -> Column:
    """Return the Sunday of the date's ISO week."""
    return F.date_add(week_start(day), 6)


def _interval_since_year_one(time: ColumnOrName) -> Column:
    return as_column(time) - timestamp_ntz_literal(datetime.min)
