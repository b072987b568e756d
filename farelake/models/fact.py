"""The trip fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.keys import location_id, trip_id
from farelake.functions.numbers import round_half_away_fast
from farelake.functions.times import date_key, count_minute_boundaries
from farelake.operators.versions import latest_per_complete_key
from farelake.schemas import (
    CLEAN_TRIP,
    DROPOFF,
    DROPOFF_POINT,
    FACT_TRIP,
    LOAD_TIME,
    PICKUP,
    PICKUP_POINT,
)

# Trip columns that break ties between records with the same trip id but are not in the fact table.
TIEBREAK_COLUMNS = (PICKUP, DROPOFF, *DROPOFF_POINT)

_FACT_COLUMN_RENAMES = {"payment_type": "payment_type_id", LOAD_TIME: "updated_ts"}


def speed_mph(distance_col: str, minutes_col: str) -> Column:
    """Compute mph to two decimals from hours rounded to six; null unless minutes are positive."""
    # Multiples of 1/60 never tie at six decimals, so the cheaper rint rounds them correctly.
    hours = F.rint(F.col(minutes_col) * 1e6 / 60) / 1e6
    return F.when(
        F.col(minutes_col) > 0,
        round_half_away_fast(F.try_divide(distance_col, hours), 2),
    )


def fact_trips(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per trip, appending the trip columns in `keep`. Requires no shuffle."""
    return (
        trips.withColumns(
            {
                "trip_id": trip_id(),
                "location_id": location_id(),
                "date_id": date_key(PICKUP),
                "trip_duration_minutes": count_minute_boundaries(),
            }
        )
        .withColumn(
            "trip_speed_mph", speed_mph("trip_distance", "trip_duration_minutes")
        )
        .withColumnsRenamed(_FACT_COLUMN_RENAMES)
        .select(*FACT_TRIP.names, *keep)
    )


def latest_facts(facts: DataFrame) -> DataFrame:
    """Return the latest record per trip id and all rows with a null id. Requires TIEBREAK_COLUMNS.

    Ties are broken in trip column order, so the fact and core tables keep the same record.
    """
    tiebreakers = [
        _FACT_COLUMN_RENAMES.get(name, name)
        for name in CLEAN_TRIP.names
        if name not in PICKUP_POINT
    ]
    return latest_per_complete_key(facts, ["trip_id"], "updated_ts", tiebreakers)
