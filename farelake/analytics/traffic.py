"""Trip speed and concurrency reports."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelake.functions.columns import pushdown_barrier, alias_columns
from farelake.functions.times import time_bucket, is_known, count_minute_boundaries
from farelake.models.fact import speed_mph
from farelake.operators.percentiles import FIXED_POINT, exact_percentiles
from farelake.schemas import DROPOFF, PICKUP

_MINUTES_PER_DAY = 24 * 60


def speed_by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Compute exact speed and duration percentiles of moving trips by pickup weekday and hour."""

    def pivot_percentile(measure: str, percentile: int) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(f"p{percentile}")))

    group_cols = ["iso_weekday", "pickup_hour"]
    percentiles = [10, 50, 90]
    measures = (
        trips.where(is_known(PICKUP, DROPOFF))
        .groupBy(
            *alias_columns(
                iso_weekday=F.weekday(PICKUP) + 1, pickup_hour=F.hour(PICKUP)
            ),
            count_minute_boundaries().alias("minutes"),
            "trip_distance",
        )
        .agg(F.count("*").alias("trips"))
        .withColumn("speed", pushdown_barrier(speed_mph("trip_distance", "minutes")))
        .where(F.col("speed") > 0)
        .unpivot([*group_cols, "trips"], ["speed", "minutes"], "measure", "value")
    )
    hourly_stats = exact_percentiles(
        measures, [*group_cols, "measure"], "value", percentiles, FIXED_POINT, "trips"
    )
    return hourly_stats.groupBy(*group_cols, F.col("value_count").alias("trips")).agg(
        *(pivot_percentile("speed", p).alias(f"speed_p{p}") for p in percentiles),
        pivot_percentile("minutes", 50).cast("long").alias("minutes_p50"),
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return peak concurrent trips at any pickup, and when it first occurs, per vendor and day.

    Uses a sweep line with +1 for pickups and -1 for drop-offs, so a trip produces two rows however
    many days it spans. A single running sum per vendor would put half the table in one task, so
    it is computed hierarchically: over timestamps in a minute, minutes in a day, and then days.
    """
    pickup_count = F.count_if(F.col("end") == PICKUP)
    events = (
        trips.where(is_known(PICKUP, DROPOFF) & (F.col(PICKUP) < F.col(DROPOFF)))
        .unpivot("vendor_id", [PICKUP, DROPOFF], "end", "peak_time")
        .groupBy("vendor_id", "peak_time")
        .agg(
            *alias_columns(
                change=pickup_count - F.count_if(F.col("end") == DROPOFF),
                started=pickup_count,
            )
        )
        .withColumns({"peak": F.col("change"), "minute": time_bucket("peak_time", 60)})
    )
    minute_stats = _roll_up_periods(events, whole="minute", part="peak_time")
    minute_stats = minute_stats.withColumn(
        "day", F.floor(F.col("minute") / _MINUTES_PER_DAY)
    )
    return (
        _roll_up_periods(minute_stats, whole="day", part="minute")
        .withColumn(
            "peak", _peak_since_start(Window.partitionBy("vendor_id").orderBy("day"))
        )
        .where(F.col("started") > 0)
        .select(
            "vendor_id",
            F.to_date("peak_time").alias("pickup_date"),
            *alias_columns(trips_started=F.col("started"), peak_trips=F.col("peak")),
            "peak_time",
        )
    )


def _roll_up_periods(periods: DataFrame, whole: str, part: str) -> DataFrame:
    """Aggregate periods from the finer `part` grain to the coarser `whole` grain.

    Each period holds the net `change` in active trips, the number of trips `started`, and the
    `peak` concurrency at a pickup. The peak is relative to the concurrency at the start of the
    period and is first reached at `peak_time`.
    """
    peak = _peak_since_start(Window.partitionBy(whole, "vendor_id").orderBy(part))
    earliest_peak = F.min(
        F.when(F.col("started") > 0, F.struct("below_zero", "peak_time"))
    )
    return (
        periods.withColumn("below_zero", -peak)
        .groupBy(whole, "vendor_id")
        .agg(
            *alias_columns(change=F.sum("change"), started=F.sum("started")),
            *alias_columns(
                peak=-earliest_peak["below_zero"], peak_time=earliest_peak["peak_time"]
            ),
        )
    )


def _peak_since_start(window: WindowSpec) -> Column:
    return F.sum("change").over(window) - F.col("change") + F.col("peak")
