"""Short-term forecasting of daily trip volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null
from farelake.schemas import PICKUP, PICKUP_POINT


def forecast_daily_trips(
    trips: DataFrame, start: date, days: int = 14, history_weeks: int = 12
) -> DataFrame:
    """Return `predicted_trips` and `actual_trips` for `days` dates beginning at `start`.

    The forecast is the median count for the same weekday in the weeks before `start`. Volume has
    strong weekly seasonality, and the median is robust to holidays and outages. Days without trips
    count as 0, except those before the first trip in the lookback period, which are ignored.
    """
    history_start = start - timedelta(weeks=history_weeks)
    calendar_df = trips.sparkSession.range(
        7 * history_weeks + days, numPartitions=1
    ).select(
        F.date_add(F.lit(history_start), F.col("id").cast("int")).alias("forecast_date")
    )
    is_in_date_range = F.to_date(PICKUP).between(
        history_start, start + timedelta(days=days)
    )
    filtered_df = trips.where(all_not_null(*PICKUP_POINT) & is_in_date_range)
    daily_counts_df = filtered_df.groupBy(
        F.to_date(PICKUP).alias("forecast_date")
    ).count()
    is_in_horizon = F.col("forecast_date") >= F.lit(start)
    has_history = F.count("count").over(Window.orderBy("forecast_date")) > 0
    weekday_median = F.median("past_trips").over(
        Window.partitionBy(F.weekday("forecast_date"))
    )
    return (
        calendar_df.join(daily_counts_df, "forecast_date", "left")
        .withColumn("actual_trips", F.zeroifnull("count"))
        .withColumn(
            "past_trips", F.when(has_history & ~is_in_horizon, F.col("actual_trips"))
        )
        .select(
            "forecast_date",
            "actual_trips",
            F.zeroifnull(weekday_median).alias("predicted_trips"),
        )
        .where(is_in_horizon)
        .orderBy("forecast_date")
    )
