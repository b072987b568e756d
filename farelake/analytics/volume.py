"""Trip volume reports by vendor and week, by day, and by route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null, alias_columns
from farelake.functions.keys import location_id
from farelake.functions.numbers import money_sum
from farelake.functions.times import is_known, month_start, month_text, week_start
from farelake.operators.materialize import checkpoint
from farelake.schemas import COORDINATES, MONEY_SUM, PICKUP, PICKUP_POINT


def vendor_weekly_growth(trips: DataFrame) -> DataFrame:
    """Return each vendor's weekly trip count, market share and week-over-week growth.

    Every vendor gets a row for each week in which any vendor had trips. Weekly totals are
    collected into one array and exploded per vendor; its size is bounded by the number of weeks.
    """
    weekly_counts = checkpoint(
        trips.where(all_not_null(*PICKUP_POINT) & is_known(PICKUP))
        .groupBy("vendor_id", week_start(PICKUP).alias("week_start_date"))
        .agg(F.count("*").alias("trips"))
    )
    weekly_totals = (
        weekly_counts.groupBy("week_start_date")
        .agg(F.sum("trips").alias("all_trips"))
        .agg(F.collect_list(F.struct("week_start_date", "all_trips")))
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy(
        F.unix_date("week_start_date")
    )
    current = F.col("trips")
    previous = F.col("prev_week_trips")
    return (
        weekly_counts.select("vendor_id")
        .distinct()
        .withColumn("weeks", weekly_totals.scalar())
        .select("vendor_id", F.inline("weeks"))
        .join(weekly_counts, ["vendor_id", "week_start_date"], "left")
        .withColumn(
            "prev_week_trips", F.sum(current).over(vendor_window.rangeBetween(-7, -7))
        )
        .fillna(0, ["trips", "prev_week_trips"])
        .select(
            "vendor_id",
            "week_start_date",
            current,
            (current / F.col("all_trips")).alias("market_share"),
            previous,
            F.try_divide((current - previous) * 100, previous).alias("growth_pct"),
        )
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return daily volume, a 7-day moving average, month-to-date revenue and preceding date gaps.

    The windows run on one row per day with trips, so their size is bounded by the number of days.
    """
    epoch_day = F.unix_date("pickup_date")
    date_window = Window.orderBy(epoch_day)
    month_window = Window.partitionBy(month_start("pickup_date")).orderBy(epoch_day)
    return (
        trips.where(is_known(PICKUP))
        .groupBy(F.to_date(PICKUP).alias("pickup_date"))
        .agg(*alias_columns(trips=F.count("*"), revenue=money_sum("total_amount")))
        .withColumns(
            {
                "trips_7d_avg": F.sum("trips").over(date_window.rangeBetween(-6, 0))
                / 7,
                "revenue_month_to_date": F.sum("revenue")
                .over(month_window)
                .cast(MONEY_SUM),
                "empty_days_before": epoch_day - F.lag(epoch_day).over(date_window) - 1,
            }
        )
    )


def top_routes(trips: DataFrame, per_month: int = 10) -> DataFrame:
    """Return each month's top routes, ranked by trip count, then revenue, then location id.

    Spark also applies the rank limit before the shuffle, so no task gets all of a month's routes.
    """
    rank_window = Window.partitionBy("month").orderBy(
        F.desc("trips"), F.desc("revenue"), "location_id"
    )
    return (
        trips.where(all_not_null(*COORDINATES) & is_known(PICKUP))
        .groupBy(month_start(PICKUP).alias("month"), *COORDINATES)
        .agg(*alias_columns(trips=F.count("*"), revenue=money_sum("total_amount")))
        .withColumn("location_id", location_id())
        .withColumn("route_rank", F.row_number().over(rank_window))
        .where(F.col("route_rank") <= per_month)
        .select(
            month_text("month").alias("pickup_month"),
            "route_rank",
            "location_id",
            *COORDINATES,
            "trips",
            "revenue",
        )
    )
