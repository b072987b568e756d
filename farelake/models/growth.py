"""Weekly trip counts and week-over-week growth.

The windows in this module are unpartitioned. They run on weekly aggregates, so their size is
bounded by the number of weeks rather than the number of trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import growth_rate
from farelake.functions.times import iso_year, week_end, week_start

GROWTH_VIEW = "weekly_growth"
WEEK_COLUMNS = ("year_num", "month_num", "week_num", "week_start_date", "week_end_date")

# SQL equivalent of `weekly_growth`, used as the view definition in the warehouse.
GROWTH_VIEW_SQL = """
WITH daily AS (
    SELECT date_id, count(trip_id) AS trips FROM {fact_trips} GROUP BY date_id
), weeks AS (
    SELECT year AS year_num, month AS month_num, week AS week_num, week_start_date, week_end_date,
        sum(trips) AS total_trips, month != month(week_start_date) AS is_later_half
    FROM daily LEFT JOIN {dim_date} USING (date_id)
    GROUP BY ALL
), in_order AS (
    SELECT *, lag(total_trips) OVER (ORDER BY week_start_date NULLS LAST, is_later_half)
        ::DECIMAL(19, 0) AS previous
    FROM weeks
)
SELECT * EXCEPT (is_later_half, previous),
    round(round(try_divide(total_trips - previous, previous), 6) * 100, 2)::DOUBLE
        AS wow_growth_rate
FROM in_order
ORDER BY week_start_date NULLS LAST, is_later_half
"""


def derive_week_columns(date_col: str) -> list[Column]:
    """Derive the WEEK_COLUMNS from a date column."""
    extractors = (iso_year, F.month, F.weekofyear, week_start, week_end)
    return [
        extract(date_col).alias(name)
        for extract, name in zip(extractors, WEEK_COLUMNS, strict=True)
    ]


def count_weekly_trips(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Count trips with a non-null id per ISO week and calendar month, as `total_trips`.

    Facts with no match in the date dimension are grouped into one row with null dates. Facts are
    pre-aggregated by day before the join, so only daily totals are shuffled.
    """
    daily_counts = fact.groupBy("date_id").agg(
        F.count_if(F.isnotnull("trip_id")).alias("trips")
    )
    calendar = dates.withColumnsRenamed(
        {part: f"{part}_num" for part in ("year", "month", "week")}
    )
    grouped_by_week = daily_counts.join(calendar, "date_id", "left").groupBy(
        *WEEK_COLUMNS
    )
    return grouped_by_week.agg(F.sum("trips").alias("total_trips"))


def with_growth_rate(weekly_counts: DataFrame) -> DataFrame:
    """Sort weekly totals and add `wow_growth_rate` relative to the previous row.

    A week that spans two months has two rows, with the earlier month first.
    """
    sort_keys = (
        F.asc_nulls_last("week_start_date"),
        F.col("month_num") != F.month("week_start_date"),
    )
    return (
        weekly_counts.withColumn(
            "previous", F.lag("total_trips").over(Window.orderBy(*sort_keys))
        )
        .withColumn("wow_growth_rate", growth_rate("total_trips", "previous"))
        .drop("previous")
        .orderBy(*sort_keys)
    )


def weekly_growth(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the weekly growth report from a fact table and a date dimension."""
    return with_growth_rate(count_weekly_trips(fact, dates))


def publish_weekly_growth(
    fact: DataFrame, dates: DataFrame, view_name: str = GROWTH_VIEW
) -> DataFrame:
    """Register the weekly growth report as a temporary view and return it."""
    report = weekly_growth(fact, dates)
    report.createOrReplaceTempView(view_name)
    return report


def whole_week_growth(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute growth over full ISO weeks, without splitting weeks at month boundaries."""
    week_window = Window.orderBy(F.asc_nulls_last("week_start_date"))
    return (
        count_weekly_trips(fact, dates)
        .groupBy("year_num", "week_num", "week_start_date", "week_end_date")
        .agg(F.sum("total_trips").alias("total_trips"))
        .withColumn("prev_week_trips", F.lag("total_trips").over(week_window))
        .withColumn("wow_growth_rate", growth_rate("total_trips", "prev_week_trips"))
    )
