"""Audits that profile the raw table and measure the impact of cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import all_non_zero, all_not_null, any_of, alias_columns
from farelake.functions.geo import great_circle_km
from farelake.functions.numbers import NUMBER_PATTERN, sum_or_zero
from farelake.functions.times import (
    elapsed_minutes,
    has_plausible_duration,
    is_known,
    week_start,
)
from farelake.models.parsing import (
    NUMERIC_COLUMNS,
    select_typed_columns,
    parse_numeric_columns,
    parse_trips,
    parsed_column_name,
)
from farelake.models.repair import (
    estimated_minutes,
    has_location,
    repair_trips,
    repairs,
)
from farelake.models.staging import clean_trips
from farelake.operators.frames import filter_without_pushdown
from farelake.operators.materialize import scratch_table
from farelake.operators.percentiles import exact_percentiles
from farelake.schemas import COORDINATES, LOAD_TIME, PICKUP, RAW_TRIP, TEXT, TRIP_KEY

MAX_MILE_BUCKET = 20


def cast_failures(raw: DataFrame) -> DataFrame:
    """Return unparseable values by column, with their `reason`, row count and first and last load."""
    cast_results = [
        F.struct(
            *alias_columns(
                raw_value=F.col(name), is_lost=F.isnull(parsed_column_name(name))
            )
        ).alias(name)
        for name in NUMERIC_COLUMNS
    ]
    is_number = F.col("cell.raw_value").rlike(NUMBER_PATTERN)
    reason = F.when(~is_number, "not_a_number").when(
        is_number & F.col("cell.is_lost"), "overflow"
    )
    return (
        parse_numeric_columns(raw)
        .where(~F.col("readable"))
        .select(LOAD_TIME, *cast_results)
        .unpivot(LOAD_TIME, None, "column_name", "cell")
        .withColumn("reason", reason)
        .where(F.isnotnull("reason"))
        .groupBy("column_name", "cell.raw_value", "reason")
        .agg(
            F.count("*").alias("row_count"),
            F.min(LOAD_TIME).alias("first_load"),
            F.max(LOAD_TIME).alias("last_load"),
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute the null count, distinct count, max length and mode per load and string column.

    Values are counted map-side and keyed by column index, which hashes faster than the column
    name. All statistics are derived from those counts.
    """
    string_cols = [field.name for field in RAW_TRIP if field.dataType == TEXT]
    frequency = F.col("uses")
    has_value = F.isnotnull("value")
    return (
        raw.select(
            LOAD_TIME, F.posexplode(F.array(*string_cols)).alias("column", "value")
        )
        .groupBy(LOAD_TIME, "column", "value")
        .agg(F.count("*").alias("uses"))
        .groupBy(
            LOAD_TIME, F.get(F.lit(string_cols), F.col("column")).alias("column_name")
        )
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_or_zero(F.when(~has_value, frequency)).alias("null_count"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
            F.min(F.when(has_value, F.struct(-frequency, "value")))["value"].alias(
                "top_value"
            ),
            F.max(F.when(has_value, frequency).otherwise(0)).alias("top_count"),
        )
    )


def load_reconciliation(raw: DataFrame) -> DataFrame:
    """Count each load's unparseable, invalid-location, duplicate, superseded and kept rows."""

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("copies")))

    is_parseable, is_valid, is_latest = map(F.col, ("readable", "remains", "is_latest"))
    # Null out the keys of invalid rows so map-side aggregation reduces them to two rows per load.
    key_cols = [F.when(is_valid, F.col(name)).alias(name) for name in TRIP_KEY]
    dedup_window = Window.partitionBy(*TRIP_KEY).orderBy(F.desc_nulls_first(LOAD_TIME))
    return (
        repair_trips(select_typed_columns(parse_numeric_columns(raw), "readable"))
        .withColumn("remains", is_parseable & has_location())
        .groupBy(*key_cols, LOAD_TIME, is_parseable, is_valid)
        .agg(F.count("*").alias("copies"))
        .withColumn("is_latest", F.row_number().over(dedup_window) == 1)
        .groupBy(LOAD_TIME)
        .agg(
            F.sum("copies").alias("raw_rows"),
            count_rows_where(~is_parseable).alias("unreadable"),
            count_rows_where(is_parseable & ~is_valid).alias("invalid_location"),
            (count_rows_where(is_valid) - F.count_if(is_valid)).alias(
                "duplicate_in_load"
            ),
            F.count_if(is_valid & ~is_latest).alias("superseded"),
            F.count_if(is_valid & is_latest).alias("kept"),
        )
    )


def repair_impact(raw: DataFrame) -> DataFrame:
    """Count the trips affected by each repair rule, and by any rule, per original vendor id."""
    repair_conditions = repairs()
    repair_conditions["any_repair"] = F.isnull("vendor_id") | any_of(
        repair_conditions.values()
    )
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in repair_conditions.items()
    )
    return (
        parse_trips(raw).groupBy("vendor_id").agg(F.count("*").alias("trips"), *counts)
    )


def repair_backtest(raw: DataFrame) -> DataFrame:
    """Backtest the duration and distance estimates per mile bucket on trips that need no repair.

    A `median_distance_ratio` above 1 shows the distance rule writes kilometres to a miles column.
    """
    distance = F.col("trip_distance")
    is_valid = (distance > 0) & has_plausible_duration() & all_non_zero(*COORDINATES)
    backtest_df = scratch_table(
        filter_without_pushdown(parse_trips(raw), is_valid).select(
            F.least(F.floor(distance), F.lit(MAX_MILE_BUCKET))
            .cast("int")
            .alias("mile_band"),
            (estimated_minutes() - elapsed_minutes()).alias("error"),
            (great_circle_km() / distance).alias("ratio"),
        )
    )
    errors_df = backtest_df.groupBy("mile_band").agg(
        F.count("*").alias("trips"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.count_if(F.col("error") < 0).alias("too_short"),
    )
    medians_df = exact_percentiles(backtest_df, ["mile_band"], "ratio", [50]).drop(
        "value_count"
    )
    return errors_df.join(
        medians_df.withColumnRenamed("p50", "median_distance_ratio"), "mile_band"
    )


def weekly_restatements(raw: DataFrame) -> DataFrame:
    """Count first-seen trips per pickup week and load, with a running total for each week."""
    week_window = Window.partitionBy("week_start_date")
    cleaned_df = clean_trips(raw.where(F.isnotnull(LOAD_TIME)))
    return (
        filter_without_pushdown(cleaned_df, all_not_null(*TRIP_KEY) & is_known(PICKUP))
        .groupBy(*TRIP_KEY)
        .agg(F.min(LOAD_TIME).alias("load_time"))
        .groupBy(week_start(PICKUP).alias("week_start_date"), "load_time")
        .agg(F.count("*").alias("new_trips"))
        .withColumn(
            "trips_so_far", F.sum("new_trips").over(week_window.orderBy("load_time"))
        )
        .withColumn(
            "share_of_final",
            F.col("trips_so_far") / F.sum("new_trips").over(week_window),
        )
    )
