"""Revenue reports, billing reconciliation and fare outlier detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns, sum_of
from farelake.functions.labels import payment_type_name, vendor_name
from farelake.functions.numbers import money_sum
from farelake.functions.times import is_known, month_start, month_text, week_start
from farelake.operators.joins import Lookup, join_lookup
from farelake.operators.percentiles import FIXED_POINT, exact_percentiles
from farelake.schemas import CHARGES, PICKUP, TRIP_KEY

_REVENUE_COLUMNS = {
    "fares": "fare_amount",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
    "revenue": "total_amount",
}


def revenue_rollup(trips: DataFrame) -> DataFrame:
    """Sum trips and revenue by month, vendor and payment type, with subtotals and a grand total.

    Pre-aggregating to the finest grain keeps the rollup from duplicating every trip per level.
    """
    totals = trips.groupBy(
        month_start(PICKUP).alias("month"), "vendor_id", "payment_type"
    ).agg(
        F.count("*").alias("trips"),
        *(money_sum(amount).alias(name) for name, amount in _REVENUE_COLUMNS.items()),
    )
    levels = {
        "pickup_month": month_text("month"),
        "vendor_name": vendor_name(),
        "payment_type_name": payment_type_name(),
    }
    return (
        totals.withColumns(levels)
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("detail_level"),
            F.sum("trips").alias("trips"),
            *(money_sum(name).alias(name) for name in _REVENUE_COLUMNS),
        )
        .select("detail_level", *levels, "trips", *_REVENUE_COLUMNS)
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Return the trip share and tip metrics per week and payment type."""

    def sum_tip_eligible(amount: Column) -> Column:
        return F.sum(F.when(is_tip_eligible, amount)).cast("double")

    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    is_tip_eligible = (fare > 0) & (tip >= 0)
    group_cols = {
        "week_start_date": week_start(PICKUP),
        "payment_type_name": payment_type_name(),
    }
    week_window = Window.partitionBy("week_start_date")
    return (
        trips.where(is_known(PICKUP))
        .groupBy(*alias_columns(**group_cols))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_tip_eligible & (tip > 0)).alias("tipped_trips"),
            (sum_tip_eligible(tip) / sum_tip_eligible(fare)).alias("tip_rate"),
        )
        .withColumn("share", F.col("trips") / F.sum("trips").over(week_window))
        .select(*group_cols, "trips", "share", "tipped_trips", "tip_rate")
    )


def total_reconciliation(trips: DataFrame) -> DataFrame:
    """Reconcile billed totals against the sum of their charges, by vendor and month."""
    difference = F.col("difference")
    return (
        trips.withColumn("difference", F.col("total_amount") - sum_of(CHARGES))
        .groupBy("vendor_id", month_start(PICKUP).alias("pickup_month"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(difference.isNull()).alias("incomplete"),
            F.count_if(difference > 0).alias("overbilled"),
            F.count_if(difference < 0).alias("underbilled"),
            money_sum(difference).alias("net_difference"),
            money_sum(F.abs(difference)).alias("abs_difference"),
        )
        .withColumn("pickup_month", month_text("pickup_month"))
    )


def fare_outliers(trips: DataFrame, min_peers: int = 20, fence: int = 3) -> DataFrame:
    """Return trips whose fare is more than `fence` IQRs outside their peer group's quartiles.

    Peer groups share a rate code and a distance in whole miles. Null counts as its own rate code.
    """
    distance, fare, q1, q3 = map(F.col, ("trip_distance", "fare_amount", "q1", "q3"))
    valid_trips = trips.where((distance > 0) & fare.isNotNull())
    valid_trips = valid_trips.withColumn("miles", distance - distance % 1)
    peer_key = F.struct("ratecode_id", "miles").alias("peers")
    quartiles = Lookup.of(
        exact_percentiles(
            valid_trips, ["ratecode_id", "miles"], "fare_amount", [25, 75], FIXED_POINT
        )
        .where(F.col("value_count") >= min_peers)
        .select(peer_key, *alias_columns(q1=F.col("p25"), q3=F.col("p75")))
    )
    margin = (q3 - q1) * fence
    return (
        join_lookup(valid_trips.select("*", peer_key), quartiles, ["peers"], "inner")
        .where(~fare.between(q1 - margin, q3 + margin))
        .select(*TRIP_KEY, "ratecode_id", distance, fare, q1, q3)
    )
