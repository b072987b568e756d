"""Sessionization by inactivity gap, using time spans that later events can extend or merge."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.times import time_bucket


def events_to_spans(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    pause: timedelta,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into one span (`first_time`, `last_time`, `sums`) per key and time bucket.

    Buckets are no longer than `pause`, so all events in a bucket belong to the same session. The
    aggregation runs map-side and leaves even the hottest key with only one row per bucket.
    """
    bucket = time_bucket(time_col, int(pause.total_seconds())).alias("slot")
    return (
        events.groupBy(*key, bucket)
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            *_sum_columns(sums),
        )
        .drop("slot")
    )


def unite_spans(
    spans: DataFrame, key: Sequence[str], pause: timedelta, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's spans that overlap or are less than `pause` apart, adding up their `sums`.

    For spans produced by this function or `events_to_spans`, the size of a key's window partition
    is bounded by the time range covered rather than the event count.
    """
    window = Window.partitionBy(*key).orderBy("first_time", "last_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        F.col("first_time") - prev_max_end < F.lit(pause), 0
    ).otherwise(1)
    return (
        spans.withColumn("starts_run", is_new_session)
        .withColumn("run", F.sum("starts_run").over(window))
        .groupBy(*key, "run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *_sum_columns(sums),
        )
        .drop("run")
    )


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
