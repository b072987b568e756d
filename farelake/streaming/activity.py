"""Streaming sessionization of pickups: sessions per location and vendor activity between outages.

Sessions are stored as start and end timestamps, so a late pickup can extend one or merge two.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.columns import alias_columns
from farelake.functions.times import elapsed_seconds, is_known
from farelake.operators.spans import events_to_spans, unite_spans
from farelake.schemas import PICKUP, PICKUP_POINT
from farelake.sources.catalog import (
    MONTH_BOUNDARY_PARTITION,
    SESSION_GAP,
    PICKUP_SESSIONS,
    VENDOR_ACTIVITY,
    month_partition_sql,
)
from farelake.sources.warehouse import Warehouse
from farelake.streaming.runner import Batch, start_stream
from farelake.streaming.totals import get_valid_pickups

OUTAGE_THRESHOLD = timedelta(hours=6)


def track_spells(
    warehouse: Warehouse, trips: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain PICKUP_SESSIONS: sessions per exact pickup point, with trip counts and revenue."""
    session_gap = SESSION_GAP
    sum_columns = ("trips", "revenue")

    def upsert_sessions(batch: Batch) -> None:
        months = batch.rows.agg(
            F.collect_set(F.expr(month_partition_sql(PICKUP)))
        ).first()[0]
        new_sessions = events_to_spans(
            batch.rows, PICKUP_POINT, PICKUP, session_gap, sum_columns
        )
        merge_sessions = partial(
            unite_spans, key=PICKUP_POINT, pause=session_gap, sums=sum_columns
        )
        batch.fold(
            warehouse.open(PICKUP_SESSIONS),
            new_sessions,
            merge_sessions,
            partitions={MONTH_BOUNDARY_PARTITION, *months},
        )

    return start_stream(
        warehouse, "spells", get_valid_pickups(trips), upsert_sessions, interval
    )


def read_busy_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the stored sessions that have at least two pickups."""
    busy_sessions = warehouse.open(PICKUP_SESSIONS).read().where(F.col("trips") >= 2)
    return busy_sessions.withColumnsRenamed(
        {"first_time": "first_pickup", "last_time": "last_pickup"}
    )


def track_outages(
    warehouse: Warehouse, trips: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain VENDOR_ACTIVITY: pickup sessions per vendor, each with the next session's start.

    A vendor has at most one session per OUTAGE_THRESHOLD of event time, so the table is small
    enough to rewrite in full.
    """
    session_gap = OUTAGE_THRESHOLD + timedelta(microseconds=1)
    next_time = F.lead("first_time").over(
        Window.partitionBy("vendor_id").orderBy("first_time")
    )

    def merge_sessions(sessions: DataFrame) -> DataFrame:
        return unite_spans(sessions, ["vendor_id"], session_gap).withColumn(
            "next_time", next_time
        )

    def upsert_sessions(batch: Batch) -> None:
        new_sessions = events_to_spans(batch.rows, ["vendor_id"], PICKUP, session_gap)
        new_sessions = new_sessions.withColumn("next_time", F.lit(None))
        batch.fold(warehouse.open(VENDOR_ACTIVITY), new_sessions, merge_sessions)

    pickups = trips.where(is_known(PICKUP)).select("vendor_id", PICKUP)
    return start_stream(warehouse, "outages", pickups, upsert_sessions, interval)


def read_vendor_outages(warehouse: Warehouse) -> DataFrame:
    """Return the gaps between each vendor's consecutive stored sessions."""
    start = F.col("last_time")
    end = F.col("next_time")
    minutes = F.floor(elapsed_seconds(start, end).cast("long") / 60)
    gaps = warehouse.open(VENDOR_ACTIVITY).read().where(end.isNotNull())
    return gaps.select(
        "vendor_id", *alias_columns(gap_start=start, gap_end=end, gap_minutes=minutes)
    )
