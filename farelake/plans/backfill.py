"""Backfills for trips that incremental runs skipped, one pickup month at a time.

A late-arriving row with a load time at or before the downstream table's watermark is never merged.
These jobs recover such rows for one month and overwrite only that partition. Newer loads are
excluded, so the staging and core watermarks are unchanged and the regular run still picks them up.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import timestamp_ntz_literal
from farelake.models.repair import passenger_fill
from farelake.models.staging import TRIP_VALUE_COLUMNS, clean_trips
from farelake.operators.frames import filter_without_pushdown, union_labelled
from farelake.operators.versions import latest_per_key
from farelake.plans.star import STAR_MODELS, latest_members, refresh_star
from farelake.plans.upsert import fold
from farelake.schemas import DROPOFF, LOAD_TIME, PICKUP, TRIP_KEY
from farelake.session import run_concurrently
from farelake.sources.catalog import (
    CORE,
    FACT,
    RAW,
    STAGING,
    STAR_TABLES,
    month_partition,
)
from farelake.sources.table import Table, TableSpec
from farelake.sources.warehouse import Warehouse


def backfill_staging(warehouse: Warehouse, month: date) -> None:
    """Rebuild a month of staging from its existing rows and the raw rows up to its watermark."""
    staging = warehouse.existing(STAGING)
    partition = month_partition(month)
    raw = filter_up_to_watermark(staging, warehouse.read(RAW)).where(
        pickup_may_be_in_months({partition})
    )
    trips = clean_trips(raw, passenger_fill(staging.read()))
    _backfill_partition(
        staging,
        partition,
        filter_without_pushdown(trips, STAGING.partition_of_row() == partition),
    )


def backfill_core(warehouse: Warehouse, month: date) -> None:
    """Rebuild a month of core from its existing rows and the staging rows up to its watermark."""
    core = warehouse.existing(CORE)
    partition = month_partition(month)
    _backfill_partition(
        core,
        partition,
        filter_up_to_watermark(core, warehouse.existing(STAGING).read({partition})),
    )


def backfill_star(warehouse: Warehouse, month: date) -> None:
    """Rebuild a month of the fact table from core and upsert the dimension members it references.

    The star schema is refreshed first, so the backfill cannot advance a watermark past unprocessed
    rows in other months.
    """
    refresh_star(warehouse)
    partition = month_partition(month)
    trips = warehouse.existing(CORE).read({partition})

    def backfill_table(spec: TableSpec) -> None:
        table = warehouse.open(spec)
        rows = STAR_MODELS[spec.name](trips)
        if spec is FACT:
            table.commit(table.write(rows, grouped=True), replacing={partition})
        else:
            fold(table, rows, partial(latest_members, spec))

    run_concurrently(
        warehouse.spark, *(partial(backfill_table, spec) for spec in STAR_TABLES)
    )


def pickup_may_change() -> Column:
    """Check whether a repair could change a raw row's pickup time, without numeric parsing."""
    return F.isnull(PICKUP) | (F.col(PICKUP) > F.col(DROPOFF))


def pickup_may_be_in_months(months: Collection[int]) -> Column:
    """Check whether a raw row's repaired pickup could fall in `months`, without numeric parsing."""
    return pickup_may_change() | STAGING.partition_of_row().isin(list(months))


def filter_up_to_watermark(table: Table, rows: DataFrame) -> DataFrame:
    """Return the rows loaded at or before the table's watermark."""
    watermark = table.mark()
    return rows.where(
        F.lit(False)
        if watermark is None
        else F.col(LOAD_TIME) <= timestamp_ntz_literal(watermark)
    )


def _backfill_partition(table: Table, partition: int, recovered: DataFrame) -> None:
    """Rewrite a partition with the latest row per trip key, preferring recovered rows on ties."""
    rows = union_labelled(
        {"recovered": recovered, "stored": table.read({partition})}, "origin"
    )
    latest = latest_per_key(
        rows, TRIP_KEY, LOAD_TIME, ties=["origin", *TRIP_VALUE_COLUMNS]
    )
    table.commit(table.write(latest, grouped=True), replacing={partition})
