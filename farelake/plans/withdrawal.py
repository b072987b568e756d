"""Roll back a bad load in every layer, restoring the row versions it overwrote.

Each step finds its work by querying the stored tables for rows that still have the load's date.
The job is therefore idempotent and can be restarted after an interruption at any point.
"""

import uuid
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import all_of, all_not_null, alias_columns
from farelake.functions.times import millisecond_parts
from farelake.models.staging import clean_trips, latest_trips
from farelake.operators.joins import KeySet
from farelake.operators.materialize import checkpoint
from farelake.operators.sieve import Sieve
from farelake.plans.backfill import (
    pickup_may_be_in_months,
    filter_up_to_watermark,
    pickup_may_change,
)
from farelake.plans.star import STAR_MODELS, refresh_star
from farelake.plans.upsert import get_partitions, rewrite_by_key
from farelake.schemas import COORDINATES, DROPOFF, LOAD_TIME, PICKUP, TRIP_KEY
from farelake.session import run_concurrently, table_job
from farelake.sources import catalog
from farelake.sources.catalog import CORE, FACT, RAW, STAGING, MALFORMED, WITHDRAWN
from farelake.sources.table import Table, TableSpec, collect_folders
from farelake.sources.warehouse import Warehouse

_LAST_WITHDRAWAL_KEY = "last_withdrawal"


def withdraw_load(warehouse: Warehouse, day: date) -> DataFrame:
    """Quarantine the raw rows loaded on `day`, and roll back their downstream changes.

    For each core row with that load date, returns its key, `withdrawn_total` and `action`: either
    'restored', with `restored_timestamp` and `restored_total`, or 'removed'. Restored trips are
    cleaned as in a full build, and come only from loads at or before the table's watermark.
    """
    withdrawn = _read_rows_loaded_on(warehouse.existing(CORE), day)
    with table_job(warehouse.spark):
        _move_to_quarantine(warehouse, day)
        _delete_malformed_rows(warehouse.open(MALFORMED), day)
        _restore_trips(warehouse, STAGING, day)
        _restore_trips(warehouse, CORE, day)
        # Bring every star table up to the core watermark first, so that rebuilding a subset of
        # rows cannot advance a watermark past unprocessed rows.
        refresh_star(warehouse)
        *_, outcomes = run_concurrently(
            warehouse.spark,
            partial(_restore_facts, warehouse, day),
            partial(_restore_dimensions, warehouse, day),
            partial(_compute_withdrawal_outcomes, withdrawn, warehouse.existing(CORE)),
        )
    return outcomes


def commit_pending_quarantine(warehouse: Warehouse) -> None:
    """Commit the most recently withdrawn raw rows to quarantine, if not already committed."""
    withdrawal = warehouse.open(RAW).note(_LAST_WITHDRAWAL_KEY)
    quarantine = warehouse.open(WITHDRAWN)
    if withdrawal and quarantine.note(_LAST_WITHDRAWAL_KEY) != withdrawal["id"]:
        quarantine.commit(
            withdrawal["folders"], notes={_LAST_WITHDRAWAL_KEY: withdrawal["id"]}
        )


def _move_to_quarantine(warehouse: Warehouse, day: date) -> None:
    """Quarantine a day's raw rows, recording their folders in the raw commit for crash recovery."""
    commit_pending_quarantine(warehouse)
    raw = warehouse.existing(RAW)
    is_withdrawn = _is_on_date(LOAD_TIME, day)
    if affected_folders := collect_folders(
        raw.read_placed({catalog.month_partition(day)}).where(is_withdrawn)
    ):
        rows = raw.read_folders(affected_folders)
        withdrawn_folders, retained_folders = run_concurrently(
            warehouse.spark,
            lambda: warehouse.open(WITHDRAWN).write(
                rows.where(is_withdrawn), grouped=True
            ),
            lambda: raw.write(rows.where(~is_withdrawn), grouped=True),
        )
        withdrawal = {"id": uuid.uuid4().hex, "folders": withdrawn_folders}
        raw.commit(
            retained_folders,
            dropping=affected_folders,
            notes={_LAST_WITHDRAWAL_KEY: withdrawal},
        )
        commit_pending_quarantine(warehouse)


def _delete_malformed_rows(table: Table, day: date) -> None:
    is_withdrawn = _is_on_date(LOAD_TIME, day)
    if affected_folders := collect_folders(
        table.read_placed({catalog.month_partition(day)}).where(is_withdrawn)
    ):
        retained_rows = table.read_folders(affected_folders).where(~is_withdrawn)
        table.commit(
            table.write(retained_rows, grouped=True), dropping=affected_folders
        )


def _restore_trips(warehouse: Warehouse, spec: TableSpec, day: date) -> None:
    """Revert each trip loaded on `day` to its latest remaining upstream version, if any."""
    table = warehouse.existing(spec)
    affected_rows = _read_rows_loaded_on(table, day)
    if not (months := get_partitions(table, affected_rows)):
        return
    if spec is STAGING:
        raw = warehouse.read(RAW).where(pickup_may_be_in_months(months))
        versions = clean_trips(_filter_candidate_versions(affected_rows, raw))
    else:
        versions = warehouse.existing(STAGING).read(months)
    keys = KeySet.of(affected_rows, TRIP_KEY)
    versions = keys.among(filter_up_to_watermark(table, versions))

    def restore_versions(target: DataFrame) -> DataFrame:
        return latest_trips(
            target.where(~_is_on_date(LOAD_TIME, day)).unionByName(versions)
        )

    rewrite_by_key(table, keys, restore_versions, months)


def _filter_candidate_versions(trips: DataFrame, raw: DataFrame) -> DataFrame:
    """Return raw rows that may share a pickup time with `trips`, to avoid parsing the rest.

    Deduplicates identical rows, and rows that differ only in a pickup time the repair will replace.
    """
    candidates = _filter_by_key_or_condition(
        Sieve.of(trips, [PICKUP]), raw, pickup_may_change()
    )
    is_pickup_replaced = (F.col(PICKUP) > F.col(DROPOFF)) & F.isnotnull("trip_distance")
    return candidates.withColumn(
        PICKUP, F.when(is_pickup_replaced, None).otherwise(F.col(PICKUP))
    ).distinct()


def _filter_by_key_or_condition(
    key_filter: Sieve, rows: DataFrame, condition: Column
) -> DataFrame:
    return (
        key_filter.flagged(rows, "is_caught")
        .where(F.col("is_caught") | condition)
        .drop("is_caught")
    )


def _restore_facts(warehouse: Warehouse, day: date) -> None:
    fact = warehouse.existing(FACT)
    affected_rows = _read_rows_loaded_on(fact, day)
    if months := get_partitions(fact, affected_rows):
        ids = KeySet.of(affected_rows, FACT.key)
        facts = fact.read(months, bookkeeping=True).where(
            _is_on_date(FACT.load_time, day)
        )
        trips = _filter_candidate_trips(facts, warehouse.existing(CORE).read(months))
        rebuilt_rows = ids.among(STAR_MODELS[FACT.name](trips))
        rewrite_by_key(fact, ids, lambda _: rebuilt_rows, months)


def _filter_candidate_trips(facts: DataFrame, trips: DataFrame) -> DataFrame:
    """Return trips whose id is null or may appear in `facts`, to avoid hashing the rest."""
    # Rows from an adopted fact table have no pickup time to filter on.
    if facts.agg(F.bool_or(F.isnull(PICKUP) & F.isnotnull("trip_id"))).first()[0]:
        return trips
    pickup_filter = Sieve.of(facts, ["vendor_id", *millisecond_parts(PICKUP)])
    return _filter_by_key_or_condition(pickup_filter, trips, ~all_not_null(*TRIP_KEY))


def _restore_dimensions(warehouse: Warehouse, day: date) -> None:
    restored = _get_surviving_trips(warehouse, day)
    run_concurrently(
        warehouse.spark,
        *(
            partial(_restore_dimension_members, warehouse, spec, day, restored)
            for spec in catalog.DIMENSIONS
        ),
    )


def _get_surviving_trips(warehouse: Warehouse, day: date) -> DataFrame:
    """Return the current core rows for the withdrawn load's trips, including all restored ones."""
    core = warehouse.existing(CORE)
    month = catalog.month_partition(day)
    raw = warehouse.open(WITHDRAWN).read({month}).where(_is_on_date(LOAD_TIME, day))
    keys = checkpoint(clean_trips(raw).select(*TRIP_KEY))
    return checkpoint(
        KeySet.of(keys, TRIP_KEY).among(core.read(get_partitions(core, keys)))
    )


def _restore_dimension_members(
    warehouse: Warehouse, spec: TableSpec, day: date, restored: DataFrame
) -> None:
    """Rebuild from core the dimension rows last loaded on `day` or referenced by restored trips."""
    table = warehouse.existing(spec)
    core = warehouse.read(CORE)
    model = STAR_MODELS[spec.name]
    stale_rows = _read_rows_loaded_on(table, day)
    members = stale_rows.unionByName(model(restored))
    ids = KeySet.of(members, spec.key)
    if spec is catalog.DIM_LOCATION:
        # This dimension is nearly as large as core, so filter the trips before hashing them.
        core = _filter_by_key_or_condition(
            Sieve.of(members, COORDINATES), core, ~all_not_null(*COORDINATES)
        )
    rebuilt_rows = checkpoint(ids.among(model(core)))
    # Core no longer has rows from that day, so stale rows always change. Only compare the rest.
    existing_rows = checkpoint(
        ids.among(table.read().where(~_is_on_date(spec.load_time, day)))
    )
    changed_keys = KeySet.of(
        stale_rows.unionByName(_symmetric_difference(rebuilt_rows, existing_rows)),
        spec.key,
    )
    if changed_keys.hashes.size:
        rewrite_by_key(table, changed_keys, lambda _: changed_keys.among(rebuilt_rows))


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.exceptAll(right).unionByName(right.exceptAll(left))


def _compute_withdrawal_outcomes(withdrawn: DataFrame, core: Table) -> DataFrame:
    current_rows = KeySet.of(withdrawn, TRIP_KEY).among(
        core.read(get_partitions(core, withdrawn))
    )
    before = withdrawn.alias("before")
    now = current_rows.alias("now")
    join_condition = all_of(
        F.expr(f"before.{name} <=> now.{name}") for name in TRIP_KEY
    )
    restored_timestamp = F.col(f"now.{LOAD_TIME}")
    return before.join(now, join_condition, "left").select(
        *(f"before.{name}" for name in TRIP_KEY),
        *alias_columns(
            withdrawn_total=F.col("before.total_amount"),
            action=F.when(restored_timestamp.isNull(), "removed").otherwise("restored"),
            restored_timestamp=restored_timestamp,
            restored_total=F.col("now.total_amount"),
        ),
    )


def _read_rows_loaded_on(table: Table, day: date) -> DataFrame:
    if partition_of_load := table.spec.partition_of_load:
        return table.read({partition_of_load(day)}).where(
            _is_on_date(table.spec.load_time, day)
        )
    previous_day_end = datetime.combine(day, time.min) - timedelta(microseconds=1)
    return table.read_newer(previous_day_end).where(
        _is_on_date(table.spec.load_time, day)
    )


def _is_on_date(load_time: str, day: date) -> Column:
    return F.to_date(load_time).eqNullSafe(F.lit(day))
