"""Jobs that clean raw rows and load them into the staging table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import timestamp_ntz_literal
from farelake.models.parsing import raise_if_malformed
from farelake.models.repair import passenger_fill
from farelake.models.staging import (
    clean_trips_with_malformed,
    latest_trips,
    build_duplicate_trip_filter,
)
from farelake.plans.upsert import merge_uncommitted
from farelake.schemas import BOOLEAN, LOAD_TIME, RAW_TRIP, schema
from farelake.sources.catalog import RAW, STAGING, MALFORMED
from farelake.sources.table import FolderPartitions, Table, collect_folders
from farelake.sources.warehouse import Warehouse

# Staging write layout that routes malformed rows to an extra partition, which is never committed.
_MALFORMED_PARTITION = -2
_STAGING_WITH_MALFORMED = replace(
    STAGING,
    partition=f"IF(unreadable IS NULL, {STAGING.partition}, {_MALFORMED_PARTITION})",
    bookkeeping=schema(unreadable=RAW_TRIP),
)

# The same layout with a second uncommitted partition, for rows that may need deduplication.
_DUPLICATES_PARTITION = -3
_STAGING_WITH_DUPLICATES = replace(
    STAGING,
    partition=(
        f"IF(is_repeated AND unreadable IS NULL, {_DUPLICATES_PARTITION}, {_STAGING_WITH_MALFORMED.partition})"
    ),
    bookkeeping=schema(unreadable=RAW_TRIP, is_repeated=BOOLEAN),
)


def build_staging(warehouse: Warehouse, *, strict: bool = False) -> None:
    """Overwrite the staging table with the latest clean version of every raw trip.

    A full build has no history to impute from, so passenger counts of zero become null.
    """
    staging = warehouse.open(STAGING)
    staging.commit_whole(
        _write_latest(warehouse, staging, mark=None, fill=None, strict=strict)
    )


def merge_staging(warehouse: Warehouse, *, strict: bool = False) -> None:
    """Clean the raw rows loaded after the staging watermark and upsert them into staging.

    A trip's latest version is newer than the watermark if and only if any of its versions is, so
    older loads can be skipped. Rows with a null load time are read because they rank as latest:
    their trip is deferred until they have a load time. An empty table receives every trip.
    """
    raw = warehouse.existing(RAW)
    staging = warehouse.open(STAGING)
    watermark = staging.mark()
    if staging.exists() and not raw.may_have_newer(watermark, or_unstamped=True):
        return
    fill = passenger_fill(staging.read())
    merge_uncommitted(
        staging,
        _write_latest(warehouse, staging, mark=watermark, fill=fill, strict=strict),
    )


def read_raw_since(warehouse: Warehouse, mark: datetime | None) -> DataFrame:
    """Read raw rows whose load time is null or after the watermark, pruning earlier loads."""
    return warehouse.existing(RAW).read_newer(mark, or_unstamped=True)


def write_and_quarantine(
    warehouse: Warehouse,
    staging: Table,
    rows: DataFrame,
    load_filter: Column,
    *,
    strict: bool = False,
) -> FolderPartitions:
    """Write the output of `get_latest_trips_with_malformed`, and return the folders to commit.

    Valid and malformed rows share one write, so the raw table is read and parsed only once.
    Malformed rows then replace the quarantined rows matching `load_filter`, which makes reruns
    idempotent. With `strict`, they raise UnreadableValueError instead. Either way, they are handled
    before the staging watermark can advance past them.
    """
    written_folders = staging.write(rows, layout=_STAGING_WITH_MALFORMED)
    return _split_off_malformed(warehouse, written_folders, load_filter, strict=strict)


def _write_latest(
    warehouse: Warehouse,
    staging: Table,
    *,
    mark: datetime | None,
    fill: float | None,
    strict: bool,
) -> FolderPartitions:
    """Write each trip's latest version after the watermark, shuffling only possible duplicates."""
    raw = read_raw_since(warehouse, mark)
    is_eligible = F.lit(True) if mark is None else F.isnotnull(LOAD_TIME)
    rows = build_duplicate_trip_filter(raw).flagged(
        clean_trips_with_malformed(raw, fill), "is_repeated"
    )
    rows = rows.where(is_eligible | F.col("is_repeated") | F.isnotnull("unreadable"))
    # Raw rows are stored in load order, so each task holds trips from only a few months.
    written_folders = staging.write(rows, grouped=True, layout=_STAGING_WITH_DUPLICATES)
    trip_folders = _split_off_malformed(
        warehouse, written_folders, _is_after_watermark_or_null(mark), strict=strict
    )
    if duplicate_folders := {
        folder: part
        for folder, part in trip_folders.items()
        if part == _DUPLICATES_PARTITION
    }:
        trip_folders |= staging.write(
            latest_trips(staging.read_folders(duplicate_folders)).where(is_eligible)
        )
    return {
        folder: part
        for folder, part in trip_folders.items()
        if folder not in duplicate_folders
    }


def _split_off_malformed(
    warehouse: Warehouse,
    written_folders: FolderPartitions,
    load_filter: Column,
    *,
    strict: bool,
) -> FolderPartitions:
    malformed_folders = {
        folder: part
        for folder, part in written_folders.items()
        if part == _MALFORMED_PARTITION
    }
    staging_with_malformed = warehouse.open(_STAGING_WITH_MALFORMED)
    malformed_rows = staging_with_malformed.read_folders(malformed_folders).select(
        "unreadable.*"
    )
    if strict:
        raise_if_malformed(malformed_rows)
    _write_quarantine(warehouse.open(MALFORMED), malformed_rows, load_filter)
    return {
        folder: part
        for folder, part in written_folders.items()
        if folder not in malformed_folders
    }


def _write_quarantine(
    quarantine: Table, malformed_rows: DataFrame, load_filter: Column
) -> None:
    affected_folders = {}
    if quarantine.has_files():
        affected_folders = collect_folders(quarantine.read_placed().where(load_filter))
        retained_rows = quarantine.read_folders(affected_folders).where(
            ~load_filter.eqNullSafe(True)
        )
        malformed_rows = malformed_rows.unionByName(retained_rows)
    quarantine.commit(
        quarantine.write(malformed_rows.hint("rebalance")), dropping=affected_folders
    )


def _is_after_watermark_or_null(mark: datetime | None) -> Column:
    if mark is None:
        return F.lit(True)
    return F.isnull(LOAD_TIME) | (F.col(LOAD_TIME) > timestamp_ntz_literal(mark))
