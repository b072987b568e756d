"""Test the incremental staging and core jobs. The malformed values are synthetic."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean

import pytest

from farelake.plans.core import merge_core, merge_core_null_safe
from farelake.plans.queries import staging_replay_loads
from farelake.plans.replay import replay_loads
from farelake.plans.staging import build_staging, merge_staging, read_raw_since
from farelake.registry import equivalent_sql
from farelake.schemas import CLEAN_TRIP, LOAD_TIME
from farelake.sources.catalog import CORE, RAW, STAGING, MALFORMED
from tests.builders import (
    LOAD_TIMESTAMPS,
    PICKUP_TIME,
    clean_trip,
    export,
    read_exported_rows,
    raw_trip,
    append_rows,
)
from tests.comparison import assert_same_rows, run_sql, values
from tests.stops import stopped_at


def test_merge_skips_trip_whose_latest_version_has_null_load_time(warehouse):
    append_rows(
        warehouse,
        STAGING,
        [clean_trip(vendor_id=vendor, extra="0") for vendor in (1, 2, 3)],
    )
    versions = [
        ("1", LOAD_TIMESTAMPS[0]),
        ("2", LOAD_TIMESTAMPS[1]),
        ("3", LOAD_TIMESTAMPS[1]),
        ("3", None),
    ]
    append_rows(
        warehouse,
        RAW,
        (raw_trip(vendorid=vendor, extra=vendor, load=ts) for vendor, ts in versions),
    )
    merge_staging(warehouse)
    extras_df = warehouse.read(STAGING).select("vendor_id", "extra")
    assert dict(extras_df.collect()) == {1: 0, 2: 2, 3: 0}


def test_quarantine_is_idempotent_across_reruns_and_interruptions(warehouse):
    append_rows(
        warehouse,
        RAW,
        [raw_trip(), raw_trip(extra="first"), raw_trip(extra="new", load=None)],
    )
    merge_staging(warehouse)
    append_rows(
        warehouse,
        RAW,
        [
            raw_trip(load=LOAD_TIMESTAMPS[1]),
            raw_trip(extra="second", load=LOAD_TIMESTAMPS[1]),
        ],
    )
    with stopped_at(STAGING.name):
        merge_staging(warehouse)
    merge_staging(warehouse)
    folders_before_rerun = warehouse.open(STAGING).folders()
    merge_staging(warehouse)

    assert values(warehouse.read(MALFORMED), "extra") == ["first", "new", "second"]
    assert values(warehouse.read(STAGING), LOAD_TIME) == [LOAD_TIMESTAMPS[1]]
    assert warehouse.open(STAGING).folders() == folders_before_rerun


def test_rebuild_overwrites_staging_and_quarantine_tables(warehouse):
    malformed = raw_trip(
        extra=" 1,5 ", pickup=datetime(2016, 3, 13, 2, 30, 0, 123456), vendorid=None
    )
    append_rows(warehouse, RAW, [raw_trip(), malformed, malformed])
    build_staging(warehouse)
    build_staging(warehouse)
    assert [row.asDict() for row in warehouse.read(STAGING).collect()] == [clean_trip()]
    assert [row.asDict() for row in warehouse.read(MALFORMED).collect()] == [
        malformed,
        malformed,
    ]


def test_read_raw_since_prunes_partitions_before_watermark(warehouse):
    append_rows(
        warehouse, RAW, (raw_trip(load=ts) for ts in (*LOAD_TIMESTAMPS[:3], None))
    )
    pending_df = read_raw_since(warehouse, LOAD_TIMESTAMPS[1])
    assert values(pending_df, LOAD_TIME) == [LOAD_TIMESTAMPS[2], None]
    assert not any(
        f"part={LOAD_TIMESTAMPS[0]:%Y%m}" in file for file in pending_df.inputFiles()
    )


def test_null_pickup_coordinate_creates_duplicates_until_null_safe_merge(warehouse):
    for load_time in LOAD_TIMESTAMPS[:2]:
        trips = [
            clean_trip(load=load_time),
            clean_trip(load=load_time, vendor_id=1, pickup_latitude=None),
        ]
        append_rows(warehouse, STAGING, trips)
        merge_core(warehouse)
    assert values(warehouse.read(CORE), "vendor_id") == [1, 1, 2]
    merge_core_null_safe(warehouse)
    assert values(warehouse.read(CORE), LOAD_TIME) == [LOAD_TIMESTAMPS[1]] * 2


def replay_loads_in_sql(
    export_dir, staging_rows: list[dict], raw_rows: list[dict]
) -> tuple[list[tuple], list[dict]]:
    """Merge the loads one at a time in SQL and return the report and final staging rows."""
    watermark = max((trip[LOAD_TIME] for trip in staging_rows), default=datetime.min)
    report = []
    for load_time in sorted(
        {
            row[LOAD_TIME]
            for row in raw_rows
            if (row[LOAD_TIME] or watermark) > watermark
        }
    ):
        passenger_counts = [
            Decimal(str(trip["passenger_count"] or 0)) for trip in staging_rows
        ]
        positive_counts = [count for count in passenger_counts if count > 0]
        fill_value = (
            float(mean(positive_counts).quantize(Decimal("0.1"), ROUND_HALF_UP))
            if positive_counts
            else None
        )
        export(export_dir, STAGING, staging_rows)
        export(
            export_dir, RAW, (row for row in raw_rows if row[LOAD_TIME] == load_time)
        )
        merged_rows = run_sql(export_dir, equivalent_sql("staging_incremental_merge"))
        num_inserted = len(merged_rows) - len(staging_rows)
        staging_rows = [
            dict(zip(CLEAN_TRIP.names, row, strict=True)) for row in merged_rows
        ]
        num_updated = (
            sum(trip[LOAD_TIME] == load_time for trip in staging_rows) - num_inserted
        )
        total_passengers = sum(
            (trip["passenger_count"] or 0 for trip in staging_rows), 0.0
        )
        report.append(
            (
                load_time,
                fill_value,
                num_updated,
                num_inserted,
                len(staging_rows),
                total_passengers,
            )
        )
    return report, staging_rows


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_replay_matches_sequential_sql_merges(
    warehouse, tmp_path, data_root, messy_dir, tables
):
    source_dir = messy_dir if tables == "messy" else data_root / "sf0.001"
    staging_rows = read_exported_rows(source_dir, STAGING)
    raw_rows = read_exported_rows(source_dir, RAW)
    append_rows(warehouse, STAGING, staging_rows)
    append_rows(warehouse, RAW, raw_rows)
    expected_report, expected_trips = replay_loads_in_sql(
        tmp_path, staging_rows, raw_rows
    )
    assert_same_rows(replay_loads(warehouse).collect(), expected_report)
    assert_same_rows(
        warehouse.read(STAGING).collect(), (trip.values() for trip in expected_trips)
    )


def test_replay_of_exported_tables_matches_sequential_sql_merges(
    spark, tmp_path, messy_dir
):
    tables = (read_exported_rows(messy_dir, spec) for spec in (STAGING, RAW))
    expected_report, _ = replay_loads_in_sql(tmp_path, *tables)
    assert_same_rows(
        staging_replay_loads(spark, str(messy_dir)).collect(), expected_report
    )


def test_replay_recomputes_fill_value_and_resumes_after_interruption(
    warehouse, tmp_path
):
    def build_load(load_time, *passenger_counts):
        pickup_times = (
            PICKUP_TIME - timedelta(minutes=load_time.month * n // 2)
            for n in (0, 0, 1, 2)
        )
        pairs = zip(pickup_times, passenger_counts, strict=True)
        return [
            raw_trip(pickup, load=load_time, passenger_count=count)
            for pickup, count in pairs
        ]

    raw_rows = [
        *build_load(LOAD_TIMESTAMPS[0], "0", "3", "0", "1"),
        *build_load(LOAD_TIMESTAMPS[1], "0", "3", "0", "40"),
        *build_load(LOAD_TIMESTAMPS[2], "0", "3", "0", "9"),
        raw_trip(load=LOAD_TIMESTAMPS[3], extra="junk"),
        *build_load(LOAD_TIMESTAMPS[4], "0", None, "0", "1"),
    ]
    expected_report, expected_trips = replay_loads_in_sql(tmp_path, [], raw_rows)
    assert len({fill_value for _, fill_value, *_ in expected_report}) == 4

    append_rows(warehouse, RAW, raw_rows)
    with stopped_at(STAGING.name, commit=2):
        replay_loads(warehouse, loads_per_commit=3)
    assert_same_rows(replay_loads(warehouse).collect(), expected_report[3:])
    assert_same_rows(
        warehouse.read(STAGING).collect(), (trip.values() for trip in expected_trips)
    )
