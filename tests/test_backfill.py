"""Tests for backfilling skipped trips for a single month."""

from datetime import date, datetime, timedelta

from farelake.models.star import build_star_schema
from farelake.plans.backfill import backfill_core, backfill_staging, backfill_star
from farelake.plans.star import refresh_star, read_star_schema
from farelake.quality.merge_audit import rows_behind_mark
from farelake.schemas import PICKUP
from farelake.sources.catalog import CORE, RAW, STAGING
from tests.builders import LOAD_TIMESTAMPS, clean_trip, raw_trip, append_rows
from tests.comparison import assert_same_rows, values
from tests.stops import stopped_at

FEBRUARY = date(2016, 2, 1)
IN_FEBRUARY = datetime(2016, 2, 10)
IN_MARCH = datetime(2016, 3, 1)


def test_staging_backfill_updates_only_target_partition_and_preserves_watermark(
    warehouse,
):
    append_rows(
        warehouse,
        STAGING,
        [clean_trip(IN_FEBRUARY, load=LOAD_TIMESTAMPS[1]), *[clean_trip(IN_MARCH)] * 2],
    )
    skipped_trips = [
        raw_trip(pickup, vendorid="1") for pickup in (IN_FEBRUARY, IN_MARCH)
    ]
    append_rows(
        warehouse,
        RAW,
        [*skipped_trips, raw_trip(IN_FEBRUARY, vendorid="3", load=LOAD_TIMESTAMPS[2])],
    )
    snapshot_before = warehouse.open(STAGING)
    with stopped_at(STAGING.name):
        backfill_staging(warehouse, FEBRUARY)
    assert warehouse.open(STAGING).folders() == snapshot_before.folders()

    backfill_staging(warehouse, FEBRUARY)

    snapshot_after = warehouse.open(STAGING)
    assert values(snapshot_after.read({201602}), "vendor_id") == [1, 2]
    assert (
        snapshot_after.read({201603}).inputFiles()
        == snapshot_before.read({201603}).inputFiles()
    )
    assert snapshot_after.mark() == LOAD_TIMESTAMPS[1]


def test_backfill_selects_trips_by_repaired_pickup_month(warehouse):
    append_rows(warehouse, STAGING, [clean_trip(IN_MARCH, vendor_id=9)])
    boundary_offset = timedelta(minutes=5)
    repaired_into_month = [
        raw_trip(None, IN_MARCH + boundary_offset, vendorid="1"),
        raw_trip(datetime(2016, 4, 1), IN_MARCH + boundary_offset, vendorid="2"),
    ]
    repaired_out_of_month = raw_trip(
        IN_FEBRUARY, datetime(2016, 2, 1) + boundary_offset, vendorid="3"
    )
    append_rows(warehouse, RAW, [*repaired_into_month, repaired_out_of_month])
    backfill_staging(warehouse, FEBRUARY)
    assert values(warehouse.read(STAGING), "vendor_id") == [1, 2, 9]


def test_backfill_propagates_to_star_schema_without_skipping_newer_trips(warehouse):
    append_rows(
        warehouse,
        CORE,
        [clean_trip(IN_FEBRUARY), clean_trip(IN_MARCH, load=LOAD_TIMESTAMPS[1])],
    )
    refresh_star(warehouse)
    newer_trips = [
        clean_trip(pickup, load=LOAD_TIMESTAMPS[2], vendor_id=9)
        for pickup in (IN_FEBRUARY, IN_MARCH)
    ]
    append_rows(warehouse, CORE, newer_trips)
    corrected_trip = clean_trip(IN_FEBRUARY, load=LOAD_TIMESTAMPS[1], tip_amount="5")
    skipped_trip = clean_trip(
        datetime(2016, 2, 20), payment_type=None, dropoff_latitude="38.7"
    )
    append_rows(
        warehouse,
        STAGING,
        [corrected_trip, skipped_trip, clean_trip(IN_MARCH, vendor_id=1)],
    )

    for _ in range(2):
        backfill_core(warehouse, FEBRUARY)
        backfill_star(warehouse, FEBRUARY)

    core_df = warehouse.read(CORE)
    assert values(rows_behind_mark(warehouse.read(STAGING), core_df), PICKUP) == [
        IN_MARCH
    ]
    for stored_df, rebuilt_df in zip(
        read_star_schema(warehouse), build_star_schema(core_df), strict=True
    ):
        assert_same_rows(stored_df.collect(), rebuilt_df.collect())
