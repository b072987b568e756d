"""Test upserts into stored tables against a row-by-row reference merge."""

from datetime import datetime

import pytest

from farelake.operators import joins
from farelake.operators.merge import AmbiguousMergeError, find_matches
from farelake.plans.upsert import upsert
from farelake.schemas import CLEAN_TRIP, TRIP_KEY
from farelake.sources.catalog import CORE
from tests.builders import LOAD_TIMESTAMPS, clean_trip, create_df, append_rows
from tests.comparison import assert_same_rows, values
from tests.messy_data import generate_messy_clean_trips


def get_trip_key(trip: dict) -> tuple:
    return tuple(trip[column] for column in TRIP_KEY)


def merge_row_by_row(target: list[dict], source: list[dict]) -> list[dict]:
    merged_rows = list(target)
    for source_row in source:
        match_indices = [
            i
            for i, row in enumerate(target)
            if get_trip_key(row) == get_trip_key(source_row)
        ]
        if None in get_trip_key(source_row) or not match_indices:
            merged_rows.append(source_row)
        else:
            for index in match_indices:
                merged_rows[index] = source_row
    return merged_rows


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, 0])
def test_upsert_matches_row_by_row_merge(
    spark, warehouse, monkeypatch, configure, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    target = generate_messy_clean_trips(600, 1, LOAD_TIMESTAMPS[:1])
    source = list(
        {
            get_trip_key(trip): trip
            for trip in generate_messy_clean_trips(300, 2, LOAD_TIMESTAMPS[1:])
        }.values()
    )
    append_rows(warehouse, CORE, target)
    upsert(warehouse.open(CORE), create_df(spark, CLEAN_TRIP, source))
    expected = merge_row_by_row(target, source)
    assert_same_rows(
        warehouse.read(CORE).collect(), (trip.values() for trip in expected)
    )


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, warehouse):
    january, february, march = (datetime(2016, month, 1) for month in (1, 2, 3))
    append_rows(warehouse, CORE, map(clean_trip, (january, february, march)))
    core_table = warehouse.open(CORE)
    folders_before = core_table.folders()
    upsert(
        core_table,
        create_df(
            spark, CLEAN_TRIP, [clean_trip(february, vendor_id=1), clean_trip(march)]
        ),
    )
    assert {
        month
        for folder, month in folders_before.items()
        if folder not in core_table.folders()
    } == {201603}


def test_only_partitions_with_too_many_keys_to_broadcast_need_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    updates_per_month = {1: 2, 2: 3, 3: 100}
    trips = [
        clean_trip(datetime(2016, month, 1), vendor_id=vendor)
        for month, count in updates_per_month.items()
        for vendor in range(count)
    ]
    trips_df = create_df(spark, CLEAN_TRIP, trips)
    batches = find_matches(
        trips_df, trips_df, TRIP_KEY, CORE.partition_of_row()
    ).in_parts()
    assert [
        (batch.partitions, batch.keys.count(), batch.lookup().is_small)
        for batch in batches
    ] == [
        ({201601, 201602}, 5, True),
        ({201603}, 100, False),
    ]


def test_duplicate_source_keys_are_inserted_but_raise_on_update(spark, warehouse):
    append_rows(warehouse, CORE, [clean_trip(vendor_id=1)])
    duplicates_df = create_df(spark, CLEAN_TRIP, [clean_trip(), clean_trip(extra="1")])
    upsert(warehouse.open(CORE), duplicates_df)
    with pytest.raises(AmbiguousMergeError):
        upsert(warehouse.open(CORE), duplicates_df)
    assert values(warehouse.read(CORE), "vendor_id") == [1, 2, 2]


def test_upsert_with_empty_source_creates_missing_table(spark, warehouse):
    upsert(warehouse.open(CORE), create_df(spark, CLEAN_TRIP, []))
    assert warehouse.read(CORE).collect() == []
