"""Test withdrawing (rolling back) a load. The malformed value is synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farelake.models.staging import clean_trips
from farelake.operators import joins
from farelake.plans import withdrawal
from farelake.plans.mart import rebuild
from farelake.plans.star import STAR_MODELS
from farelake.plans.withdrawal import withdraw_load
from farelake.schemas import PICKUP, TIMESTAMP
from farelake.sources import catalog
from farelake.sources.catalog import (
    CORE,
    RAW,
    STAGING,
    STAR_TABLES,
    TABLES,
    MALFORMED,
    WITHDRAWN,
)
from farelake.sources.warehouse import Warehouse
from tests.builders import LOAD_TIMESTAMPS, clean_trip, create_df, raw_trip, append_rows
from tests.comparison import assert_same_rows, values
from tests.stops import stopped_at
from tests.work import measured


def test_withdrawal_interrupted_at_each_step_matches_rebuild_without_load(
    spark, warehouse
):
    bad_load_time = LOAD_TIMESTAMPS[1]
    bad_load_date = LOAD_TIMESTAMPS[1].date()
    retained_rows = [
        raw_trip(payment_type="2", dropoff_latitude="38.7"),
        raw_trip(pickup_latitude=None),
        raw_trip(vendorid="1", load=LOAD_TIMESTAMPS[2]),
    ]
    withdrawn_rows = [
        *[raw_trip(load=bad_load_time, tip_amount="9")] * 2,
        raw_trip(load=bad_load_time, pickup_latitude=None, dropoff_longitude=None),
        raw_trip(load=bad_load_time, vendorid="1"),
        raw_trip(
            datetime(2016, 1, 5), load=bad_load_time, vendorid="7", payment_type="4"
        ),
        raw_trip(load=bad_load_time, extra="?"),
    ]
    baseline = Warehouse(spark, warehouse.path("never-loaded"))
    for target, rows in (
        (warehouse, retained_rows + withdrawn_rows),
        (baseline, retained_rows),
    ):
        append_rows(target, RAW, rows)
        rebuild(target, LOAD_TIMESTAMPS[3])

    for spec in (WITHDRAWN, STAGING, CORE, catalog.DIM_LOCATION):
        with stopped_at(spec.name):
            withdraw_load(warehouse, bad_load_date)
    withdraw_load(warehouse, bad_load_date)

    for spec in (RAW, MALFORMED, STAGING, CORE, *STAR_TABLES):
        assert_same_rows(warehouse.read(spec).collect(), baseline.read(spec).collect())
    assert warehouse.read(WITHDRAWN).count() == len(withdrawn_rows)
    versions = [warehouse.open(spec).version_number for spec in TABLES]
    assert withdraw_load(warehouse, bad_load_date).collect() == []
    assert [warehouse.open(spec).version_number for spec in TABLES] == versions


def test_withdrawal_parses_only_candidate_versions_of_withdrawn_trips(
    warehouse, monkeypatch
):
    pickup = datetime(2016, 3, 1, 12)
    unrelated_trips = [
        raw_trip(pickup + timedelta(seconds=second)) for second in range(1, 500)
    ]
    time_overrides = {
        "tpep_pickup_datetime": None,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=5),
    }
    null_pickup_trip = raw_trip(pickup, trip_distance="1") | time_overrides
    append_rows(
        warehouse,
        RAW,
        [*unrelated_trips, null_pickup_trip, raw_trip(pickup, load=LOAD_TIMESTAMPS[1])],
    )
    rebuild(warehouse, LOAD_TIMESTAMPS[2])
    parsed_counts = []
    monkeypatch.setattr(
        withdrawal,
        "clean_trips",
        lambda df: parsed_counts.append(df.count()) or clean_trips(df),
    )

    outcomes_df = withdraw_load(warehouse, LOAD_TIMESTAMPS[1].date())

    assert outcomes_df.select("action", "restored_timestamp").collect() == [
        ("restored", LOAD_TIMESTAMPS[0])
    ]
    assert max(parsed_counts) < 20


def test_withdrawal_hashes_few_trips_and_skips_unchanged_location_partitions(
    warehouse, monkeypatch
):
    pickup = datetime(2016, 3, 1, 9)
    unrelated_trips = [
        raw_trip(
            pickup + timedelta(seconds=second), dropoff_latitude=f"38.7{second:03d}"
        )
        for second in range(1, 500)
    ]
    same_route_trips = [
        raw_trip(pickup),
        raw_trip(pickup, load=LOAD_TIMESTAMPS[1]),
        raw_trip(load=LOAD_TIMESTAMPS[2]),
    ]
    unique_route_trip = raw_trip(
        pickup, load=LOAD_TIMESTAMPS[1], pickup_latitude="38.5"
    )
    append_rows(
        warehouse, RAW, [*unrelated_trips, *same_route_trips, unique_route_trip]
    )
    rebuild(warehouse, LOAD_TIMESTAMPS[3])
    unchanged_folders = warehouse.open(catalog.DIM_LOCATION).folders({201603, 201605})
    model_input_counts = []

    def record_input_counts(model):
        return lambda trips_df: model_input_counts.append(trips_df.count()) or model(
            trips_df
        )

    for spec in (catalog.FACT, catalog.DIM_LOCATION):
        monkeypatch.setitem(
            STAR_MODELS, spec.name, record_input_counts(STAR_MODELS[spec.name])
        )

    withdraw_load(warehouse, LOAD_TIMESTAMPS[1].date())

    assert values(warehouse.read(catalog.FACT), "updated_ts") == [
        LOAD_TIMESTAMPS[0]
    ] * 500 + [LOAD_TIMESTAMPS[2]]
    assert warehouse.open(catalog.DIM_LOCATION).folders() == unchanged_folders
    assert max(model_input_counts) < 20


@pytest.mark.parametrize("fact_knows_pickup", [True, False])
def test_candidates_include_all_trips_sharing_withdrawn_fact_id(
    spark, fact_knows_pickup
):
    pickup = datetime(2016, 3, 13, 2, 30, 0, 999_001)
    rows = [clean_trip(pickup), clean_trip(pickup + timedelta(microseconds=998))]
    trips_df = create_df(spark, CORE.schema, [*rows, clean_trip(pickup_latitude=None)])
    facts_df = STAR_MODELS[catalog.FACT.name](create_df(spark, CORE.schema, rows[:1]))
    if not fact_knows_pickup:
        facts_df = facts_df.withColumn(PICKUP, F.lit(None).cast(TIMESTAMP))
    assert withdrawal._filter_candidate_trips(facts_df, trips_df).count() == 3


def test_non_broadcast_key_set_avoids_shuffling_unmatched_rows(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    key_set = joins.KeySet.of(spark.range(100), ["id"])
    df = spark.range(20_000)
    with measured(spark) as metrics:
        assert values(key_set.among(df), "id") == list(range(100))
        assert values(key_set.besides(df), "id") == list(range(100, 20_000))
    assert metrics.shuffled_rows < 4000
