"""Tests that large loads of synthetic trips keep I/O per trip low and detect every duplicate."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.numbers import round_half_away, round_half_away_fast
from farelake.models.staging import clean_trips, latest_trips
from farelake.operators import joins, sieve
from farelake.plans import upsert
from farelake.plans.mart import SELECTIONS, check_warehouse, run_selected
from farelake.plans.staging import build_staging
from farelake.plans.star import refresh_star
from farelake.quality import checks
from farelake.schemas import CLEAN_TRIP, RAW_TRIP
from farelake.session import table_job
from farelake.sources.catalog import CORE, FACT, RAW, STAGING
from tests.builders import LOAD_TIMESTAMPS, clean_trip, create_df, raw_trip, append_rows
from tests.comparison import assert_same_rows, values
from tests.work import measured

TRIP_COUNT = 20_000


def deliveries(
    spark, start_id: int, count: int, load_time: datetime, **overrides
) -> DataFrame:
    """Generate raw trips for a range of IDs, each with a distinct pickup location."""
    digits = F.lpad(F.pmod(F.xxhash64("id"), F.lit(10**14)).cast("string"), 14, "0")
    template_df = create_df(spark, RAW_TRIP, [raw_trip(load=load_time, **overrides)])
    df = spark.range(start_id, start_id + count, numPartitions=1).crossJoin(
        F.broadcast(template_df)
    )
    return df.withColumn("pickup_longitude", F.concat(F.lit("-68.4"), digits)).drop(
        "id"
    )


def append_raw_trips(warehouse, df: DataFrame) -> None:
    warehouse.open(RAW).append(
        df.withColumns(dict.fromkeys(RAW.bookkeeping.names, F.lit(None)))
    )


def test_merges_and_checks_stay_within_shuffle_and_write_limits(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upsert, "UNSIFTED_ROWS", 1000)
    append_raw_trips(warehouse, deliveries(spark, 0, 100, LOAD_TIMESTAMPS[0]))
    run_selected(warehouse, SELECTIONS)
    append_raw_trips(
        warehouse,
        deliveries(spark, 50, TRIP_COUNT - 50, LOAD_TIMESTAMPS[1], tip_amount="9"),
    )

    with measured(spark) as merge_metrics:
        run_selected(warehouse, SELECTIONS)
    with measured(spark) as check_metrics:
        check_warehouse(warehouse)

    assert values(warehouse.read(FACT), "tip_amount") == [2] * 50 + [9] * (
        TRIP_COUNT - 50
    )
    assert merge_metrics.shuffled_bytes < 100 * TRIP_COUNT
    assert merge_metrics.written_bytes < 100 * TRIP_COUNT
    assert check_metrics.shuffled_bytes < 90 * TRIP_COUNT


def test_prefilter_false_positives_do_not_change_results(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_KEYS", 12)
    monkeypatch.setattr(sieve, "_FINGERPRINT_BITS", 10)
    append_raw_trips(
        warehouse, deliveries(spark, 0, 200, LOAD_TIMESTAMPS[0], vendorid=None)
    )
    append_raw_trips(
        warehouse, deliveries(spark, 180, 200, LOAD_TIMESTAMPS[1], vendorid="1e0")
    )
    build_staging(warehouse)
    expected = latest_trips(clean_trips(warehouse.read(RAW))).collect()
    assert len(expected) == 380
    assert_same_rows(warehouse.read(STAGING).collect(), expected)


def test_prefiltered_upsert_updates_all_rows_with_matching_key(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upsert, "UNSIFTED_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    append_rows(
        warehouse, CORE, [clean_trip(), clean_trip(), clean_trip(pickup_latitude=None)]
    )
    source_rows = [
        clean_trip(tip_amount="9"),
        clean_trip(pickup_latitude=None, tip_amount="7"),
    ]
    upsert.upsert(warehouse.open(CORE), create_df(spark, CLEAN_TRIP, source_rows))
    assert values(warehouse.read(CORE), "tip_amount") == [2, 7, 9, 9]


def test_pickups_in_same_millisecond_deduplicate_to_one_fact_row(warehouse):
    pickup = datetime(2016, 3, 13, 2, 30, 0, 999_001)
    later_trip = clean_trip(
        pickup + timedelta(microseconds=998), load=LOAD_TIMESTAMPS[1], tip_amount="9"
    )
    append_rows(warehouse, CORE, [clean_trip(pickup), later_trip])
    warehouse.open(FACT).commit({})
    refresh_star(warehouse, CORE, [FACT])
    assert values(warehouse.read(FACT), "tip_amount") == [9]


def test_relationships_check_requires_exact_key_match(spark):
    parent_id = "6a" * 16
    child_rows = [
        (key, 1)
        for key in (parent_id, parent_id.upper(), "j" * 16, f"{parent_id}\n", "", None)
    ]
    tables = {
        "uses": spark.createDataFrame(child_rows, "id string, code int"),
        "known": spark.createDataFrame(
            [(parent_id, 1), ("", 1)], "id string, code int"
        ),
    }
    suite = [checks.relationships("uses", column, "known") for column in ("id", "code")]
    assert values(checks.run_checks(tables, suite), "failures") == [0, 3]


def test_table_jobs_preserve_session_config_and_unset_overrides_on_exit(spark):
    session = spark.newSession()
    split_size_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    first_job = table_job(session)
    second_job = table_job(session)
    first_job.__enter__()
    with second_job:
        first_job.__exit__(None, None, None)
        assert session.conf.get(split_size_key) == "32m"
        assert session.conf.get("spark.sql.files.openCostInBytes") == "1m"
    assert session.conf.get(split_size_key, None) is None


def test_refresh_does_not_cache_new_trips(spark, warehouse, monkeypatch):
    append_rows(warehouse, CORE, [clean_trip()])
    refresh_star(warehouse)
    append_rows(warehouse, CORE, [clean_trip(load=LOAD_TIMESTAMPS[1], vendor_id=1)])
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("trips are cached")
    )
    refresh_star(warehouse)
    assert values(warehouse.read(FACT), "vendor_id") == [1, 2]


def test_fast_rounding_matches_decimal_rounding(spark):
    steps_df = spark.range(-20_000, 20_000).select((F.col("id") / 200).alias("step"))
    edge_cases = "double('nan'), double('inf'), 1e300, -1e-9, NULL"
    value_exprs = f"step, step - 1e-12, step - 1e-9, step / 7, step * 1e5 + 0.005, step * 1e12, {edge_cases}"
    rounded_df = steps_df.selectExpr(f"explode(array({value_exprs})) AS value").select(
        round_half_away("value", 2).cast("string").alias("slow"),
        round_half_away_fast("value", 2).cast("string").alias("fast"),
    )
    assert rounded_df.where("NOT slow <=> fast").collect() == []
