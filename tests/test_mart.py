"""Tests for the star schema job and end-to-end runs. The malformed values are synthetic."""

from datetime import date, datetime

import pytest

from farelake.models.dimensions import dim_date
from farelake.models.fact import fact_trips
from farelake.models.growth import GROWTH_VIEW, publish_weekly_growth
from farelake.models.parsing import MalformedValueError
from farelake.models.queries import weekly_growth
from farelake.models.star import build_star_schema
from farelake.plans.mart import RebuildError, load_and_clean, rebuild, run_cycle
from farelake.plans.star import refresh_star, read_star_schema
from farelake.quality.suite import QUALITY_REPORT, SUITE
from farelake.schemas import CLEAN_TRIP
from farelake.sources import catalog
from farelake.sources.catalog import (
    CORE,
    DIM_DATE,
    FACT,
    RAW,
    STAGING,
    STAR_TABLES,
    TABLES,
)
from farelake.sources.table import MissingTableError
from tests.builders import (
    LOAD_TIMESTAMPS,
    clean_trip,
    write_landing_csv,
    create_df,
    raw_trip,
    append_rows,
)
from tests.comparison import assert_same_rows, get_physical_plan, values
from tests.stops import stopped_at

WEEK_BEFORE = datetime(2016, 2, 23)


def folders(warehouse) -> dict:
    return {
        spec.name: dirs for spec in TABLES if (dirs := warehouse.open(spec).folders())
    }


def test_weekly_growth_orders_split_weeks_and_sorts_null_dates_last(spark):
    days = (
        [datetime(2015, 12, 31)] * 2
        + [datetime(2016, 1, 1)] * 3
        + [datetime(2015, 6, 1)]
    )
    trips_df = create_df(spark, CLEAN_TRIP, map(clean_trip, days))
    publish_weekly_growth(fact_trips(trips_df), dim_date(trips_df).where("month != 6"))
    week_bounds = (date(2015, 12, 28), date(2016, 1, 3))
    assert spark.table(GROWTH_VIEW).collect() == [
        (2015, 12, 53, *week_bounds, 2, None),
        (2015, 1, 53, *week_bounds, 3, 50.0),
        (None, None, None, None, None, 1, -66.67),
    ]


def test_weekly_growth_reads_only_key_columns_and_skips_hashing(spark, messy_dir):
    plan = get_physical_plan(weekly_growth(spark, str(messy_dir)))
    assert "pickup_latitude" in plan
    assert not any(token in plan for token in ("md5", "dropoff", "amount"))


def test_restarted_refresh_updates_only_the_stale_table(warehouse):
    append_rows(warehouse, CORE, [clean_trip()])
    refresh_star(warehouse)
    append_rows(
        warehouse, CORE, [clean_trip(WEEK_BEFORE, load=LOAD_TIMESTAMPS[1], vendor_id=1)]
    )
    with stopped_at(catalog.DIM_LOCATION.name):
        refresh_star(warehouse)
    dirs_before_retry = folders(warehouse)

    refresh_star(warehouse)

    changed = [
        name
        for name, dirs in folders(warehouse).items()
        if dirs != dirs_before_retry[name]
    ]
    assert changed == [catalog.DIM_LOCATION.name]
    expected_star = build_star_schema(warehouse.read(CORE))
    for actual_df, expected_df in zip(
        read_star_schema(warehouse), expected_star, strict=True
    ):
        assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize(
    ("broken", "skipped"),
    [
        (CORE, {GROWTH_VIEW, *(spec.name for spec in STAR_TABLES)}),
        (DIM_DATE, {GROWTH_VIEW}),
    ],
    ids=["core", "dim_date"],
)
def test_rebuild_skips_only_models_downstream_of_failure(warehouse, broken, skipped):
    append_rows(warehouse, RAW, [raw_trip()])
    with stopped_at(broken.name, raises=RebuildError) as exc_info:
        rebuild(warehouse, LOAD_TIMESTAMPS[1])
    assert (set(exc_info.value.failed), exc_info.value.skipped) == (
        {broken.name},
        skipped,
    )
    models = {spec.name for spec in (RAW, STAGING, CORE, *STAR_TABLES)}
    assert set(folders(warehouse)) == models - skipped - {broken.name}


def test_rebuild_runs_only_selected_model_and_fails_on_missing_input(warehouse):
    append_rows(warehouse, CORE, [clean_trip(vendor_id=1)])
    with pytest.raises(RebuildError) as exc_info:
        rebuild(warehouse, LOAD_TIMESTAMPS[1], [CORE.name])
    assert isinstance(exc_info.value.__cause__, MissingTableError)
    with pytest.raises(ValueError, match="unknown models"):
        rebuild(warehouse, LOAD_TIMESTAMPS[1], ["cor"])

    append_rows(warehouse, STAGING, [clean_trip(vendor_id=2)])
    rebuild(warehouse, LOAD_TIMESTAMPS[1], [CORE.name])
    assert values(warehouse.read(CORE), "vendor_id") == [2]
    assert set(folders(warehouse)) == {STAGING.name, CORE.name}


def test_strict_load_fails_on_malformed_value_before_writing_staging(
    warehouse, landing
):
    write_landing_csv(landing / "trips.csv", raw_trip(), raw_trip(fare_amount="N/A"))
    with pytest.raises(MalformedValueError):
        load_and_clean(warehouse, str(landing), LOAD_TIMESTAMPS[0], strict=True)
    assert set(folders(warehouse)) == {RAW.name, catalog.LOAD_HISTORY.name}


def test_run_cycle_recovers_from_failure_at_every_step(warehouse, landing):
    write_landing_csv(landing / "first.csv", raw_trip(), raw_trip(WEEK_BEFORE))
    first_report_df = run_cycle(warehouse, str(landing), LOAD_TIMESTAMPS[0])
    assert values(first_report_df, "total_trips") == [1, 1]

    updated_trip = raw_trip(tip_amount="9")
    late_trip = raw_trip(WEEK_BEFORE, vendorid="7")
    null_key_trip = raw_trip(pickup_latitude=None)
    write_landing_csv(
        landing / "second.csv",
        updated_trip,
        late_trip,
        null_key_trip,
        raw_trip(extra="?"),
        "cut,short",
    )
    steps = (catalog.LOAD_HISTORY, catalog.MALFORMED, STAGING, CORE, FACT)
    for table in (*(spec.name for spec in steps), QUALITY_REPORT):
        with stopped_at(table):
            run_cycle(warehouse, str(landing), LOAD_TIMESTAMPS[1])
    dirs_after_merges = folders(warehouse)
    report_df = run_cycle(warehouse, str(landing), LOAD_TIMESTAMPS[2])

    assert folders(warehouse) == dirs_after_merges
    assert report_df.select("total_trips", "wow_growth_rate").collect() == [
        (2, None),
        (1, -50.0),
    ]
    for spec in (STAGING, CORE, FACT):
        assert values(warehouse.read(spec), "tip_amount") == [2, 2, 2, 9]
    ingestion_tables = (
        RAW,
        catalog.MALFORMED,
        catalog.REJECTED_LINES,
        catalog.LOAD_HISTORY,
    )
    assert [warehouse.read(spec).count() for spec in ingestion_tables] == [6, 1, 1, 2]
    checks_df = warehouse.load(QUALITY_REPORT)
    assert checks_df.count() == len(SUITE)
    assert set(values(checks_df.where("NOT passed"), "check_name")) == {
        "accepted_values",
        "not_null",
    }
