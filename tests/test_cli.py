"""Tests for the CLI, invoked as a scheduler would invoke it."""

import inspect
import json

import pytest

from farelake.cli import main
from farelake.registry import QUERIES
from farelake.reports import REPORTS
from farelake.sources.catalog import CORE, DEMAND, RAW, STAGING, STAR_TABLES
from farelake.sources.table import MissingTableError
from tests.builders import (
    LOAD_TIMESTAMPS,
    clean_trip,
    write_landing_csv,
    export,
    raw_trip,
    append_rows,
)
from tests.comparison import values


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that asserts the exit status and returns stdout without spaces."""

    def run_command(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_end_to_end_from_landing_csv_to_reports(
    spark, run, warehouse, landing, tmp_path, caplog
):
    write_landing_csv(landing / "trips.csv", raw_trip(), raw_trip(vendorid="1"))
    run("load", warehouse.root, landing, "--run-time", LOAD_TIMESTAMPS[0])
    assert "in the landing folder: trips.csv" in caplog.text
    assert "raw_trips has 2 rows" in caplog.text
    assert "|fact_trips|0|0|2|2|" in run("star", warehouse.root)
    assert "|fact_trips|core_trips|2|1|" in run("status", warehouse.root)
    assert "|9|2|" in run(
        "sql", warehouse.root, "SELECT week_num, total_trips FROM weekly_growth"
    )
    assert "|26.60|" in run("report", warehouse.root, "revenue_rollup")

    run("export", warehouse.root, "--output", tmp_path / "wide")
    assert values(spark.read.parquet(str(tmp_path / "wide")), "trip_speed_mph") == [
        9,
        9,
    ]

    suite_path = tmp_path / "suite.json"
    for column, status in {"vendor_id": 0, "date_id": 1}.items():
        suite_path.write_text(
            json.dumps([{"kind": "unique", "table": "fact_trips", "column": column}])
        )
        run("check", warehouse.root, "--suite", suite_path, status=status)


def test_migrates_existing_tables(run, warehouse, tmp_path):
    location_args = ("--location", RAW.name, tmp_path / "raw")
    export(
        tmp_path / "old",
        RAW,
        [raw_trip(vendorid="1"), raw_trip(vendorid="3", load=LOAD_TIMESTAMPS[1])],
    )
    append_rows(warehouse, STAGING, [clean_trip(vendor_id=2)])

    run("adopt", warehouse.root, RAW.name, tmp_path / "old", *location_args)
    run("backfill", warehouse.root, "2016-03", "--layer", "staging", *location_args)
    run("rebuild", warehouse.root, "--model", CORE.name)
    assert values(warehouse.read(CORE), "vendor_id") == [1, 2]

    run("replay", warehouse.root, *location_args)
    run("collapse", warehouse.root)
    assert values(warehouse.read(CORE), "vendor_id") == [1, 2, 3]
    assert f"{STAGING.name}/data/" in run("tidy", warehouse.root)


def test_models_run_individually_and_load_can_be_rolled_back(run, warehouse):
    def get_existing_tables() -> set[str]:
        return {
            spec.name
            for spec in (STAGING, CORE, *STAR_TABLES)
            if warehouse.open(spec).exists()
        }

    append_rows(
        warehouse,
        RAW,
        [raw_trip(), raw_trip(load=LOAD_TIMESTAMPS[1], total_amount="99")],
    )
    with pytest.raises(MissingTableError):
        run("run", warehouse.root, STAGING.name, "star")
    with pytest.raises(SystemExit):
        run("run", warehouse.root, "cor")
    assert get_existing_tables() == set()

    run("run", warehouse.root, STAGING.name)
    assert get_existing_tables() == {STAGING.name}
    run("run", warehouse.root, "dim_vendor", CORE.name)
    assert get_existing_tables() == {STAGING.name, CORE.name, "dim_vendor"}

    output = run("withdraw", warehouse.root, "2016-04-15")
    assert "|99.00|restored|2016-03-1503:00:00|13.30|" in output
    assert "fact_trips" not in run("report", warehouse.root, "star_rebuild_audit")


def test_trained_models_are_saved_and_applied_to_new_trips(run, warehouse):
    append_rows(warehouse, CORE, [clean_trip(payment_type=code) for code in (1, 2)])
    run("train", warehouse.root, "--area", -69, -68, 38, 39)
    append_rows(warehouse, CORE, [clean_trip(vendor_id=7, payment_type=None)])
    append_rows(warehouse, RAW, [raw_trip(dropoff=None)])

    assert "\n|7|" in run("predict", warehouse.root, "anomalies")
    assert "\n|7|" in run("predict", warehouse.root, "cash")
    assert "10:20:00|" in run("predict", warehouse.root, "repairs")
    assert "|1|1|3|39.90|" in run("predict", warehouse.root, "zone-flows")
    assert "|2016-03-08|0|3.0|" in run("forecast", warehouse.root, "2016-03-08")


def test_stream_and_try_commands_require_only_parquet_files(run, warehouse, landing):
    export(landing, CORE, [clean_trip()])
    run("stream", warehouse.root, "demand", landing)
    assert warehouse.read(DEMAND).count() == 2
    assert "|2|VeriFoneInc.|" in run("try", landing, "dim_vendor")


def test_reports_are_registered_and_inputs_match_signatures():
    for name, report in REPORTS.items():
        assert name in QUERIES
        inspect.signature(report.compute).bind(*report.inputs)
