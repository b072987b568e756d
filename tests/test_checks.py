"""Tests for each data quality check on valid, invalid and null rows, and for load-level audits."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelake.quality import checks
from farelake.quality.drift import load_drift
from farelake.quality.suite import SUITE
from farelake.schemas import CLEAN_TRIP, LOAD_TIME
from tests.builders import LOAD_TIMESTAMPS, clean_trip, create_df

# Expected failure count for each check on the `bad` table below.
EXPECTED_FAILURE_COUNTS = {
    checks.not_null("bad", "a"): 2,
    checks.non_zero("bad", "a"): 3,
    checks.between("bad", "a", 1, 9): 4,
    checks.expression_is_true("bad", "in order", "a <= b"): 1,
    checks.pickup_before_dropoff("bad", "a", "b"): 3,
    checks.accepted_values("bad", "word", ["it's", "a\\b"]): 2,
    checks.unique("bad", "a"): 1,
    checks.unique_combination("bad", ["a", "b"]): 2,
    checks.relationships("bad", "a", "parent", "id"): 4,
}


def failures(spark, rows) -> dict:
    tables = {
        "bad": spark.createDataFrame(rows, "a int, b int, word string"),
        "parent": spark.createDataFrame([(1,), (1,), (9,), (None,)], "id int"),
    }
    report = checks.run_checks(tables, EXPECTED_FAILURE_COUNTS).collect()
    assert all(row.passed == (row.failures == 0) for row in report)
    return {row.check_name: row.failures for row in report}


def test_failure_counts_and_null_handling_for_each_check_type(spark):
    rows = [
        (0, 0, "x"),
        (0, 0, "x"),
        (0, 1, ""),
        (10, 5, "it's"),
        *[(None, 1, None)] * 2,
    ]
    assert failures(spark, rows) == {
        check.name: count for check, count in EXPECTED_FAILURE_COUNTS.items()
    }


@pytest.mark.parametrize("rows", [[(1, 2, "it's"), (9, 10, "a\\b")], []])
def test_valid_and_empty_tables_pass_all_checks(spark, rows):
    assert failures(spark, rows) == {check.name: 0 for check in EXPECTED_FAILURE_COUNTS}


def test_misconfigured_check_fails_without_affecting_others(spark):
    check_definitions = [
        checks.non_zero("numbers", "id"),
        checks.not_null("numbers", "typo"),
        checks.expression_is_true("numbers", "unfinished", "id >"),
        checks.unique("typo", "id"),
        checks.unique("numbers", "id"),
    ]
    report_df = checks.run_checks(
        {"numbers": spark.range(3)}, check_definitions
    ).select("failures", "passed")
    assert report_df.collect() == [(1, False), *[(None, False)] * 3, (0, True)]


def test_row_level_checks_share_one_table_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: rows_read.add(1) or value, "long"
    ).asNondeterministic()
    tables = {
        "numbers": spark.range(10, numPartitions=1).select(
            counting_udf("id").alias("id")
        )
    }
    checks.run_checks(
        tables, [checks.not_null("numbers", "id"), checks.non_zero("numbers", "id")]
    )
    assert rows_read.value == 10


def test_checks_can_be_declared_in_json():
    check_config = {
        "kind": "between",
        "table": "trips",
        "column": "extra",
        "low": 0,
        "high": 5,
    }
    assert checks.checks_from_json(json.dumps([check_config])) == [
        checks.between("trips", "extra", 0, 5)
    ]
    with pytest.raises(ValueError, match="unknown kind"):
        checks.checks_from_json(json.dumps([check_config | {"kind": "betwixt"}]))


def test_suite_has_expected_check_counts():
    assert len({(check.table, check.label) for check in SUITE}) == 87
    assert Counter(check.name for check in SUITE) == {
        "not_null": 62,
        "non_zero": 8,
        "relationships": 5,
        "unique": 4,
        "accepted_values": 2,
        "between": 2,
        "time_order": 2,
        "unique_combination": 2,
    }


def test_drift_flags_only_load_with_distances_in_kilometres(spark):
    scale_factors = dict(zip(LOAD_TIMESTAMPS[:3], (1, 1, 1.609), strict=True))
    trips = [
        clean_trip(load=load_time, trip_distance=miles * factor)
        for load_time, factor in scale_factors.items()
        for miles in (1.0, 3.0, 5.0, 7.0)
    ]
    drift_df = load_drift(create_df(spark, CLEAN_TRIP, trips)).where("drift > 0")
    actual = drift_df.select(LOAD_TIME, "measure", "drift").collect()
    assert actual == [(LOAD_TIMESTAMPS[2], "trip_distance", 0.5)]
