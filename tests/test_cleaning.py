"""Tests for type casting, repair rules, location filtering and deduplication."""

import random
import re
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from farelake.functions.times import PLACEHOLDER_TIMESTAMP
from farelake.models.parsing import MalformedValueError, parse_trips, get_malformed_rows
from farelake.models.repair import invalid_location_trips, passenger_fill, repair_trips
from farelake.models.staging import (
    clean_trips,
    get_latest_trips_with_malformed,
    latest_trips,
    version_history,
)
from farelake.quality.raw_audit import cast_failures
from farelake.schemas import CLEAN_TRIP, DROPOFF, PICKUP, RAW_TRIP
from tests.builders import (
    DROPOFF_TIME,
    LOAD_TIMESTAMPS,
    PICKUP_TIME,
    clean_trip,
    create_df,
    raw_trip,
)
from tests.comparison import assert_same_rows, get_physical_plan, values

# Synthetic edge-case and malformed numeric strings.
NUMERIC_EDGE_CASES = [
    *(
        "1.5",
        "-1.5",
        "2.345",
        "-2.345",
        ".85",
        "7.",
        " +02 ",
        "1.2500E+01",
        "5e-1",
        "0e99",
    ),
    *("2147483647.4", "2147483647.5", "-2147483648", "99999999.994", "99999999.995"),
    *("999.9999999999999994", "999.9999999999999995", "1e-99999999", "1e2147483647"),
    *("0." + "0" * 60 + "1e61", "0" * 50 + "7", "1" * 50),
    *(
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "1_0",
        "1 0",
        '"1"',
    ),
    *("\t1", "1\n", "\u00a01", "１", "١", "1,5", "$7.5"),
]


def parse_reference_decimal(text: str, scale: int, low, high) -> Decimal | None:
    if not re.fullmatch(r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *", text, re.ASCII):
        return None
    if Decimal(text).copy_abs() > 10**11:
        return None
    value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return value if low < value < high else None


@pytest.mark.parametrize(
    ("column", "scale", "low", "high"),
    [
        ("payment_type", 0, -(2**31) - 1, 2**31),
        ("fare_amount", 2, -(10**8), 10**8),
        ("pickup_latitude", 15, -1000, 1000),
    ],
)
def test_numbers_are_parsed_strictly_and_rounded_half_up(
    spark, column, scale, low, high
):
    rng = random.Random(scale)
    fuzz_inputs = (
        "".join(rng.choices("00159.eE+- ", k=rng.randint(1, 7))) for _ in range(3000)
    )
    expected = {
        text: parse_reference_decimal(text, scale, low, high)
        for text in (*NUMERIC_EDGE_CASES, *fuzz_inputs)
    }
    rows = (raw_trip(store_and_fwd_flag=text, **{column: text}) for text in expected)
    raw_df = create_df(spark, RAW_TRIP, rows).repartition(2)

    valid = {text: value for text, value in expected.items() if value is not None}
    assert (
        dict(parse_trips(raw_df).select("store_and_fwd_flag", column).collect())
        == valid
    )
    assert values(get_malformed_rows(raw_df), column) == sorted(
        expected.keys() - valid.keys()
    )
    assert values(cast_failures(raw_df), "raw_value") == sorted(
        expected.keys() - valid.keys()
    )


def test_strict_parsing_raises_on_malformed_values_but_allows_nulls(spark):
    assert (
        parse_trips(create_df(spark, RAW_TRIP, [raw_trip(), {}]), strict=True).count()
        == 2
    )
    with pytest.raises(MalformedValueError, match="N/A"):
        parse_trips(
            create_df(spark, RAW_TRIP, [raw_trip(), raw_trip(extra="N/A")]), strict=True
        )


def collect_repaired_trips(spark, rows, *columns, fill=None):
    return (
        repair_trips(parse_trips(create_df(spark, RAW_TRIP, rows)), fill)
        .select(*columns)
        .collect()
    )


def test_timestamps_are_imputed_from_original_values(spark):
    start = PICKUP_TIME
    end = DROPOFF_TIME
    minute = timedelta(minutes=1)
    cases = {
        (start, end, "3"): (start, end),
        (start, start, "3"): (start, start),
        (None, end, "3"): (end - 15 * minute, end),
        (end, start, "3"): (start - 15 * minute, start),
        (start, None, "3"): (start, start + 15 * minute),
        (start, None, "-2"): (start, start - 10 * minute),
        (start, None, "0"): (start, start),
        (start, None, "0.10"): (start, start),
        (start, None, "0.30"): (start, start + 2 * minute),
        (start, None, "12.30"): (start, start + 62 * minute),
        (end, start, None): (end, start),
        (None, end, None): (PLACEHOLDER_TIMESTAMP, end),
        (start, None, None): (start, PLACEHOLDER_TIMESTAMP),
        (None, None, "3"): (PLACEHOLDER_TIMESTAMP, PLACEHOLDER_TIMESTAMP),
    }
    rows = [
        raw_trip(pickup, dropoff, trip_distance=miles)
        for pickup, dropoff, miles in cases
    ]
    assert collect_repaired_trips(spark, rows, PICKUP, DROPOFF) == list(cases.values())


def test_zero_distance_is_recomputed_only_for_distinct_valid_points(spark):
    rows = [
        raw_trip(trip_distance="0.004"),
        raw_trip(trip_distance="0", dropoff_latitude="38.6"),
        raw_trip(trip_distance="0", dropoff_longitude="-68.40"),
        raw_trip(trip_distance="0", dropoff_latitude="0"),
        raw_trip(trip_distance="0", pickup_longitude=None),
        raw_trip(trip_distance=None),
    ]
    distances = [
        miles for (miles,) in collect_repaired_trips(spark, rows, "trip_distance")
    ]
    assert distances == [pytest.approx(3.7613, abs=1e-4), 0, 0, 0, 0, -1]


@pytest.mark.parametrize("fill", [1.7, None])
def test_null_vendor_gets_default_and_only_zero_passenger_counts_are_imputed(
    spark, fill
):
    rows = [raw_trip(vendorid=code, passenger_count=code) for code in (None, "0", "-1")]
    actual = collect_repaired_trips(
        spark, rows, "vendor_id", "passenger_count", fill=fill
    )
    assert actual == [(1, None), (0, fill), (-1, -1)]


@pytest.mark.parametrize(
    ("counts", "fill"),
    [([1.0, 1.0, 1.0, 2.0, 0.0, -5.0, None], 1.3), ([0.0, None], None)],
)
def test_passenger_fill_is_rounded_mean_of_positive_counts(spark, counts, fill):
    history_df = create_df(
        spark, CLEAN_TRIP, (clean_trip(passenger_count=count) for count in counts)
    )
    assert passenger_fill(history_df) == fill


def test_location_is_invalid_only_if_both_coordinates_are_invalid(spark):
    no_pickup = {"pickup_longitude": "0.000", "pickup_latitude": None}
    no_dropoff = {"dropoff_longitude": "0", "dropoff_latitude": "1e-20"}
    cases = [{"pickup_longitude": None}, no_pickup, no_dropoff, no_pickup | no_dropoff]
    raw_df = create_df(spark, RAW_TRIP, (raw_trip(**overrides) for overrides in cases))
    invalid_df = invalid_location_trips(parse_trips(raw_df))
    assert values(invalid_df, "reason") == ["both", "dropoff", "pickup"]
    assert_same_rows(
        clean_trips(raw_df).collect(), [clean_trip(pickup_longitude=None).values()]
    )


def test_deduplication_keeps_latest_version_and_breaks_ties_by_column_order(spark):
    superseded = [
        clean_trip(vendor_id=1, load=LOAD_TIMESTAMPS[0], fare_amount="1"),
        clean_trip(vendor_id=2, load=LOAD_TIMESTAMPS[5]),
        clean_trip(vendor_id=3, passenger_count=None, fare_amount="1"),
        clean_trip(pickup_latitude=None, store_and_fwd_flag="n"),
    ]
    expected = [
        clean_trip(vendor_id=1, load=LOAD_TIMESTAMPS[1]),
        clean_trip(vendor_id=2, load=None),
        clean_trip(vendor_id=3, passenger_count=6.0),
        clean_trip(pickup_latitude=None, store_and_fwd_flag="Y"),
    ]
    for rows in (superseded + expected, expected * 2 + superseded):
        latest_df = latest_trips(create_df(spark, CLEAN_TRIP, rows))
        assert_same_rows(latest_df.collect(), (trip.values() for trip in expected))


def test_reverting_to_earlier_values_starts_a_new_version(spark):
    tips = ["1", "1.00", "2", "1", "1", "1"]
    rows = [
        raw_trip(load=load_time, tip_amount=tip)
        for load_time, tip in zip(LOAD_TIMESTAMPS, tips, strict=True)
    ]
    history_df = version_history(
        create_df(spark, RAW_TRIP, [*rows, *rows, raw_trip(load=None)])
    )
    assert sorted(
        history_df.select("version", "valid_from", "valid_to", "deliveries").collect()
    ) == [
        (1, LOAD_TIMESTAMPS[0], LOAD_TIMESTAMPS[2], 2),
        (2, LOAD_TIMESTAMPS[2], LOAD_TIMESTAMPS[3], 1),
        (3, LOAD_TIMESTAMPS[3], None, 3),
    ]


def test_staging_parses_once_and_reduces_hot_keys_before_single_shuffle(
    spark, messy_dir
):
    raw_df = spark.read.parquet(str(messy_dir / "raw_trips.parquet"))
    plan = get_physical_plan(get_latest_trips_with_malformed(raw_df))
    assert plan.count("ReadSchema") == 1
    assert plan.count(") Exchange") == 1
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert plan.count("NOT RLIKE(pickup_longitude") == 1
