"""Tests for column functions against expected values computed in plain Python."""

import hashlib
import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farelake.functions import geo, keys, labels, numbers, times
from farelake.models.fact import speed_mph
from farelake.schemas import CLEAN_TRIP, PICKUP_POINT
from tests.builders import clean_trip, create_df


def evaluate(spark, column, *trips):
    return [
        row[0] for row in create_df(spark, CLEAN_TRIP, trips).select(column).collect()
    ]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize("ansi", [True, False])
def test_trip_id_hashes_plain_decimals_and_truncated_milliseconds(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    dst_gap_timestamp = datetime(2016, 3, 13, 2, 30, 0, 120999)
    assert evaluate(
        spark,
        keys.trip_id(),
        clean_trip(),
        clean_trip(pickup=dst_gap_timestamp, pickup_longitude="0"),
        clean_trip(pickup_latitude=None),
    ) == [
        md5("2|2016-03-01 10:00:00.000|-68.400000000000000|38.600000000000000"),
        md5("2|2016-03-13 02:30:00.120|0.000000000000000|38.600000000000000"),
        None,
    ]


def test_location_id_requires_all_four_coordinates(spark):
    hash_input = (
        "-68.400000000000000|38.600000000000000|-68.420000000000000|38.630000000000000"
    )
    trips = (clean_trip(), clean_trip(dropoff_latitude=None))
    assert evaluate(spark, keys.location_id(), *trips) == [md5(hash_input), None]


def test_date_functions_follow_iso_calendar_at_year_boundaries(spark):
    year_starts = [date(year, 1, 1) for year in (1900, 2015, 2016, 2019, 2021)]
    days = [
        start + timedelta(offset) for start in year_starts for offset in range(-5, 6)
    ]
    date_fns = (
        times.date_key,
        times.iso_year,
        times.week_start,
        times.week_end,
        times.month_text,
    )
    result_df = spark.createDataFrame(zip(days), "day date").select(
        *(fn("day") for fn in date_fns)
    )
    assert result_df.collect() == [
        (
            int(f"{day:%Y%m%d}"),
            day.isocalendar().year,
            day - timedelta(day.weekday()),
            day + timedelta(6 - day.weekday()),
            f"{day:%Y-%m}",
        )
        for day in days
    ]


def test_minute_boundaries_are_counted_in_wall_clock_time(spark):
    cases = {
        (datetime(2016, 3, 1, 10, 0, 59), datetime(2016, 3, 1, 10, 1)): 1,
        (datetime(2016, 3, 1, 10, 0), datetime(2016, 3, 1, 10, 0, 59, 999999)): 0,
        (datetime(2016, 3, 1, 10, 1), datetime(2016, 3, 1, 10, 0, 59)): -1,
        (datetime(2016, 3, 13, 1, 30), datetime(2016, 3, 13, 3, 30)): 120,
        (times.PLACEHOLDER_TIMESTAMP, datetime(1900, 1, 2, 0, 0, 30)): 1440,
    }
    trips = [clean_trip(*timestamps) for timestamps in cases]
    assert evaluate(spark, times.count_minute_boundaries(), *trips) == list(
        cases.values()
    )


def test_speed_uses_six_decimal_hours_and_rounds_half_away_from_zero(spark):
    cases = {(12.34, 1): 740.39, (1.005, 60): 1.01, (-1.005, 60): -1.01, (3.0, 0): None}
    df = spark.createDataFrame(list(cases), "miles double, minutes long")
    assert [row[0] for row in df.select(speed_mph("miles", "minutes")).collect()] == [
        *cases.values()
    ]


def test_growth_rate_rounds_twice_and_is_null_for_zero_or_null_baseline(spark):
    cases = {
        (3, 2): 50.0,
        (1, 3): -66.67,
        (10_000_496, 10_000_000): 0.01,
        (19_999, 20_000): -0.01,
        (5, 0): None,
        (5, None): None,
    }
    df = spark.createDataFrame(list(cases), "now long, before long")
    rates = df.select(numbers.growth_rate("now", "before")).collect()
    assert [rate for (rate,) in rates] == list(cases.values())


def test_great_circle_distance_ranges_from_zero_to_half_circumference(spark):
    origin = {"pickup_longitude": "0", "pickup_latitude": "0", "dropoff_latitude": "0"}
    trips = [
        clean_trip(**origin, dropoff_longitude=lon) for lon in ("0", "90", "180", None)
    ]
    half_circumference = math.pi * geo.EARTH_DIAMETER_KM / 2
    expected = [
        0,
        pytest.approx(half_circumference / 2),
        pytest.approx(half_circumference),
        None,
    ]
    assert evaluate(spark, geo.great_circle_km(), *trips) == expected


def test_grid_cells_floor_exactly_and_round_trip_through_ids(spark):
    points = [("-68.421", "38.6"), ("-68.42", "38.599999999999999"), ("0.29", "-0.001")]
    trips = [
        clean_trip(pickup_longitude=lon, pickup_latitude=lat) for lon, lat in points
    ]
    cell = F.struct(*geo.cell_columns(geo.cell_id(*geo.grid_cell(PICKUP_POINT, 100))))
    assert evaluate(spark, cell, *trips) == [(-6843, 3860), (-6842, 3859), (29, -1)]


def test_unmapped_and_null_codes_get_default_labels(spark):
    trips = [clean_trip(vendor_id=code, payment_type=code) for code in (2, 5, 9, None)]
    names = F.struct(labels.vendor_name(), labels.payment_type_name())
    assert evaluate(spark, names, *trips) == [
        ("VeriFone Inc.", "Cash"),
        ("Unknown", "Unknown"),
        ("Unknown", "Other"),
        ("Unknown", "Other"),
    ]
