"""Generate small, low-cardinality tables with frequent ties, duplicate keys and boundary cases.

All data is synthetic, including the malformed numbers and lines.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from farelake.functions.times import PLACEHOLDER_TIMESTAMP
from farelake.schemas import COORDINATES
from farelake.sources import catalog
from farelake.sources.exports import RUN_TIME
from tests.builders import (
    CSV_COLUMNS,
    LOAD_TIMESTAMPS,
    clean_trip,
    format_csv_line,
    export,
    raw_trip,
)

# Cover year end, a leap day and both DST transitions in the test time zone.
_START_TIMES = [
    datetime(2015, 11, 1, 1, 29, 50),
    datetime(2015, 12, 31, 23, 30),
    datetime(2016, 2, 29, 23, 59, 50),
    datetime(2016, 3, 13, 1, 59, 50),
]
_START_OFFSET_SECONDS = [
    0,
    0,
    0.0004,
    0.5,
    10,
    20,
    30.000001,
    1800,
    3599.999999,
    21600,
    43200.5,
    7 * 86400,
]
_DURATION_SECONDS = [-600, 0, 59, 60, 600, 605, 611, 900, 10800, 10801, 3 * 86400]
_LONGITUDES = ["-68.4"] * 8 + [
    "-68.402",
    "-68.41",
    "-68.421000000000001",
    "38.6",
    "0",
    None,
]
_LATITUDES = ["38.6"] * 8 + ["38.602", "38.61", "38.63", "0.000000000000001", "0", None]
_FARES = ["10"] * 6 + ["10.01", "9.5", "52", "0", "-10", "99999999.99", None]
_MALFORMED_VALUES = [
    "N/A",
    "",
    "NaN",
    "12,5",
    "$7",
    "\t1",
    "１",
    "1e10",
    "-2147483649",
    "x" * 3000,
]


def generate_messy_clean_trips(
    count: int, seed: int, load_timestamps: list[datetime]
) -> list[dict]:
    """Generate clean trips where a third share one trip key and every tenth row is duplicated."""
    choice = random.Random(seed).choice
    trips = [
        clean_trip(
            **_generate_route_fields(
                choice, missing_time=PLACEHOLDER_TIMESTAMP, is_stuck=index % 3 == 0
            ),
            load=choice(load_timestamps),
            vendor_id=2 if index % 3 == 0 else choice([1, 2, 2, 3]),
            trip_distance=choice(
                [0.0, 0.1, 2.345, 3.0, 3.0, 3.0, 3.5, 12.34, -1.0, 250.0]
            ),
            passenger_count=choice([1.0, 1.0, 1.7, 6.0, -1.0, 10.0, None]),
            ratecode_id=choice([1, 1, 1, 2, None]),
            payment_type=choice([1, 2, 5, 6, None]),
            **_generate_payment_fields(choice),
        )
        for index in range(count)
    ]
    return trips + trips[::10]


def generate_messy_raw_trips(
    count: int, seed: int, load_timestamps: list[datetime | None]
) -> list[dict]:
    """Generate raw trips with inconsistent formatting and some malformed values.

    Trip keys follow the same pattern as in `generate_messy_clean_trips`.
    """
    choice = random.Random(seed).choice
    trips = [
        raw_trip(
            **_generate_route_fields(
                choice, missing_time=None, is_stuck=index % 3 == 0
            ),
            load=choice(load_timestamps),
            vendorid=(
                "2" if index % 3 == 0 else choice(["1", "02", " 2 ", "1.5", "3", None])
            ),
            trip_distance=choice(
                ["0", "0.10", ".3", "2.345", "3", "3.", "0.3E+01", "-2", None]
            ),
            passenger_count=choice(["0", "0", "1", "+2", "3", "9", "-1", None]),
            payment_type=choice(["1", "2", "6", None]),
            **_generate_payment_fields(choice),
        )
        for index in range(count)
    ]
    for trip in trips[::13]:
        trip[choice(["vendorid", "fare_amount", "dropoff_latitude"])] = choice(
            _MALFORMED_VALUES
        )
    return [*trips, *trips[::10], {}]


def export_messy_tables(output_dir: Path) -> Path:
    """Generate and export all six test tables."""
    files, lines = _generate_landing_records()
    export(
        output_dir,
        catalog.CORE,
        generate_messy_clean_trips(600, 1, LOAD_TIMESTAMPS[:2]),
    )
    export(
        output_dir,
        catalog.STAGING,
        generate_messy_clean_trips(300, 2, LOAD_TIMESTAMPS[:4]),
    )
    export(
        output_dir,
        catalog.RAW,
        generate_messy_raw_trips(600, 3, [*LOAD_TIMESTAMPS[2:], None]),
    )
    export(output_dir, catalog.LANDING_FILES, files)
    export(output_dir, catalog.LANDING_LINES, lines)
    return export(output_dir, catalog.LOAD_HISTORY, _generate_load_history(files))


def _generate_route_fields(
    choice, missing_time: datetime | None, is_stuck: bool
) -> dict:
    pickup = (
        _START_TIMES[2]
        if is_stuck
        else choice(_START_TIMES) + timedelta(seconds=choice(_START_OFFSET_SECONDS))
    )
    dropoff = choice(
        [pickup + timedelta(seconds=choice(_DURATION_SECONDS))] * 9 + [missing_time]
    )
    coordinates = dict(
        zip(COORDINATES, map(choice, [_LONGITUDES, _LATITUDES] * 2), strict=True)
    )
    if is_stuck:
        fixed_location = {
            "pickup_longitude": _LONGITUDES[0],
            "pickup_latitude": _LATITUDES[0],
        }
        return coordinates | fixed_location | {"pickup": pickup, "dropoff": dropoff}
    return coordinates | {
        "pickup": choice([pickup] * 9 + [missing_time]),
        "dropoff": dropoff,
    }


def _generate_payment_fields(choice) -> dict:
    return {
        "store_and_fwd_flag": choice(["N", "N", "Y", "n", "", "é", None]),
        "fare_amount": choice(_FARES),
        "tip_amount": choice(["2", "2", "0", "-1", None]),
        "total_amount": choice(["13.3", "13.3", "13.31", "-13.3", None]),
    }


def _generate_landing_records() -> tuple[list[dict], list[dict]]:
    columns_by_file = {
        "plain.csv": CSV_COLUMNS,
        "by day/reversed [1].csv": CSV_COLUMNS[::-1],
        "stamped.csv": [*CSV_COLUMNS, "created_timestamp"],
        "repeated.csv": [*CSV_COLUMNS[:8], "vendorid", "vendorid", "dropoff_latitude"],
        "UPPER.CSV": CSV_COLUMNS,
        "old.csv.bak": CSV_COLUMNS,
    }
    trips = generate_messy_raw_trips(30, 4, [LOAD_TIMESTAMPS[-1], None])[:-1]
    lines_by_file = {
        name: [format_csv_line(trip, columns) for trip in trips]
        for name, columns in columns_by_file.items()
    }
    headers = {
        name: "\ufeff" + " , ".join(columns).title()
        for name, columns in columns_by_file.items()
    }
    headers |= {
        "semicolons.csv": "a;b",
        "blank.csv": "",
        "headless.csv": None,
        "empty.csv": None,
    }
    malformed_lines = [
        "",
        "x",
        ",".join(CSV_COLUMNS),
        format_csv_line(raw_trip(pickup="2016-02-30 10:00:00")),
    ]
    files = []
    lines = [{"file_id": -1, "line_no": 2, "line": "of no file"}]
    for file_id, (name, header) in enumerate(headers.items()):
        modified_at = RUN_TIME - timedelta(days=file_id % 4)
        metadata = {"modified_at": modified_at, "checksum": "present", "header": header}
        files.append({"file_id": file_id, "filename": name, **metadata})
        data_lines = (
            [] if name == "empty.csv" else malformed_lines + lines_by_file.get(name, [])
        )
        lines += [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for line_no, line in enumerate(data_lines, 2)
        ]
    return files, lines


def _generate_load_history(files: list[dict]) -> list[dict]:
    choice = random.Random(5).choice
    attempts = [
        {
            "filename": choice(
                [choice(files)["filename"], choice(files)["filename"], "Plain.csv"]
            ),
            "load_time": RUN_TIME - timedelta(days=choice([-1, 0, 3, 7, 7.001])),
            "batch_id": batch_id,
            "table_name": choice(["raw_trips", "raw_trips", "RAW_TRIPS"]),
            "status": choice(["loaded", "with_rejects", "failed"]),
            "checksum": choice(["present", "earlier", None]),
        }
        for batch_id in range(20)
    ]
    return attempts + attempts[:3]
