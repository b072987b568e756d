"""Builders for small test inputs. All trip data is synthetic."""

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from farelake.schemas import CLEAN_TRIP, RAW_TRIP
from farelake.sources.table import TableSpec
from farelake.sources.warehouse import Warehouse

PICKUP_TIME = datetime(2016, 3, 1, 10)
DROPOFF_TIME = datetime(2016, 3, 1, 10, 20)
LOAD_TIMESTAMPS = [datetime(2016, month, 15, 3) for month in range(3, 9)]

CSV_COLUMNS = RAW_TRIP.names[:-1]

_RAW_TRIP_DEFAULTS = {
    "pickup_longitude": "-68.4",
    "pickup_latitude": "38.6",
    "dropoff_longitude": "-68.42",
    "dropoff_latitude": "38.63",
    "store_and_fwd_flag": "N",
    "fare_amount": "10",
    "extra": "0.5",
    "mta_tax": "0.5",
    "tip_amount": "2",
    "tolls_amount": "0",
    "improvement_surcharge": "0.3",
    "total_amount": "13.3",
}


def raw_trip(
    pickup=PICKUP_TIME, dropoff=DROPOFF_TIME, load=LOAD_TIMESTAMPS[0], **changes
) -> dict:
    """Build a valid raw trip row, with `changes` overriding the defaults."""
    codes = dict.fromkeys(("passenger_count", "ratecodeid", "payment_type"), "1")
    raw_fields = {"vendorid": "2", "trip_distance": "3", **codes}
    return (
        _RAW_TRIP_DEFAULTS
        | _build_timestamp_fields(pickup, dropoff, load)
        | raw_fields
        | changes
    )


def clean_trip(
    pickup=PICKUP_TIME, dropoff=DROPOFF_TIME, load=LOAD_TIMESTAMPS[0], **changes
) -> dict:
    """Build the cleaned form of `raw_trip` with `changes` applied. Decimals may be strings."""
    typed_fields = {"vendor_id": 2, "trip_distance": 3.0, "passenger_count": 1.0}
    trip = (
        _RAW_TRIP_DEFAULTS
        | _build_timestamp_fields(pickup, dropoff, load)
        | typed_fields
        | {"ratecode_id": 1, "payment_type": 1}
    )
    trip |= changes
    for field in CLEAN_TRIP:
        if isinstance(field.dataType, DecimalType) and trip[field.name] is not None:
            trip[field.name] = Decimal(trip[field.name])
    return {name: trip[name] for name in CLEAN_TRIP.names}


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_rows(warehouse: Warehouse, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Append rows to a stored table."""
    warehouse.open(spec).append(
        create_df(warehouse.spark, spec.stored_schema, rows).coalesce(1)
    )


def export(
    folder: Path, spec: TableSpec, rows: Iterable[dict], name: str | None = None
) -> Path:
    """Write rows to one Parquet file, named after the table by default, and return the folder."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(spec.schema, rows), folder / f"{name or spec.name}.parquet"
    )
    return folder


def read_exported_rows(folder: Path, spec: TableSpec) -> list[dict]:
    """Read the rows of a table's Parquet export."""
    return pq.read_table(folder / f"{spec.name}.parquet").to_pylist()


def format_csv_line(trip: dict, columns: Iterable[str] = tuple(CSV_COLUMNS)) -> str:
    """Format a raw row as a CSV line for a landing file."""
    return ",".join("" if trip[name] is None else str(trip[name]) for name in columns)


def write_landing_csv(
    path: Path, *lines: dict | str, header: str = ",".join(CSV_COLUMNS)
) -> None:
    """Write a landing CSV file from raw rows and preformatted lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    csv_lines = (
        line if isinstance(line, str) else format_csv_line(line)
        for line in (header, *lines)
    )
    path.write_text("".join(f"{text}\n" for text in csv_lines), encoding="utf-8")


def _build_timestamp_fields(pickup, dropoff, load) -> dict:
    return {
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "created_timestamp": load,
    }


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
