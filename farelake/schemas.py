"""Schemas and column groups for the trip tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)
DEGREES = DecimalType(18, 15)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
LOAD_TIME = "created_timestamp"

PICKUP_POINT = ("pickup_longitude", "pickup_latitude")
DROPOFF_POINT = ("dropoff_longitude", "dropoff_latitude")
COORDINATES = PICKUP_POINT + DROPOFF_POINT
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)
AMOUNTS = (*CHARGES, "total_amount")

# Meters send no trip ID, so the natural key is the vendor, pickup time and pickup location.
TRIP_KEY = ("vendor_id", PICKUP, *PICKUP_POINT)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_TRIP = schema(
    vendorid=TEXT,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=TEXT,
    trip_distance=TEXT,
    pickup_longitude=TEXT,
    pickup_latitude=TEXT,
    ratecodeid=TEXT,
    store_and_fwd_flag=TEXT,
    dropoff_longitude=TEXT,
    dropoff_latitude=TEXT,
    payment_type=TEXT,
    **dict.fromkeys(AMOUNTS, TEXT),
    created_timestamp=TIMESTAMP,
)

CLEAN_TRIP = schema(
    vendor_id=INT,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    trip_distance=DOUBLE,
    passenger_count=DOUBLE,
    **dict.fromkeys(COORDINATES, DEGREES),
    ratecode_id=INT,
    store_and_fwd_flag=TEXT,
    payment_type=INT,
    **dict.fromkeys(AMOUNTS, MONEY),
    created_timestamp=TIMESTAMP,
)

LANDING_FILE = schema(
    file_id=LONG, filename=TEXT, modified_at=TIMESTAMP, checksum=TEXT, header=TEXT
)

LANDING_LINE = schema(file_id=LONG, line_no=LONG, line=TEXT)

REJECTED_LINE = schema(
    filename=TEXT, line_no=LONG, line=TEXT, reason=TEXT, batch_id=LONG
)

LOAD_ATTEMPT = schema(
    filename=TEXT,
    load_time=TIMESTAMP,
    batch_id=LONG,
    row_count=LONG,
    reject_count=LONG,
    table_name=TEXT,
    status=TEXT,
    checksum=TEXT,
)

DIM_DATE = schema(
    date_id=INT,
    date=DATE,
    year=INT,
    month=INT,
    week=INT,
    day=INT,
    week_start_date=DATE,
    week_end_date=DATE,
    updated_ts=TIMESTAMP,
)

DIM_LOCATION = schema(
    location_id=TEXT, **dict.fromkeys(COORDINATES, DEGREES), updated_ts=TIMESTAMP
)

DIM_PAYMENT_TYPE = schema(
    payment_type_id=INT, payment_type_name=TEXT, updated_ts=TIMESTAMP
)

DIM_VENDOR = schema(vendor_id=INT, vendor_name=TEXT, updated_ts=TIMESTAMP)

FACT_TRIP = schema(
    trip_id=TEXT,
    vendor_id=INT,
    payment_type_id=INT,
    date_id=INT,
    location_id=TEXT,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecode_id=INT,
    store_and_fwd_flag=TEXT,
    **dict.fromkeys(AMOUNTS, MONEY),
    trip_duration_minutes=LONG,
    trip_speed_mph=DOUBLE,
    updated_ts=TIMESTAMP,
)

WEEKLY_GROWTH = schema(
    year_num=INT,
    month_num=INT,
    week_num=INT,
    week_start_date=DATE,
    week_end_date=DATE,
    total_trips=LONG,
    wow_growth_rate=DOUBLE,
)

CHECK_OUTCOME = schema(
    table_name=TEXT, check_name=TEXT, column_name=TEXT, failures=LONG, passed=BOOLEAN
)

LOAD_METRICS = schema(
    created_timestamp=TIMESTAMP,
    row_count=LONG,
    null_vendor=LONG,
    missing_time=LONG,
    reversed_time=LONG,
    late_trips=LONG,
    future_trips=LONG,
)

DEMAND_WINDOW = schema(
    window_start=TIMESTAMP, cell_x=INT, cell_y=INT, trips=LONG, revenue=MONEY_SUM
)

PICKUP_SESSION = schema(
    **dict.fromkeys(PICKUP_POINT, DEGREES),
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    trips=LONG,
    revenue=MONEY_SUM,
)

VENDOR_RUN = schema(
    vendor_id=INT, first_time=TIMESTAMP, last_time=TIMESTAMP, next_time=TIMESTAMP
)
