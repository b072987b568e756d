"""From the raw table's text to typed trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import pushdown_barrier
from farelake.functions.numbers import is_printable_ascii, to_number
from farelake.schemas import AMOUNTS, CLEAN_TRIP, COORDINATES

# The raw text columns that hold numbers, with the type each is read as.
NUMERIC_COLUMNS = {
    **dict.fromkeys(
        ("vendorid", "passenger_count", "ratecodeid", "payment_type"), "int"
    ),
    **dict.fromkeys(("trip_distance", *AMOUNTS), "decimal(10,2)"),
    **dict.fromkeys(COORDINATES, "decimal(18,15)"),
}

_RAW_COLUMN_NAMES = {"vendor_id": "vendorid", "ratecode_id": "ratecodeid"}


class MalformedValueError(ValueError):
    """A raw row has a number that cannot be read."""


def parsed_column_name(name: str) -> str:
    """The column in which `read_numbers` has the value of a raw column."""
    return f"{name}_value" if name in NUMERIC_COLUMNS else name


def parse_numeric_columns(raw: DataFrame) -> DataFrame:
    """Every raw row with the `value_of` each numeric text, and whether it is `readable`.

    It is if each of those texts is null, or a number that fits its type after rounding. What the
    casts cannot tell is tested on the row's texts strung together, which takes one pattern match
    instead of sixteen.
    """
    texts = F.col("texts")
    values = {
        parsed_column_name(name): to_number(name, kind, "has_exponent")
        for name, kind in NUMERIC_COLUMNS.items()
    }
    survived = (
        f"isnull({name}) = isnull({parsed_column_name(name)})"
        for name in NUMERIC_COLUMNS
    )
    readable = F.expr(" AND ".join(survived)) & is_printable_ascii(texts)
    return (
        raw.withColumn("texts", F.concat_ws("", *NUMERIC_COLUMNS))
        .withColumn("has_exponent", texts.contains("E") | texts.contains("e"))
        .withColumns(values)
        .withColumn("readable", pushdown_barrier(readable))
    )


def parse_numeric_columns_unchecked(raw: DataFrame) -> DataFrame:
    """The values of `read_numbers` alone, so that columns which go unused are not even read."""
    values = {
        parsed_column_name(name): to_number(
            name, kind, f"(contains({name}, 'E') OR contains({name}, 'e'))"
        )
        for name, kind in NUMERIC_COLUMNS.items()
    }
    return raw.withColumns(values)


def select_typed_columns(numbers: DataFrame, *keep: str) -> DataFrame:
    """The rows of `read_numbers` as typed trips, followed by the columns named in `keep`."""
    typed = (
        f"{parsed_column_name(_RAW_COLUMN_NAMES.get(name, name))} AS {name}"
        for name in CLEAN_TRIP.names
    )
    return numbers.selectExpr(*typed, *keep)


def get_malformed_rows(raw: DataFrame) -> DataFrame:
    """The raw rows that typing leaves out, unchanged."""
    return parse_numeric_columns(raw).where(~F.col("readable")).selectExpr(*raw.columns)


def raise_if_malformed(unreadable: DataFrame) -> None:
    """Raise UnreadableValueError, with an example, if there are any of these rows."""
    if row := unreadable.first():
        raise MalformedValueError(f"raw row with an unreadable number: {row.asDict()}")


def parse_trips(raw: DataFrame, *, strict: bool = False) -> DataFrame:
    """The readable raw rows with their numbers converted.

    A row with junk is left out rather than given a null, because the repair rules would take
    that null for a missing value and estimate it. With `strict`, junk raises
    UnreadableValueError instead.
    """
    if strict:
        raise_if_malformed(get_malformed_rows(raw))
    return select_typed_columns(parse_numeric_columns(raw).where("readable"))
