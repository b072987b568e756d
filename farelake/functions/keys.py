"""Hash-based surrogate keys for trips and locations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, all_not_null
from farelake.functions.times import millisecond_parts, format_timestamp_millis
from farelake.schemas import COORDINATES, PICKUP, TRIP_KEY


def trip_id() -> Column:
    """Return the MD5 hash of the trip key, or null if any key column is null.

    The pickup timestamp is truncated to milliseconds before hashing.
    """
    return _hashed_id(TRIP_KEY)


def trip_id_parts() -> list[ColumnOrName]:
    """Return the components of `trip_id`, for comparing trips without computing the hash."""
    return [*(name for name in TRIP_KEY if name != PICKUP), *millisecond_parts(PICKUP)]


def location_id() -> Column:
    """Return the MD5 hash of the pickup and drop-off coordinates, or null if any is null."""
    return _hashed_id(COORDINATES)


def _hashed_id(key_columns: tuple[str, ...]) -> Column:
    # Unlike cast, try_cast never formats a decimal in scientific notation, even with ANSI mode off.
    parts = [
        (
            format_timestamp_millis(name)
            if name == PICKUP
            else F.col(name).try_cast("string")
        )
        for name in key_columns
    ]
    return F.when(all_not_null(*key_columns), F.md5(F.concat_ws("|", *parts)))
