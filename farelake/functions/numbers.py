"""Strict parsing of numeric strings, and rounding that is robust to floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, as_column

# Matches an optional sign, ASCII digits with at most one decimal point, and an optional exponent.
# Leading and trailing spaces are allowed.
NUMBER_PATTERN = r"^ *+[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+ *+\z"

# Extreme exponents break the decimal cast: it rejects '0e99' as too large, takes minutes on
# '1e-99999999' and crashes on '1e2147483647'. Such values are either zero or overflow every type.
_ZERO_OR_UNDERFLOW_PATTERN = (
    r"^ *+[-+]?(?=\.?\d)(?:0*+\.?0*+[eE][-+]?\d++|\d*+\.?\d*+[eE]-0*+\d{5,}+) *+\z"
)
_LONG_EXPONENT_PATTERN = r"[eE][-+]?0*+\d{5}"


def to_number(name: str, data_type: str, may_have_exponent: str = "true") -> Column:
    """Parse a string column as an 'int' or a decimal, returning null on failure.

    Values are rounded half away from zero. The cast ignores tabs and accepts non-ASCII digits, so
    combine it with `is_printable_ascii`. The regex check for extreme exponents is skipped for rows
    where the SQL predicate `may_have_exponent` is false.
    """
    sanitized_sql = f"""
        CASE WHEN NOT {may_have_exponent} THEN `{name}`
            WHEN `{name}` RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}' THEN '0'
            WHEN `{name}` NOT RLIKE r'{_LONG_EXPONENT_PATTERN}' THEN `{name}`
        END"""
    if data_type == "int":
        # Fast path: most codes are a single digit and can skip the slow decimal cast.
        rounded_sql = f"try_cast(try_cast({sanitized_sql} AS DECIMAL(10, 0)) AS INT)"
        return F.expr(
            f"IF(octet_length(`{name}`) = 1, try_cast(`{name}` AS INT), {rounded_sql})"
        )
    return F.expr(f"try_cast({sanitized_sql} AS {data_type})")


def is_printable_ascii(text: ColumnOrName) -> Column:
    """Return true if the string contains only printable ASCII characters."""
    return as_column(text).rlike(r"^[ -~]*\z")


def round_half_away(value: ColumnOrName, decimals: int) -> Column:
    """Round a double half away from zero.

    The value is first rounded to ten decimal places to remove floating-point error.
    """
    return F.round(F.round(value, 10), decimals)


def round_half_away_fast(value: ColumnOrName, decimals: int) -> Column:
    """Round like `round_half_away`, but use the expensive decimal rounding only near a tie.

    Supports at most six decimal places.
    """
    scaled = as_column(value) * 10**decimals
    use_fast_path = (F.abs(scaled) < 1e9) & (F.abs(scaled - F.rint(scaled)) < 0.499)
    rounded = F.rint(scaled).cast("long") / 10**decimals
    return F.when(use_fast_path, rounded).otherwise(round_half_away(value, decimals))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the values in a group, treating nulls as zero."""
    return F.coalesce(F.sum(value), F.lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the monetary amounts in a group as an exact decimal, treating nulls as zero."""
    return sum_or_zero(amount).cast("decimal(20,2)")


def growth_rate(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change between two counts, rounded to two decimal places.

    The result is null if `previous` is null or zero.
    """
    change = (as_column(current) - as_column(previous)).cast("decimal(19,0)")
    ratio = F.round(F.try_divide(change, as_column(previous).cast("decimal(19,0)")), 6)
    return F.round(ratio * 100, 2).cast("double")
