"""Helpers for working with columns and column names."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_of(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of one or more columns, or null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def all_non_zero(*names: str) -> Column:
    """Return true where none of the named columns is null or zero."""
    return F.expr(
        " AND ".join(f"`{name}` IS NOT NULL AND `{name}` != 0" for name in names)
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `groupBy` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def pushdown_barrier(column: Column) -> Column:
    """Wrap a projected column to block predicate pushdown without changing its value.

    Spark pushes a filter below a projection by inlining the projection's expressions. If those
    parse text, every row is parsed several times. A filter on a generator's output is never
    pushed below the generator.
    """
    return F.explode(F.array(column))
