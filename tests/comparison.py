"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from contextlib import closing, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def run_sql(data_dir: Path, query: str) -> list[tuple]:
    """Run a DuckDB query over the exported tables in `data_dir` and return its rows."""
    with closing(duckdb.connect()) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
                )
        return connection.sql(query).fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        is_equal = actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_equal, f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: Path, query: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    duckdb_dtypes = [
        (row[0], row[1].lower()) for row in run_sql(data_dir, f"DESCRIBE {query}")
    ]
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result.collect(), run_sql(data_dir, query))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls last."""
    return sorted(
        (row[0] for row in df.select(column).collect()), key=lambda v: (v is None, v)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain` in formatted mode."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
