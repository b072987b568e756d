"""Registry of built-in queries and the reference SQL that defines their expected results.

Each package has a `queries` module whose public functions take `(spark, data_dir)` and return a
DataFrame, where `data_dir` is a directory of exported tables. The sibling `sql` directory contains
simple DuckDB reference queries that the tests compare the Spark results against. In these files,
`$name` expands to the contents of `name.sql` from any package, as a subquery.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "models",
    "plans",
    "quality",
    "analytics",
    "learning",
    "streaming",
)

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        import_module(f"farelake.{package}.queries") for package in _PACKAGES
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and ML queries have none."""
    return name in _SQL_FILES


def equivalent_sql(name: str) -> str:
    """Return the reference SQL for `name`, with its subquery placeholders expanded."""
    return render_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def render_sql(statement: str, lookup: Callable[[str], str] = equivalent_sql) -> str:
    """Replace each `$name` placeholder in the statement with the subquery returned by `lookup`."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{lookup(name)})" for name in template.get_identifiers()}
    )
