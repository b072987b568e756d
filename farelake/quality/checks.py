"""Data quality check types and a runner that reports their results.

Checks are declarative and reference tables by name; `tables` maps those names to DataFrames.
Null values only fail the `not_null` check.
"""

import json
import logging
from abc import ABC, abstractmethod
from collections import ChainMap, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null, alias_columns
from farelake.operators.frames import from_records
from farelake.operators.sieve import Sieve
from farelake.schemas import CHECK_OUTCOME
from farelake.session import run_concurrently, table_job

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

WHOLE_ROW = "*"


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a named data quality check on a table or column."""

    table: str
    name: str
    column: str

    @property
    def label(self) -> str:
        """The check's identifier within its table, such as 'not_null:fare_amount'."""
        return self.name if self.column == WHOLE_ROW else f"{self.name}:{self.column}"

    @abstractmethod
    def offenders(self, tables: Tables) -> DataFrame:
        """Return either the failing rows, or the failing values with their `row_count`."""

    @property
    def failures(self) -> str:
        """The SQL aggregate that computes the failure count from the result of `offenders`."""
        return "count(*)"


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check that fails wherever the SQL predicate `fails` is true.

    Counts one failure per failing row, or per distinct failing value if `per_value` is set.
    """

    fails: str
    per_value: bool = False

    def offenders(self, tables: Tables) -> DataFrame:
        return tables[self.table].where(self.fails)

    @property
    def failures(self) -> str:
        return (
            f"count(DISTINCT `{self.column}`)" if self.per_value else super().failures
        )


@dataclass(frozen=True)
class _UniqueCheck(Check):
    key: tuple[str, ...]
    nulls_equal: bool

    def offenders(self, tables: Tables) -> DataFrame:
        keys_df = tables[self.table].select(*self.key)
        if not self.nulls_equal:
            keys_df = keys_df.where(all_not_null(*self.key))
        # Skip the prefilter for maps (unhashable) and collated strings (equal values can hash differently).
        if not any(
            "map<" in dtype or " collate " in dtype for _, dtype in keys_df.dtypes
        ):
            keys_df = Sieve.of_repeated(keys_df, self.key).among(keys_df)
        counts_df = keys_df.groupBy(*self.key).agg(F.count("*").alias("row_count"))
        return counts_df.where(F.col("row_count") > 1)


@dataclass(frozen=True)
class _Relationship(Check):
    parent: str
    field: str

    def offenders(self, tables: Tables) -> DataFrame:
        # Aggregate both sides together so that a skewed key shuffles only one row per task.
        child_df = tables[self.table].select(
            self.column, F.lit(False).alias("is_known")
        )
        parent_df = tables[self.parent].select(F.col(self.field), F.lit(True))
        return (
            child_df.union(parent_df)
            .where(F.isnotnull(self.column))
            .groupBy(self.column)
            .agg(
                F.count("*").alias("row_count"), F.bool_or("is_known").alias("is_known")
            )
            .where(~F.col("is_known"))
            .drop("is_known")
        )

    @property
    def failures(self) -> str:
        return "coalesce(sum(row_count), 0)"


def not_null(table: str, column: str) -> RowCheck:
    """Check that the column is not null."""
    return RowCheck(table, "not_null", column, f"`{column}` IS NULL")


def non_zero(table: str, column: str) -> RowCheck:
    """Check that the column is not zero."""
    return RowCheck(table, "non_zero", column, f"`{column}` = 0")


def between(table: str, column: str, low: float, high: float) -> RowCheck:
    """Check that the column is between `low` and `high`, inclusive."""
    out_of_range = f"`{column}` NOT BETWEEN {_literal(low)} AND {_literal(high)}"
    return RowCheck(table, "between", column, out_of_range)


def expression_is_true(table: str, name: str, expression: str) -> RowCheck:
    """Check that a SQL expression evaluates to true or null."""
    return RowCheck(table, name, WHOLE_ROW, f"NOT ({expression})")


def pickup_before_dropoff(table: str, pickup: str, dropoff: str) -> RowCheck:
    """Check that the pickup time is strictly before the drop-off time."""
    return expression_is_true(
        table, "pickup_before_dropoff", f"`{pickup}` < `{dropoff}`"
    )


def accepted_values(table: str, column: str, values: Sequence[str | float]) -> RowCheck:
    """Check that the column contains only `values`. Each distinct invalid value is one failure."""
    not_accepted = f"`{column}` NOT IN ({', '.join(map(_literal, values))})"
    return RowCheck(table, "accepted_values", column, not_accepted, per_value=True)


def unique(table: str, column: str) -> Check:
    """Check that non-null values are unique. Each duplicated value is one failure."""
    return _UniqueCheck(table, "unique", column, (column,), nulls_equal=False)


def unique_combination(table: str, columns: Sequence[str]) -> Check:
    """Check that a composite key is unique (null-safe). Each duplicated key is one failure."""
    return _UniqueCheck(
        table, "unique_combination", WHOLE_ROW, tuple(columns), nulls_equal=True
    )


def relationships(
    table: str, column: str, parent: str, field: str | None = None
) -> Check:
    """Check that non-null foreign keys exist in `parent.field`. Each orphan row is one failure."""
    return _Relationship(table, "relationships", column, parent, field or column)


_CHECK_FACTORIES = {
    factory.__name__: factory
    for factory in (
        not_null,
        non_zero,
        between,
        expression_is_true,
        pickup_before_dropoff,
        accepted_values,
        unique,
        unique_combination,
        relationships,
    )
}


def checks_from_json(text: str) -> list[Check]:
    """Parse checks from a JSON list. Each entry has a factory name (`kind`) and its arguments."""
    checks = []
    for entry in json.loads(text):
        if (kind := entry.pop("kind", None)) not in _CHECK_FACTORIES:
            raise ValueError(
                f"unknown kind of check {kind!r}; choose from {sorted(_CHECK_FACTORIES)}"
            )
        checks.append(_CHECK_FACTORIES[kind](**entry))
    return checks


def run_checks(tables: Tables, checks: Iterable[Check]) -> DataFrame:
    """Run checks concurrently and return one CHECK_OUTCOME row per check.

    For each table, row-level checks that count failing rows share one scan and relationship checks
    share another. A check that references a missing table or column is reported as failed with a
    null failure count, and does not prevent the other checks from running.
    """
    spark, checks = next(iter(tables.values())).sparkSession, list(checks)
    groups = defaultdict(list)
    for check in checks:
        groups[(check.table, type(check)) if _can_share_scan(check) else check].append(
            check
        )
    jobs = (partial(_count, tables, group) for group in groups.values())
    with table_job(spark):
        failures = ChainMap(*run_concurrently(spark, *jobs))
    outcomes = [
        (c.table, c.name, c.column, failures[c], failures[c] == 0) for c in checks
    ]
    return from_records(spark, outcomes, CHECK_OUTCOME).coalesce(1)


def with_failed_checks(df: DataFrame, checks: Iterable[RowCheck]) -> DataFrame:
    """Return rows that fail any check, with those checks' sorted labels in `failed_checks`."""
    checks = sorted(checks, key=lambda check: check.label)
    labels = (F.when(F.expr(check.fails), check.label) for check in checks)
    failing_df = df.where(" OR ".join(f"({check.fails})" for check in checks))
    return failing_df.withColumn("failed_checks", F.concat_ws(",", *labels))


def count_failing_rows_by(
    df: DataFrame, group: str, checks: Iterable[RowCheck]
) -> DataFrame:
    """Return `row_count` and `failing_rows` for each `group` value and `check_label`."""
    failure_counts = {check.label: F.count_if(F.expr(check.fails)) for check in checks}
    totals_df = df.groupBy(group).agg(
        *alias_columns(row_count=F.count("*"), **failure_counts)
    )
    return totals_df.unpivot([group, "row_count"], None, "check_label", "failing_rows")


def _can_share_scan(check: Check) -> bool:
    return isinstance(check, _Relationship) or (
        isinstance(check, RowCheck) and not check.per_value
    )


def _count(tables: Tables, group: Sequence[Check]) -> dict[Check, int | None]:
    """Count failures for one check, or for several of the same type that share a table scan."""
    first, *others = group
    try:
        if not others:
            return {
                first: first.offenders(tables).selectExpr(first.failures).first()[0]
            }
        if isinstance(first, _Relationship):
            counts_df = _count_orphans(tables, group)
        else:
            counts_df = tables[first.table].selectExpr(
                *(f"count_if({check.fails})" for check in group)
            )
        return dict(zip(group, counts_df.first(), strict=True))
    except (KeyError, AnalysisException) as error:
        if others:
            return {check: _count(tables, [check])[check] for check in group}
        log.error("could not run %s on %s: %r", first.label, first.table, error)
        return {first: None}


def _count_orphans(tables: Tables, group: Sequence[_Relationship]) -> DataFrame:
    """Return a single row of orphan counts, using a separate key column for each relationship."""
    aliases = [f"value_{index}" for index in range(len(group))]
    child_df = tables[group[0].table]
    is_string_key = {
        alias: _is_string_column(child_df, check.column)
        and _is_string_column(tables[check.parent], check.field)
        for alias, check in zip(aliases, group)
    }

    def project_key(alias: str, column: str) -> list[str]:
        key_expr = (
            _pack_to_binary_sql(column) if is_string_key[alias] else f"`{column}`"
        )
        return [
            f"{key_expr if name == alias else 'NULL'} AS {name}" for name in aliases
        ]

    key_structs = (
        f"struct({', '.join(project_key(alias, check.column))})"
        for alias, check in zip(aliases, group)
    )
    keys_df = child_df.selectExpr(
        f"inline(array({', '.join(key_structs)}))", "false AS is_known"
    )
    for alias, check in zip(aliases, group):
        keys_df = keys_df.union(
            tables[check.parent].selectExpr(*project_key(alias, check.field), "true")
        )
    return (
        keys_df.groupBy(*aliases)
        .agg(F.count("*").alias("row_count"), F.bool_or("is_known").alias("is_known"))
        .where(~F.col("is_known"))
        .selectExpr(
            *(
                f"coalesce(sum(IF({alias} IS NULL, 0, row_count)), 0)"
                for alias in aliases
            )
        )
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return (column, "string") in df.dtypes


def _pack_to_binary_sql(column: str) -> str:
    """Build SQL that encodes strings as binary, preserving equality and halving hex digest size."""
    is_digest = rf"`{column}` RLIKE r'^[0-9a-f]{{32}}\z'"
    return f"IF({is_digest}, concat(unhex(`{column}`), X'00'), concat(binary(`{column}`), X'01'))"


def _literal(value: str | float) -> str:
    if not isinstance(value, str):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
