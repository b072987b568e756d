"""Upserts between DataFrames, with SQL MERGE semantics.

A source row updates every target row with the same key, or is inserted if there is none. A key
containing a null never matches, and target rows are never deleted, even duplicates. The merged
table is therefore the entire source plus the result of `get_retained_rows`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null, alias_columns
from farelake.operators.frames import repeat_rows
from farelake.operators.joins import Lookup, join_lookup, estimate_size_in_bytes
from farelake.operators.materialize import checkpoint


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows would update the same target row."""


class Matches(NamedTuple):
    """The checkpointed `keys` that a merge updates, with their `totals` per target partition."""

    key: Sequence[str]
    keys: DataFrame
    totals: Sequence[Row]

    @property
    def partitions(self) -> set[int]:
        """The target partitions that contain rows to update."""
        return {stats.partition for stats in self.totals}

    @property
    def target_rows(self) -> int:
        """The number of target rows to update."""
        return sum(stats.target_rows for stats in self.totals)

    def lookup(self) -> Lookup:
        """Return the matched keys as a lookup of known size."""
        return Lookup(self.keys, sum(stats.size for stats in self.totals))

    def in_parts(self) -> list["Matches"]:
        """Split the matches into batches of partitions, each broadcastable or a single partition.

        Corrections are concentrated in recent months and sparse across the many older ones.
        With these batches, only the heavily updated months need a shuffle.
        """
        groups = []
        for stats in sorted(self.totals, key=lambda stats: stats.size):
            if groups and self._replace(totals=[*groups[-1], stats]).lookup().is_small:
                groups[-1].append(stats)
            else:
                groups.append([stats])
        batches = (self._replace(totals=group) for group in groups)
        partition = F.col("partition")
        return [
            batch._replace(keys=self.keys.where(partition.isin(batch.partitions)))
            for batch in batches
        ]


def count_rows_per_key(
    target: DataFrame, source: DataFrame, key: Sequence[str], **target_exprs: Column
) -> DataFrame:
    """Count `target_rows` and `source_rows` for each key on either side, treating nulls as equal.

    Each entry in `target_exprs` adds a column with its maximum over the key's target rows.
    Only keys are shuffled, and hot keys are aggregated map-side, which a join could not do.
    """
    target_keys = target.select(
        *key, *alias_columns(is_target=F.lit(True), **target_exprs)
    )
    source_keys = source.select(*key, F.lit(False).alias("is_target"))
    return (
        target_keys.unionByName(source_keys, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.count_if("is_target").alias("target_rows"),
            F.count_if(~F.col("is_target")).alias("source_rows"),
            *(F.max(name).alias(name) for name in target_exprs),
        )
    )


def find_matched_keys(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    nulls_equal: bool = False,
    **target_exprs: Column,
) -> DataFrame:
    """Return the result of `count_rows_per_key` for keys present in both target and source."""
    counts = count_rows_per_key(target, source, key, **target_exprs)
    matched = counts.where(F.least("target_rows", "source_rows") > 0)
    return matched if nulls_equal else matched.where(all_not_null(*key))


def find_matches(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    partition: Column,
    write_id: Column | int = 0,
) -> Matches:
    """Determine which target rows a merge updates, using only the keys.

    `partition` and `write_id` locate a target row. The totals list the `writes` containing a
    match, but may be incomplete if the partition `is_scattered` (a key spans multiple writes).
    Raises AmbiguousMergeError if multiple source rows match the same target row.
    """
    location_cols = {
        "partition": partition,
        "write": F.lit(write_id),
        "negated_write": -F.lit(write_id),
    }
    keys = checkpoint(find_matched_keys(target, source, key, **location_cols))
    partition_stats = keys.groupBy("partition").agg(
        F.count("*").alias("key_count"),
        F.sum("source_rows").alias("source_rows"),
        F.sum("target_rows").alias("target_rows"),
        estimate_size_in_bytes(keys.drop("write", "negated_write")).alias("size"),
        F.collect_set("write").alias("writes"),
        F.bool_or(F.col("write") != -F.col("negated_write")).alias("is_scattered"),
    )
    totals = partition_stats.collect()
    if any(stats.source_rows > stats.key_count for stats in totals):
        duplicate_key = keys.where(F.col("source_rows") > 1).select(*key).first()
        raise AmbiguousMergeError(
            f"several source rows match the key {duplicate_key.asDict()}"
        )
    return Matches(key, keys.drop("write", "negated_write"), totals)


def get_retained_rows(
    target: DataFrame, source: DataFrame, matches: Matches
) -> list[DataFrame]:
    """Return the DataFrames to union with the source to form the merged table.

    The first holds the unmatched target rows. If a matched key is duplicated in the target, a
    second holds the extra copies of the source row that updates those duplicates.
    """
    unmatched = join_lookup(target, matches.lookup(), matches.key, "left_anti")
    if all(stats.target_rows == stats.key_count for stats in matches.totals):
        return [unmatched]
    duplicate_keys = matches.lookup().where(F.col("target_rows") > 1)
    updates = join_lookup(source, duplicate_keys, matches.key, "inner")
    extra_copies = updates.select(
        *source.columns, (F.col("target_rows") - 1).alias("copies")
    )
    return [unmatched, repeat_rows(extra_copies, "copies")]


def merge_small_table(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert into a small target in a single query plan. Source keys must be unique."""
    upserted = source.join(target.select(*key), list(key), "left")
    return target.join(source, list(key), "left_anti").unionByName(upserted)


def find_merge_conflicts(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the duplicate source keys with their `source_rows` count and merge `outcome`.

    `outcome` is 'ambiguous_update' if the key matches the target, else 'repeated_insert'.
    """
    is_matched = all_not_null(*key) & (F.col("target_rows") > 0)
    outcome = F.when(is_matched, "ambiguous_update").otherwise("repeated_insert")
    duplicate_keys = count_rows_per_key(target, source, key).where(
        F.col("source_rows") > 1
    )
    return duplicate_keys.select(*key, "source_rows", outcome.alias("outcome"))


def filter_after_watermark(
    source: DataFrame, target: DataFrame, load_time_col: str
) -> DataFrame:
    """Return the rows loaded strictly after the target's watermark, or all rows if it has none."""
    watermark = target.agg(F.max(load_time_col)).scalar()
    return source.where(
        F.coalesce(F.col(load_time_col) > watermark, watermark.isNull())
    )
