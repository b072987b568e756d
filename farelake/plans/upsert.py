"""Merge rows into a stored table, rewriting only the affected folders."""

import logging
from collections import ChainMap, Counter
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null
from farelake.operators.joins import KeySet
from farelake.operators.materialize import cached
from farelake.operators.merge import Matches, find_matches, get_retained_rows
from farelake.operators.sieve import Sieve
from farelake.session import run_concurrently, table_job
from farelake.sources.table import FolderPartitions, Table, folder_name, collect_folders

log = logging.getLogger(__name__)

MAX_FOLDERS_PER_PARTITION = 64

# Up to this many source rows, shuffling all keys is faster than applying a Bloom filter first.
UNSIFTED_ROWS = 500_000

Combine = Callable[[DataFrame], DataFrame]


def upsert(table: Table, source: DataFrame) -> None:
    """Merge rows into a table by key, like SQL MERGE, creating the table if it does not exist.

    Every source row ends up in the table, so the source is written first and computed only once.
    Raises AmbiguousMergeError, leaving the table unchanged, if two source rows match a target row.
    """
    merge_uncommitted(table, table.write(source))


def upsert_latest(
    table: Table,
    rows: DataFrame,
    duplicate_filter: Sieve,
    deduplicate: Combine,
    model: Combine = lambda rows: rows,
    *,
    grouped: bool = False,
) -> None:
    """Upsert `deduplicate(model(rows))`, where `model` returns one row per input row.

    `duplicate_filter` must match every row that needs deduplication. The remaining rows are
    written without a shuffle; see `Table.write` for `grouped`.
    """
    deduplicated_folders, unique_folders = run_concurrently(
        table.spark,
        lambda: (
            table.write(deduplicate(model(duplicate_filter.among(rows))))
            if duplicate_filter.bloom
            else {}
        ),
        lambda: table.write(model(duplicate_filter.besides(rows)), grouped=grouped),
    )
    merge_uncommitted(table, deduplicated_folders | unique_folders)


def merge_uncommitted(table: Table, source_folders: FolderPartitions) -> None:
    """Finish an `upsert` whose source has been written to the table but not committed."""
    if not table.has_files():
        table.commit(source_folders)
        return
    if not source_folders:
        return
    spec = table.spec
    with table_job(table.spark):
        target, source = _filter_match_candidates(table, source_folders)
        matches = find_matches(target, source, spec.key, F.col("part"), F.col("write"))
    retained_folders = {}
    # Each batch would fully scan an adopted (unpartitioned) table, so rewrite it in a single pass.
    for batch in matches.in_parts() if table.is_partitioned() else [matches]:
        retained_folders |= _write_retained_rows(table, source_folders, batch)
    table.commit(
        source_folders | retained_folders,
        dropping=_find_matched_folders(table, matches),
    )
    log.info(
        "%s: %d rows overwritten in %s",
        spec.name,
        matches.target_rows,
        matches.partitions,
    )


def fold(
    table: Table,
    rows: DataFrame,
    combine: Combine,
    *,
    nulls_equal: bool = True,
    partitions: Collection[int] | None = None,
    notes: dict | None = None,
) -> None:
    """Apply `combine` to the new rows and existing rows with matching keys, and store the result.

    Unlike in an upsert, new rows do not take precedence: `combine` may keep the latest version of
    each key, or aggregate them. `partitions` limits the scan for existing rows. An unpartitioned
    table is combined in full.
    """
    spec = table.spec
    if not table.has_files():
        table.append(combine(rows), notes=notes)
    elif spec.partition is None:
        table.replace(
            combine(table.read(bookkeeping=True).unionByName(rows)), notes=notes
        )
    else:
        with cached(rows):
            keys = KeySet.of(
                rows if nulls_equal else rows.where(all_not_null(*spec.key)), spec.key
            )
            if partitions is None and spec.key_fixes_partition:
                partitions = get_partitions(table, rows)
            rewrite_by_key(
                table,
                keys,
                lambda matched: combine(matched.unionByName(rows)),
                partitions,
                notes=notes,
            )


def rewrite_by_key(
    table: Table,
    keys: KeySet,
    change: Combine,
    partitions: Collection[int] | None = None,
    *,
    notes: dict | None = None,
) -> None:
    """Rewrite the rows matching `keys` by applying `change`, optionally limited to `partitions`.

    Other rows in the affected folders are copied unchanged, and other folders are not rewritten.
    A KeySet can return false positives, so `change` must preserve any row that needs no change.
    """
    affected_folders = collect_folders(keys.among(table.read_placed(partitions)))
    target = table.read_folders(affected_folders)
    grouped = table.is_partitioned()
    changed_folders, retained_folders = run_concurrently(
        table.spark,
        lambda: table.write(change(keys.among(target))),
        lambda: (
            table.write(keys.besides(target), grouped=grouped)
            if affected_folders
            else {}
        ),
    )
    table.commit(
        changed_folders | retained_folders, dropping=affected_folders, notes=notes
    )


def compact(
    table: Table, folders_per_partition: int = MAX_FOLDERS_PER_PARTITION
) -> None:
    """Rewrite partitions that appends have fragmented into too many folders."""
    folder_counts = Counter(table.folders().values())
    if fragmented_partitions := {
        part for part, count in folder_counts.items() if count > folders_per_partition
    }:
        rows = table.read_placed(fragmented_partitions).hint("rebalance", "part")
        table.commit(table.write(rows, grouped=True), replacing=fragmented_partitions)


def get_partitions(table: Table, rows: DataFrame) -> set[int]:
    """Return the table partitions that the given rows belong to."""
    return set(rows.agg(F.collect_set(table.spec.partition_of_row())).first()[0])


def _filter_match_candidates(
    table: Table, source_folders: FolderPartitions
) -> tuple[DataFrame, DataFrame]:
    """Return target and source rows, filtering out most whose key is absent from the other side."""
    spec, partitions = table.spec, None
    if spec.key_fixes_partition:
        partitions = set(source_folders.values()) & set(table.folders().values())
        source_folders = {
            folder: part
            for folder, part in source_folders.items()
            if part in partitions
        }
    target = table.read_placed(partitions)
    source = table.read_folders(source_folders)
    row_count = table.rows_at_most(source_folders)
    if row_count > UNSIFTED_ROWS:
        row_count = source.count()
    keys = KeySet.of_counted(source, spec.key, row_count)
    candidates = keys.among(target) if keys.hashes.is_small else target
    if row_count <= UNSIFTED_ROWS:
        return candidates, source
    shared_key_filter = Sieve.of_repeated(
        candidates.select(*spec.key).union(source.select(*spec.key)), spec.key
    )
    return shared_key_filter.among(target), shared_key_filter.among(source)


def _find_matched_folders(table: Table, matches: Matches) -> FolderPartitions:
    full_partition_folders = table.folders(
        {total.partition for total in matches.totals if total.is_scattered}
    )
    locations = (
        (write, total.partition) for total in matches.totals for write in total.writes
    )
    return full_partition_folders | {
        folder_name(write, part): part for write, part in locations
    }


def _write_retained_rows(
    table: Table, source_folders: FolderPartitions, matches: Matches
) -> FolderPartitions:
    if not matches.partitions:
        return {}
    target = table.read_folders(_find_matched_folders(table, matches))
    matched_source_folders = {
        folder: part
        for folder, part in source_folders.items()
        if part in matches.partitions
    }
    # Write old and new rows separately: a single new row in the same write would force the
    # downstream layer to reread all the old ones.
    old_and_new_rows = get_retained_rows(
        target, table.read_folders(matched_source_folders), matches
    )
    write_tasks = (
        partial(table.write, rows, grouped=table.is_partitioned())
        for rows in old_and_new_rows
    )
    return dict(ChainMap(*run_concurrently(table.spark, *write_tasks)))
