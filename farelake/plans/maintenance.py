"""Warehouse maintenance between runs: compaction, unused folder detection and SQL views."""

from pyspark.sql import DataFrame

from farelake.plans.ingest import finish_last_batch
from farelake.plans.mart import growth_view
from farelake.plans.upsert import MAX_FOLDERS_PER_PARTITION, compact
from farelake.plans.withdrawal import commit_pending_quarantine
from farelake.sources.catalog import DIM_DATE, FACT, TABLES
from farelake.sources.warehouse import Warehouse


def tidy(
    warehouse: Warehouse, folders_per_partition: int = MAX_FOLDERS_PER_PARTITION
) -> list[str]:
    """Compact every table and return the folders that are no longer referenced.

    Must not run concurrently with other jobs. Nothing is deleted: readers may still be using an
    earlier version, and only the warehouse operator knows the required retention period.
    """
    finish_last_batch(warehouse)
    commit_pending_quarantine(warehouse)
    unused_folders = []
    for table in map(warehouse.open, TABLES):
        compact(table, folders_per_partition)
        unused_folders += table.unused_folders()
    return unused_folders


def read_stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return a DataFrame for each existing table, keyed by table name."""
    tables = map(warehouse.open, TABLES)
    return {table.spec.name: table.read() for table in tables if table.exists()}


def publish_views(warehouse: Warehouse) -> None:
    """Register all stored tables and the growth view for SQL queries in the current session."""
    warehouse.attach()
    if warehouse.open(FACT).exists() and warehouse.open(DIM_DATE).exists():
        growth_view(warehouse)
