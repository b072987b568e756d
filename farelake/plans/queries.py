"""Entry points that run each batch job in a scratch warehouse seeded from exported tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.times import timestamp_ntz_literal
from farelake.models.growth import GROWTH_VIEW
from farelake.operators.frames import union_labelled
from farelake.plans import backfill, core, mart, replay, staging, star, withdrawal
from farelake.quality.merge_audit import rebuild_differences
from farelake.schemas import LOAD_TIME
from farelake.session import run_concurrently, create_sibling_session
from farelake.sources import catalog
from farelake.sources.catalog import CORE, RAW, STAGING
from farelake.sources.exports import RUN_TIME, create_scratch_warehouse
from farelake.sources.table import TableSpec
from farelake.sources.warehouse import Warehouse

# The months containing the staging and core watermarks, where skipped trips are most likely.
STAGING_MONTH = date(2016, 2, 1)
CORE_MONTH = date(2016, 1, 1)

WITHDRAWN_LOAD = date(2016, 5, 9)

# Deliberately out of dependency order, so each model runs once with an input that is ahead of it.
SELECTED_RUNS = (CORE.name, catalog.FACT.name, STAGING.name, CORE.name, "star")


def staging_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from all raw rows, keeping the latest clean version of each trip."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    staging.build_staging(warehouse)
    return warehouse.read(STAGING)


def staging_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge raw rows loaded since the last run, and return the staging table."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW, STAGING)
    staging.merge_staging(warehouse)
    return warehouse.read(STAGING)


def staging_month_backfill(
    spark: SparkSession, data_dir: str, month: date = STAGING_MONTH
) -> DataFrame:
    """Backfill the skipped trips for one pickup month, and return the staging table."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW, STAGING)
    backfill.backfill_staging(warehouse, month)
    return warehouse.read(STAGING)


def staging_replay_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending loads into staging in order, and return the metrics for each load."""
    return replay.replay_loads(create_scratch_warehouse(spark, data_dir, RAW, STAGING))


def core_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new staging rows into core, and return the core table."""
    warehouse = create_scratch_warehouse(spark, data_dir, STAGING, CORE)
    core.merge_core(warehouse)
    return warehouse.read(CORE)


def core_merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into core with null-safe key matching, and return one row per trip."""
    warehouse = create_scratch_warehouse(spark, data_dir, STAGING, CORE)
    core.merge_core_null_safe(warehouse)
    return warehouse.read(CORE)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five star schema tables, and return the row and id counts for each."""
    warehouse = create_scratch_warehouse(spark, data_dir, CORE)
    star.refresh_star(warehouse)
    return star.summarize_star_schema(warehouse)


def star_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new trips into all five star schema tables, and return the merge metrics for each."""
    return star.summarize_refreshes(
        _build_and_refresh(spark, data_dir, *catalog.STAR_TABLES)
    )


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new trips into the fact table by trip id, and return the table."""
    return _build_and_refresh(spark, data_dir, catalog.FACT)[0].after.read()


def dim_location_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the routes of new trips into the location dimension, and return the table."""
    return _build_and_refresh(spark, data_dir, catalog.DIM_LOCATION)[0].after.read()


def small_dimensions_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the date, payment type and vendor dimensions, and return each row's merge action."""
    actions_by_dimension = {}
    for refresh in _build_and_refresh(spark, data_dir, *catalog.SMALL_DIMENSIONS):
        id_col, label_col = map(F.col, refresh.after.spec.schema.names[:2])
        actions_by_dimension[refresh.after.spec.name] = refresh.actions().select(
            id_col.alias("id"),
            label_col.cast("string").alias("label"),
            "updated_ts",
            "action",
        )
    return union_labelled(actions_by_dimension, "dimension")


def mart_month_backfill(
    spark: SparkSession, data_dir: str, month: date = CORE_MONTH
) -> DataFrame:
    """Backfill one month from staging into core and the star schema, and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, STAGING, CORE)
    star.refresh_star(warehouse)
    backfill.backfill_core(warehouse, month)
    backfill.backfill_star(warehouse, month)
    return warehouse.read(catalog.FACT)


def mart_full_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild every model from the raw table, and return the weekly growth view."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    mart.rebuild(warehouse, run_time)
    return mart.growth_view(warehouse)


def mart_run_selected(
    spark: SparkSession, data_dir: str, selections: Sequence[str] = SELECTED_RUNS
) -> DataFrame:
    """Run the selected models sequentially, and summarize all seven tables after each run."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW, STAGING, CORE)
    star.refresh_star(warehouse)
    return mart.summarize_runs(
        [mart.run_selected(warehouse, [name]) for name in selections]
    )


def mart_withdraw_load(
    spark: SparkSession,
    data_dir: str,
    day: date = WITHDRAWN_LOAD,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build every model, roll back one day's load, and return each affected trip's outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir, RAW)
    mart.rebuild(warehouse, run_time)
    return withdrawal.withdraw_load(warehouse, day)


def growth_view_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the growth view once, then snapshot it as tables change and from a new session."""
    warehouse = create_scratch_warehouse(
        create_sibling_session(spark), data_dir, CORE, STAGING
    )
    star.refresh_star(warehouse)
    mart.growth_view(warehouse)
    snapshots = {}

    def snapshot_view(label: str, source_warehouse: Warehouse) -> None:
        source_warehouse.save(
            f"growth_{label}", source_warehouse.spark.table(GROWTH_VIEW)
        )
        snapshots[label] = Warehouse(spark, warehouse.root).load(f"growth_{label}")

    snapshot_view("built", warehouse)
    star.refresh_star(warehouse, STAGING, [catalog.FACT])
    snapshot_view("fact_merged", warehouse)
    star.refresh_star(warehouse, STAGING)
    snapshot_view("refreshed", warehouse)
    snapshot_view(
        "reopened", Warehouse(create_sibling_session(spark), warehouse.root).attach()
    )
    return union_labelled(snapshots, "reading")


def star_rebuild_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids a full refresh would change in an incrementally maintained star schema."""
    warehouse = create_scratch_warehouse(spark, data_dir, CORE, STAGING)
    star.refresh_star(warehouse)
    run_concurrently(
        spark,
        lambda: star.refresh_star(warehouse, STAGING),
        lambda: core.merge_core(warehouse),
    )
    return rebuild_differences(warehouse.read(CORE), *star.read_star_schema(warehouse))


def _build_and_refresh(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> list[star.RefreshResult]:
    """Build tables from core, then refresh them from staging to simulate new core rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, CORE, STAGING)
    star.refresh_star(warehouse, CORE, tables)
    return star.refresh_star(warehouse, STAGING, tables)
