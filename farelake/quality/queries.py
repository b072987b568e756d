"""Query entry points that run data quality checks and audits on a directory of exported tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelake.models.fact import fact_trips
from farelake.models.star import StarSchema, build_star_schema
from farelake.operators.materialize import scratch_table
from farelake.quality import (
    drift,
    landing_audit,
    merge_audit,
    near_duplicates,
    raw_audit,
    suite,
)
from farelake.session import run_concurrently
from farelake.sources.catalog import CORE, RAW, STAGING
from farelake.sources.exports import (
    read_export,
    read_landing_export,
    save_to_scratch_warehouse,
)


def landing_csv_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing CSV files with their sizes, flagging those the load would skip."""
    return landing_audit.list_csv_files(*read_landing_export(spark, data_dir))


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's line count and header drift from the raw schema."""
    return landing_audit.detect_header_drift(*read_landing_export(spark, data_dir))


def raw_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that would fail a strict cast, by column and reason."""
    return raw_audit.cast_failures(read_export(spark, data_dir, RAW))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column per load to detect drift and skew before cleaning."""
    return raw_audit.column_profile(read_export(spark, data_dir, RAW))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's unparseable, invalid-location, duplicate, superseded and kept rows."""
    return raw_audit.load_reconciliation(read_export(spark, data_dir, RAW))


def repair_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips affected by each repair rule, per vendor."""
    return raw_audit.repair_impact(read_export(spark, data_dir, RAW))


def repair_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fixed-speed and great-circle estimates on trips with known actual values."""
    return raw_audit.repair_backtest(read_export(spark, data_dir, RAW))


def weekly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving trips restate weekly trip counts across loads."""
    return raw_audit.weekly_restatements(read_export(spark, data_dir, RAW))


def quality_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check suite on all models, then save and return the failure count of each check."""
    staged, core = _read_staging_and_core(spark, data_dir)
    *dimensions, fact_df = build_star_schema(core)
    # Materialize each dimension once, since several checks read it.
    dimensions = run_concurrently(
        spark, *(partial(scratch_table, df) for df in dimensions)
    )
    report_df = suite.build_suite_report(staged, core, StarSchema(*dimensions, fact_df))
    return save_to_scratch_warehouse(suite.QUALITY_REPORT, report_df)


def check_failing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the core trips that fail a row-level check, with their failed checks."""
    return save_to_scratch_warehouse(
        "failing_trips", suite.failing_trips(read_export(spark, data_dir, CORE))
    )


def check_failures_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each row-level check's failure rate per core load with its rate in earlier loads."""
    return suite.failures_by_load(read_export(spark, data_dir, CORE))


def check_repeated_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate trip keys in core and whether their rows are exact duplicates."""
    return suite.repeated_trip_keys(read_export(spark, data_dir, CORE))


def check_pickup_before_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core trips whose drop-off time is at or before their pickup time."""
    return suite.trips_out_of_order(read_export(spark, data_dir, CORE))


def check_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in staging facts missing from core dimensions, as after a partial refresh."""
    staged, core = _read_staging_and_core(spark, data_dir)
    return suite.find_orphan_facts(
        build_star_schema(core)._replace(fact_trips=fact_trips(staged))
    )


def load_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each load's drift from earlier loads in distance, time, amount and payment type."""
    return drift.load_drift(read_export(spark, data_dir, CORE))


def layer_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, watermark and backlog of the raw, staging and core layers."""
    layers = {
        spec.name: read_export(spark, data_dir, spec) for spec in (RAW, STAGING, CORE)
    }
    return merge_audit.compute_layer_freshness(layers)


def rows_behind_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows at or before the core watermark that were never merged into core."""
    return merge_audit.rows_behind_mark(*_read_staging_and_core(spark, data_dir))


def core_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the action and revenue change for each trip in the next core merge."""
    return merge_audit.change_feed(*_read_staging_and_core(spark, data_dir))


def dimension_rows_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the small dimensions at one row per id and load, with the resulting join fan-out."""
    return merge_audit.dimension_rows_per_load(read_export(spark, data_dir, CORE))


def dimension_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension ids that multiple pending loads would upsert in a single merge."""
    return merge_audit.dimension_merge_conflicts(
        *_read_staging_and_core(spark, data_dir)
    )


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of core trips that were resent with slightly different timestamps."""
    return near_duplicates.near_duplicate_groups(read_export(spark, data_dir, CORE))


def _read_staging_and_core(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_export(spark, data_dir, STAGING), read_export(spark, data_dir, CORE)
