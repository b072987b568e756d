"""Build and incrementally refresh the five star schema tables from the core table."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null
from farelake.functions.keys import trip_id_parts
from farelake.functions.times import timestamp_ntz_literal
from farelake.models.dimensions import (
    dim_date,
    dim_location,
    dim_payment_type,
    dim_vendor,
    build_duplicate_route_filter,
)
from farelake.models.fact import TIEBREAK_COLUMNS, fact_trips, latest_facts
from farelake.models.star import StarSchema
from farelake.operators.frames import union_labelled
from farelake.operators.merge import merge_small_table
from farelake.operators.sieve import Sieve
from farelake.operators.versions import latest_per_key
from farelake.plans.upsert import upsert, upsert_latest
from farelake.schemas import TRIP_KEY
from farelake.session import run_concurrently
from farelake.sources import catalog
from farelake.sources.catalog import CORE, FACT, STAR_TABLES
from farelake.sources.table import Table, TableSpec
from farelake.sources.warehouse import Warehouse

# Maps each table name to the transformation from clean trips to that table's stored columns.
STAR_MODELS = {
    catalog.DIM_DATE.name: dim_date,
    catalog.DIM_LOCATION.name: dim_location,
    catalog.DIM_PAYMENT_TYPE.name: dim_payment_type,
    catalog.DIM_VENDOR.name: dim_vendor,
    FACT.name: partial(fact_trips, keep=TIEBREAK_COLUMNS),
}


@dataclass(frozen=True)
class RefreshResult:
    """Snapshots of a table before and after a refresh."""

    before: Table
    after: Table

    def counts(self) -> DataFrame:
        """Return one row with before, updated, inserted and after counts, and the new watermark."""
        snapshots = union_labelled(
            {"before": self.before.read(), "after": self.after.read()}, "state"
        )
        is_after = F.col("state") == "after"
        rows_before = F.count_if(~is_after)
        rows_after = F.count_if(is_after)
        rows_written = F.count_if(is_after & self.was_written())
        return snapshots.agg(
            rows_before.alias("rows_before"),
            (rows_written - (rows_after - rows_before)).alias("rows_updated"),
            (rows_after - rows_before).alias("rows_inserted"),
            rows_after.alias("rows_after"),
            F.max("updated_ts").alias("max_updated_ts"),
        )

    def actions(self) -> DataFrame:
        """Return the refreshed rows with their merge `action`: 'kept', 'updated' or 'inserted'."""
        spec = self.after.spec
        existing_keys = (
            self.before.read()
            .select(*spec.key)
            .distinct()
            .withColumn("was_known", F.lit(True))
        )
        action = F.when(~self.was_written(), "kept").when(F.col("was_known"), "updated")
        rows = self.after.read().join(existing_keys, list(spec.key), "left")
        return rows.select(
            *spec.schema.names, action.otherwise("inserted").alias("action")
        )

    def was_written(self) -> Column:
        """Return a predicate matching the rows that the refresh updated or inserted."""
        watermark = self.before.mark()
        load_time = F.col(self.after.spec.load_time)
        return (
            F.lit(True)
            if watermark is None
            else load_time > timestamp_ntz_literal(watermark)
        )


def latest_members(dimension: TableSpec, rows: DataFrame) -> DataFrame:
    """Deduplicate dimension rows across sources, keeping the latest per id, including null."""
    return latest_per_key(rows, dimension.key, dimension.load_time)


def build_star_table(
    warehouse: Warehouse, spec: TableSpec, source: TableSpec = CORE
) -> None:
    """Rebuild one star schema table by applying its model to all source trips."""
    trips = warehouse.existing(source)
    rows = _apply_model(spec, trips.read())
    # When trips are partitioned by pickup month, the scan already yields facts grouped by month.
    warehouse.open(spec).replace(rows, grouped=spec is FACT and trips.is_partitioned())


def refresh_star(
    warehouse: Warehouse,
    source: TableSpec = CORE,
    tables: Iterable[TableSpec] = STAR_TABLES,
) -> list[RefreshResult]:
    """Build missing tables, and upsert trips newer than the watermark into existing ones.

    Tables are refreshed concurrently, and the job fails if any refresh fails. Each table has its
    own watermark, so a restart updates only those that are behind. Each reads only the columns it
    needs from the new trips, which is cheaper than a shared cache.
    """
    trips = warehouse.existing(source)
    snapshots = [warehouse.open(spec) for spec in tables]

    def refresh_table(before: Table) -> RefreshResult:
        spec, watermark = before.spec, before.mark()
        if not before.exists():
            build_star_table(warehouse, spec, source)
        elif trips.may_have_newer(watermark):
            _merge_into(
                warehouse.open(spec),
                trips.read_newer(watermark),
                grouped=trips.is_partitioned(),
            )
        return RefreshResult(before, warehouse.open(spec))

    return run_concurrently(
        warehouse.spark, *(partial(refresh_table, table) for table in snapshots)
    )


def _apply_model(spec: TableSpec, trips: DataFrame) -> DataFrame:
    model = STAR_MODELS[spec.name]
    return (
        model(trips, build_duplicate_route_filter(trips))
        if spec is catalog.DIM_LOCATION
        else model(trips)
    )


def _merge_into(table: Table, trips: DataFrame, *, grouped: bool) -> None:
    model = partial(_apply_model, table.spec)
    if table.spec in catalog.SMALL_DIMENSIONS:
        table.replace(
            merge_small_table(table.read(), model(trips), table.spec.key).coalesce(1)
        )
    elif table.spec is FACT:
        duplicate_filter = Sieve.of_repeated(
            trips.where(all_not_null(*TRIP_KEY)), trip_id_parts()
        )
        upsert_latest(
            table, trips, duplicate_filter, latest_facts, model, grouped=grouped
        )
    else:
        upsert(table, model(trips))


def read_star_schema(warehouse: Warehouse) -> StarSchema:
    """Read the five star schema tables."""
    return StarSchema(**{spec.name: warehouse.read(spec) for spec in STAR_TABLES})


def summarize_star_schema(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, distinct and null id counts, and watermark."""
    summaries = {
        spec.name: warehouse.read(spec).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*spec.key).alias("distinct_ids"),
            F.count_if(F.isnull(*spec.key)).alias("null_ids"),
            F.max("updated_ts").alias("max_updated_ts"),
        )
        for spec in STAR_TABLES
    }
    return union_labelled(summaries, "table_name")


def summarize_refreshes(refreshes: Iterable[RefreshResult]) -> DataFrame:
    """Return `RefreshResult.counts` for each refreshed table."""
    return union_labelled(
        {result.after.spec.name: result.counts() for result in refreshes}, "table_name"
    )
