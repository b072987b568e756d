"""Audits that preview pending merges and detect rows missed by earlier ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null, alias_columns
from farelake.functions.numbers import sum_or_zero
from farelake.functions.times import date_key, elapsed_minutes
from farelake.models.staging import TRIP_VALUE_COLUMNS, latest_trips
from farelake.models.star import StarSchema, build_star_schema
from farelake.operators.frames import from_records, repeat_rows, union_labelled
from farelake.operators.joins import Lookup, join_lookup
from farelake.operators.materialize import checkpoint
from farelake.operators.merge import (
    find_matched_keys,
    find_merge_conflicts,
    filter_after_watermark,
)
from farelake.schemas import LOAD_TIME, PICKUP, TEXT, TRIP_KEY, schema
from farelake.sources import catalog
from farelake.sources.catalog import CORE, RAW, STAGING, STAR_TABLES

# (table spec, upstream table name) for each layer.
_TABLE_LINEAGE = (
    (RAW, None),
    (STAGING, RAW.name),
    (CORE, STAGING.name),
    *((t, CORE.name) for t in STAR_TABLES),
)


def compute_layer_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, load count, watermark and upstream lag of each table in `tables`.

    `rows_waiting` is the number of upstream rows the next merge will read, and `hours_behind` is
    the difference between the two tables' watermarks.
    """
    lineage = [
        (spec, upstream) for spec, upstream in _TABLE_LINEAGE if spec.name in tables
    ]
    load_times = {
        spec.name: tables[spec.name].select(F.col(spec.load_time).alias("load"))
        for spec, _ in lineage
    }
    loads_df = (
        union_labelled(load_times, "table_name").groupBy("table_name", "load").count()
    )
    layers_df = from_records(
        loads_df.sparkSession,
        [(spec.name, upstream) for spec, upstream in lineage],
        schema(table_name=TEXT, fed_by=TEXT),
    )
    table_stats_df = (
        layers_df.join(loads_df, "table_name", "left")
        .groupBy(*layers_df.columns)
        .agg(
            *alias_columns(
                row_count=sum_or_zero("count"),
                loads=F.count("load"),
                mark=F.max("load"),
            )
        )
    )
    is_pending = F.isnull("mark") | (F.col("load") > F.col("mark"))
    return (
        table_stats_df.join(
            loads_df.withColumnRenamed("table_name", "fed_by"), "fed_by", "left"
        )
        .groupBy(*table_stats_df.columns)
        .agg(
            sum_or_zero(F.when(is_pending, F.col("count"))).alias("rows_waiting"),
            (elapsed_minutes("mark", F.max("load")) / 60).alias("hours_behind"),
        )
        .orderBy(F.array_position(F.lit(list(load_times)), F.col("table_name")))
    )


def rows_behind_mark(staged: DataFrame, core: DataFrame) -> DataFrame:
    """Return staging rows at or before the core watermark that are 'missing' or 'stale' in core.

    Future merges will not pick these rows up. Both sides are aggregated before the join, so a
    skewed key contributes only one row per load.
    """
    trip_key = F.struct(*TRIP_KEY).alias("trip")
    core_timestamp = F.col("core_timestamp")
    behind_watermark_df = staged.where(
        F.col(LOAD_TIME) <= core.agg(F.max(LOAD_TIME)).scalar()
    )
    problem = F.when(core_timestamp.isNull(), "missing").when(
        core_timestamp < F.col(LOAD_TIME), "stale"
    )
    missed_df = (
        behind_watermark_df.groupBy(trip_key, LOAD_TIME)
        .agg(F.count("*").alias("copies"))
        .join(
            core.groupBy(trip_key).agg(F.max(LOAD_TIME).alias("core_timestamp")),
            "trip",
            "left",
        )
        .select("trip.*", LOAD_TIME, core_timestamp, problem.alias("problem"), "copies")
        .where(F.isnotnull("problem"))
    )
    return repeat_rows(checkpoint(missed_df), "copies")


def change_feed(staged: DataFrame, core: DataFrame) -> DataFrame:
    """Return the action, changed columns and revenue change for each row in the next core merge.

    Like the merge itself, this matches on keys first so that only affected core rows are ranked.
    """
    pending_df = filter_after_watermark(staged, core, LOAD_TIME)
    has_complete_key = all_not_null(*TRIP_KEY)
    matched_df = join_lookup(
        core, Lookup.of(find_matched_keys(core, pending_df, TRIP_KEY)), TRIP_KEY, "semi"
    )
    existing_df = latest_trips(matched_df).select(
        *TRIP_KEY, F.struct(*TRIP_VALUE_COLUMNS).alias("old")
    )
    comparison_df = (
        latest_trips(pending_df.where(has_complete_key))
        .join(existing_df, list(TRIP_KEY), "left")
        .unionByName(pending_df.where(~has_complete_key), allowMissingColumns=True)
    )
    differences = (
        F.when(~F.equal_null(name, f"old.{name}"), name) for name in TRIP_VALUE_COLUMNS
    )
    changed_columns = F.when(F.isnull("old"), "").otherwise(
        F.concat_ws(",", *differences)
    )
    action = F.when(F.isnull("old"), "insert").when(
        F.col("changed_columns") == "", "unchanged"
    )
    total_change = F.zeroifnull("total_amount") - F.zeroifnull("old.total_amount")
    return comparison_df.withColumn("changed_columns", changed_columns).select(
        *TRIP_KEY,
        LOAD_TIME,
        action.otherwise("update").alias("action"),
        "changed_columns",
        total_change.cast("decimal(11,2)").alias("total_change"),
    )


def dimension_rows_per_load(trips: DataFrame) -> DataFrame:
    """Return the date, payment type and vendor dimensions at a grain of one row per id *and load*.

    `rows_for_id` is the fan-out factor when joining facts to such a dimension. The stored
    dimensions avoid this fan-out by keeping only the latest load for each id.
    """
    dimension_keys = {
        catalog.DIM_DATE.name: date_key(PICKUP),
        catalog.DIM_PAYMENT_TYPE.name: F.col("payment_type"),
        catalog.DIM_VENDOR.name: F.col("vendor_id"),
    }
    return (
        trips.groupBy(*alias_columns(updated_ts=F.col(LOAD_TIME), **dimension_keys))
        .agg(F.count("*").alias("trips"))
        .unpivot(["updated_ts", "trips"], list(dimension_keys), "dimension", "id")
        .groupBy("dimension", "id", "updated_ts")
        .agg(F.sum("trips").alias("trips"))
        .withColumn(
            "rows_for_id", F.count("*").over(Window.partitionBy("dimension", "id"))
        )
    )


def dimension_merge_conflicts(staged: DataFrame, core: DataFrame) -> DataFrame:
    """Return the date, payment type and vendor ids that appear in more than one pending load."""
    source_df = dimension_rows_per_load(filter_after_watermark(staged, core, LOAD_TIME))
    return find_merge_conflicts(
        dimension_rows_per_load(core), source_df, ["dimension", "id"]
    )


def rebuild_differences(core: DataFrame, *stored: DataFrame) -> DataFrame:
    """Return the ids where the five stored star schema tables differ from a rebuild from core.

    Identical rows are matched one-to-one, and null is treated as a single id. `problem` is 'extra'
    or 'missing' if the id exists on only one side, otherwise 'different'. Grouping by all columns
    before grouping by id avoids skew from the many fact rows with a null id.
    """
    stored_tables = StarSchema(*stored)._asdict()
    rebuilt_tables = build_star_schema(core)._asdict()
    stored_rows = F.col("stored_rows")
    rebuilt_rows = F.col("rebuilt_rows")
    differences = {}
    for spec in STAR_TABLES:
        sides = {
            "stored_rows": stored_tables[spec.name],
            "rebuilt_rows": rebuilt_tables[spec.name],
        }
        differences[spec.name] = (
            union_labelled(sides, "side")
            .groupBy(*spec.schema.names)
            .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
            .withColumn("unpaired_rows", F.abs(stored_rows - rebuilt_rows))
            .groupBy(F.col(*spec.key).cast("string").alias("id"))
            .agg(
                *(
                    F.sum(count_col).alias(count_col)
                    for count_col in (*sides, "unpaired_rows")
                )
            )
        )
    problem = F.when(rebuilt_rows == 0, "extra").when(stored_rows == 0, "missing")
    mismatched_df = union_labelled(differences, "table_name").where("unpaired_rows > 0")
    return mismatched_df.withColumn("problem", problem.otherwise("different"))
