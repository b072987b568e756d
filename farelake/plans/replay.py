"""Replay a backlog of loads with the same result as merging them into staging one at a time.

Late-arriving trips and corrections mean that every load affects most months, so a merge per load
would rewrite the table each time. The only dependency between loads is the passenger fill value,
so the fill values are computed first from a few columns, and many loads are written in one upsert.
"""

import logging
import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null, alias_columns
from farelake.functions.numbers import sum_or_zero
from farelake.functions.times import timestamp_ntz_literal
from farelake.models.repair import valid_passenger_count, passenger_fill_from_mean
from farelake.models.staging import (
    TRIP_VALUE_COLUMNS,
    clean_trips,
    get_latest_trips_with_malformed,
    deduplicate_per_load,
)
from farelake.operators.frames import from_records
from farelake.operators.joins import KeySet
from farelake.operators.materialize import workspace
from farelake.plans.staging import read_raw_since, write_and_quarantine
from farelake.plans.upsert import merge_uncommitted
from farelake.schemas import DOUBLE, LOAD_TIME, LONG, TIMESTAMP, TRIP_KEY, schema
from farelake.sources.catalog import STAGING
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPLAYED_LOAD_SCHEMA = schema(
    load_time=TIMESTAMP,
    passenger_fill=DOUBLE,
    rows_updated=LONG,
    rows_inserted=LONG,
    rows_after=LONG,
    passengers_after=DOUBLE,
)

LOADS_PER_COMMIT = 16

# Columns in tie-breaking order, up to and including the passenger count.
_TIEBREAK_COLUMNS = TRIP_VALUE_COLUMNS[
    : TRIP_VALUE_COLUMNS.index("passenger_count") + 1
]

FillsByLoad = Mapping[datetime, float | None]


def replay_loads(
    warehouse: Warehouse, loads_per_commit: int = LOADS_PER_COMMIT
) -> DataFrame:
    """Merge loads after the staging watermark in order and return a REPLAYED_LOAD_SCHEMA row for each.

    Each load's passenger fill value reflects all earlier loads. Each commit advances the watermark,
    so an interrupted job resumes from the first unmerged load. `loads_per_commit` trades work lost
    on interruption against the number of table rewrites; it does not affect the result.
    """
    staging = warehouse.open(STAGING)
    backlog_df = read_raw_since(warehouse, staging.mark())
    load_times = sorted(
        row[0] for row in backlog_df.select(LOAD_TIME).dropna().distinct().collect()
    )
    # A key containing a null never matches, so each load with that key inserts a new row.
    null_key_load_time = F.when(~all_not_null(*TRIP_KEY), F.col(LOAD_TIME))
    report = []
    for batch_start in range(0, len(load_times), loads_per_commit):
        batch = load_times[batch_start : batch_start + loads_per_commit]
        batch_filter = F.col(LOAD_TIME).between(
            timestamp_ntz_literal(batch[0]), timestamp_ntz_literal(batch[-1])
        )
        raw_df = backlog_df.where(batch_filter)
        outcomes = _compute_converged_outcomes(staging.read(), raw_df, batch)
        latest_df = get_latest_trips_with_malformed(
            raw_df,
            _build_fill_column(_get_fills_by_load(outcomes)),
            own_load=null_key_load_time,
        )
        merge_uncommitted(
            staging, write_and_quarantine(warehouse, staging, latest_df, batch_filter)
        )
        report += outcomes
        log.info(
            "replayed %d of %d loads, up to %s", len(report), len(load_times), batch[-1]
        )
    return from_records(warehouse.spark, report, REPLAYED_LOAD_SCHEMA)


def _compute_converged_outcomes(
    staging_df: DataFrame, raw_df: DataFrame, load_times: list[datetime]
) -> list[Row]:
    """Compute the REPLAYED_LOAD_SCHEMA rows for consecutive loads without writing to staging.

    Uses fixed-point iteration. All fill values start at the current value, which is correct for the
    first load. Each iteration recomputes them from the assumed values and finalizes at least one
    more load. The fill is a rounded mean over the whole table, so one iteration is almost always enough.
    """
    with workspace(raw_df.sparkSession) as materialize:
        # Parse the loads once, using NaN as a placeholder for the fill value.
        trips_df = materialize(
            clean_trips(raw_df, math.nan).select(
                *TRIP_KEY, LOAD_TIME, *_TIEBREAK_COLUMNS
            )
        )
        totals_df = materialize(_aggregate_totals(staging_df))
        matched_totals_df = materialize(
            _aggregate_totals(
                KeySet.of(trips_df, TRIP_KEY).among(staging_df), *TRIP_KEY
            )
        )
        current_fill = totals_df.select(
            passenger_fill_from_mean(F.try_divide("counted", "counted_rows"))
        ).first()[0]
        assumed_fills = dict.fromkeys(load_times, current_fill)
        for _ in load_times:
            filled_count = F.nanvl("passenger_count", _build_fill_column(assumed_fills))
            deltas_df = _compute_deltas(
                matched_totals_df, trips_df.withColumn("passenger_count", filled_count)
            )
            outcomes = _compute_load_outcomes(
                totals_df, deltas_df, load_times
            ).collect()
            if _get_fills_by_load(outcomes) == assumed_fills:
                break
            assumed_fills = _get_fills_by_load(outcomes)
    return sorted(outcomes)


def _get_fills_by_load(outcomes: list[Row]) -> FillsByLoad:
    return {outcome.load_time: outcome.passenger_fill for outcome in outcomes}


def _build_fill_column(fills: FillsByLoad) -> Column:
    load_filters = {
        load_time: F.col(LOAD_TIME) == timestamp_ntz_literal(load_time)
        for load_time in fills
    }
    return F.coalesce(
        *(
            F.when(load_filters[load_time], fill).cast("double")
            for load_time, fill in fills.items()
        )
    )


def _row_contributions() -> dict[str, Column]:
    """Return expressions for a single row's contribution to each table total."""
    return {
        "rows": F.lit(1),
        "passengers": F.zeroifnull("passenger_count"),
        "counted": F.zeroifnull(valid_passenger_count()),
        "counted_rows": valid_passenger_count().isNotNull().cast("int"),
    }


def _aggregate_totals(df: DataFrame, *key: str) -> DataFrame:
    return df.groupBy(*key).agg(
        *(F.sum(expr).alias(name) for name, expr in _row_contributions().items())
    )


def _compute_load_outcomes(
    initial_totals_df: DataFrame, deltas_df: DataFrame, load_times: list[datetime]
) -> DataFrame:
    """Compute REPLAYED_LOAD_SCHEMA rows from the initial totals and deltas, windowing over loads."""
    all_loads_df = from_records(
        initial_totals_df.sparkSession,
        zip(load_times),
        schema(created_timestamp=TIMESTAMP),
    )
    for other_df in (initial_totals_df, all_loads_df):
        deltas_df = deltas_df.unionByName(other_df, allowMissingColumns=True)
    measures = [name for name in deltas_df.columns if name != LOAD_TIME]
    totals_df = deltas_df.groupBy(LOAD_TIME).agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )
    cumulative_window = Window.orderBy(F.asc_nulls_first(LOAD_TIME))
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    mean = F.try_divide(
        F.sum("counted").over(preceding_window),
        F.sum("counted_rows").over(preceding_window),
    )
    return totals_df.select(
        F.col(LOAD_TIME).alias("load_time"),
        passenger_fill_from_mean(mean).alias("passenger_fill"),
        F.col("overwritten").alias("rows_updated"),
        F.col("rows").alias("rows_inserted"),
        F.sum("rows").over(cumulative_window).alias("rows_after"),
        F.sum("passengers").over(cumulative_window).alias("passengers_after"),
    ).where(F.isnotnull("load_time"))


def _compute_deltas(matched_totals_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Compute the change in table totals and the number of rows overwritten, per trip and load.

    `matched_totals_df` holds per-key totals of the matching staging rows and sorts first, with a null
    load time. Each key's window therefore has at most one row per load, regardless of key skew.
    """
    contributions = _row_contributions()
    incoming_df = deduplicate_per_load(trips_df).select(
        *TRIP_KEY, LOAD_TIME, *alias_columns(**contributions)
    )
    versions_df = matched_totals_df.unionByName(incoming_df, allowMissingColumns=True)
    key_window = Window.partitionBy(*TRIP_KEY).orderBy(F.asc_nulls_first(LOAD_TIME))
    can_overwrite = all_not_null(*TRIP_KEY, LOAD_TIME)
    # An incoming record overwrites every existing row with its key, so weight it by that row count.
    weight = F.when(can_overwrite, F.first("rows").over(key_window)).otherwise(1)
    versions_df = versions_df.withColumns(
        {name: F.col(name) * weight for name in contributions}
    )
    overwritten = {
        name: F.zeroifnull(F.when(can_overwrite, F.lag(name).over(key_window)))
        for name in contributions
    }
    return versions_df.select(
        LOAD_TIME,
        overwritten["rows"].alias("overwritten"),
        *((F.col(name) - overwritten[name]).alias(name) for name in contributions),
    ).where(F.isnotnull(LOAD_TIME))
