"""Streaming aggregations: weekly trip counts, data quality metrics per load and demand per cell."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.columns import all_non_zero, all_not_null, alias_columns
from farelake.functions.geo import grid_cell
from farelake.functions.numbers import money_sum
from farelake.functions.times import is_known
from farelake.models.growth import WEEK_COLUMNS, derive_week_columns, with_growth_rate
from farelake.models.staging import clean_trips
from farelake.operators.materialize import cached
from farelake.plans.upsert import get_partitions
from farelake.schemas import DROPOFF, LOAD_TIME, PICKUP, PICKUP_POINT, TRIP_KEY
from farelake.sources.catalog import DEMAND, LIVE_GROWTH, LOAD_METRICS, SEEN_TRIPS
from farelake.sources.table import FolderPartitions, Table
from farelake.sources.warehouse import Warehouse
from farelake.streaming.runner import Batch, start_stream

LATENESS_THRESHOLD = timedelta(days=15)
DEMAND_CELLS_PER_DEGREE = 100


def track_weekly_growth(
    warehouse: Warehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain LIVE_GROWTH from raw rows, deduplicating trips within and across batches.

    SEEN_TRIPS stores the keys already counted. A batch reads only the month partitions it touches.
    """

    def aggregate_weekly(weekly_counts: DataFrame) -> DataFrame:
        totals = weekly_counts.groupBy(*WEEK_COLUMNS).agg(
            F.sum("total_trips").alias("total_trips")
        )
        return with_growth_rate(totals)

    def count_new_trips(batch: Batch) -> None:
        seen_table = warehouse.open(SEEN_TRIPS)
        if not batch.is_due(seen_table):
            return
        new_folders = _write_new_keys(
            seen_table, clean_trips(batch.rows).select(*TRIP_KEY).distinct()
        )
        by_day = seen_table.read_folders(new_folders).groupBy(
            F.to_date(PICKUP).alias("day")
        )
        new_counts = by_day.agg(
            F.count_if(all_not_null(*TRIP_KEY)).alias("total_trips")
        ).select(
            *derive_week_columns("day"),
            "total_trips",
            F.lit(None).alias("wow_growth_rate")
        )
        # Update the report first: once the keys are committed, a replayed batch finds no new trips.
        batch.fold(warehouse.open(LIVE_GROWTH), new_counts, aggregate_weekly)
        batch.commit(seen_table, new_folders)

    return start_stream(warehouse, "weekly_growth", raw, count_new_trips, interval)


def monitor_loads(
    warehouse: Warehouse, raw: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain LOAD_METRICS: total, incomplete, reversed, late and future-dated rows per load.

    The aggregation state is only one row per load, so it can be retained indefinitely.
    """
    pickup, dropoff, load_time = map(F.col, (PICKUP, DROPOFF, LOAD_TIME))
    counts = alias_columns(
        row_count=F.count("*"),
        null_vendor=F.count_if(F.isnull("vendorid")),
        missing_time=F.count_if(~all_not_null(PICKUP, DROPOFF)),
        reversed_time=F.count_if(pickup > dropoff),
        late_trips=F.count_if(load_time - pickup > F.lit(LATENESS_THRESHOLD)),
        future_trips=F.count_if(pickup > load_time),
    )

    def overwrite_metrics(batch: Batch) -> None:
        warehouse.open(LOAD_METRICS).replace(batch.rows)

    metrics = raw.groupBy(LOAD_TIME).agg(*counts)
    return start_stream(
        warehouse, "load_metrics", metrics, overwrite_metrics, interval, "complete"
    )


def track_demand(
    warehouse: Warehouse, trips: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain DEMAND: pickups and revenue per grid cell in 1-hour windows sliding by 30 min."""
    x, y = grid_cell(PICKUP_POINT, DEMAND_CELLS_PER_DEGREE)
    window = F.window(PICKUP, "60 minutes", "30 minutes")
    windowed_pickups = (
        get_valid_pickups(trips)
        .withColumns({"cell_x": x, "cell_y": y})
        .select(
            window["start"].alias("window_start"),
            "cell_x",
            "cell_y",
            "trips",
            "revenue",
        )
    )

    def aggregate_demand(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("window_start", "cell_x", "cell_y")
        return grouped.agg(
            *alias_columns(trips=F.sum("trips"), revenue=money_sum("revenue"))
        )

    def upsert_demand(batch: Batch) -> None:
        batch.fold(
            warehouse.open(DEMAND), aggregate_demand(batch.rows), aggregate_demand
        )

    return start_stream(warehouse, "demand", windowed_pickups, upsert_demand, interval)


def get_valid_pickups(trips: DataFrame) -> DataFrame:
    """Return pickups with a known time and location, adding `trips` (always 1) and `revenue`."""
    measures = alias_columns(
        trips=F.lit(1).cast("long"), revenue=F.zeroifnull("total_amount")
    )
    valid_trips = trips.where(all_non_zero(*PICKUP_POINT) & is_known(PICKUP))
    return valid_trips.select(*PICKUP_POINT, PICKUP, *measures)


def _write_new_keys(seen_table: Table, keys: DataFrame) -> FolderPartitions:
    if not seen_table.has_files():
        return seen_table.write(keys)
    with cached(keys):
        return seen_table.write(
            keys.join(
                seen_table.read(get_partitions(seen_table, keys)),
                list(TRIP_KEY),
                "anti",
            )
        )
