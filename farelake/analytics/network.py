"""Graph analytics with grid cells as nodes and trips as edges.

Every report first aggregates trips per cell or cell pair on the map side, so later steps scale
with the service area rather than the number of trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import all_non_zero, alias_columns
from farelake.functions.geo import cell_columns, cell_id, grid_cell
from farelake.functions.numbers import money_sum, sum_or_zero
from farelake.functions.times import elapsed_seconds, has_plausible_duration
from farelake.operators.graphs import connected_components, pagerank, shortest_paths
from farelake.operators.materialize import checkpoint
from farelake.operators.percentiles import LOW_CARDINALITY, exact_percentiles
from farelake.schemas import COORDINATES, DROPOFF_POINT, PICKUP_POINT

CELLS_PER_DEGREE = 100

# Adjacency is symmetric, so offsets to four of the eight neighbours cover every pair.
_NEIGHBOUR_OFFSETS = ((1, -1), (1, 0), (1, 1), (0, 1))

# Path cost packs the leg count into these low bits and seconds above them, so fewer legs win ties.
_LEG_BITS = 24


def origin_destination_flows(
    trips: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return trip count, revenue, share of origin trips and reverse trip count per cell pair."""
    trip_count = F.col("trips")
    origin_total = F.sum(trip_count).over(Window.partitionBy("src"))
    pair_total = F.sum(trip_count).over(
        Window.partitionBy(F.least("src", "dst"), F.greatest("src", "dst"))
    )
    reverse_count = F.when(F.col("src") == F.col("dst"), trip_count).otherwise(
        pair_total - trip_count
    )
    return (
        _with_cell_ids(trips, cells_per_degree)
        .groupBy("src", "dst")
        .agg(*alias_columns(trips=F.count("*"), revenue=money_sum("total_amount")))
        .select(
            *cell_columns("src", "from"),
            *cell_columns("dst", "to"),
            "trips",
            "revenue",
            *alias_columns(
                origin_share=trip_count / origin_total, reverse_trips=reverse_count
            ),
        )
    )


def hotspot_regions(
    trips: DataFrame, cells_per_degree: int = 500, one_in: int = 5000
) -> DataFrame:
    """Return hot pickup cells, each labelled with its connected region of adjacent hot cells.

    A cell is hot if it has at least two pickups and at least 1/`one_in` of all pickups, so there
    are at most `one_in` hot cells.
    """
    x, y = grid_cell(PICKUP_POINT, cells_per_degree)
    valid_trips = trips.where(all_non_zero(*PICKUP_POINT))
    total_pickups = valid_trips.agg(F.count("*")).scalar()
    hot_cells = checkpoint(
        valid_trips.groupBy(*alias_columns(cell_x=x, cell_y=y))
        .agg(F.count("*").alias("trips"))
        .where((F.col("trips") >= 2) & (F.col("trips") * one_in >= total_pickups))
        .withColumn("node", cell_id("cell_x", "cell_y"))
    )
    neighbour_ids = F.array(
        *(
            cell_id(F.col("cell_x") + dx, F.col("cell_y") + dy)
            for dx, dy in _NEIGHBOUR_OFFSETS
        )
    )
    candidate_edges = hot_cells.select(
        F.col("node").alias("src"), F.explode(neighbour_ids).alias("dst")
    )
    edges = candidate_edges.join(
        hot_cells.select(F.col("node").alias("dst")), "dst", "semi"
    )
    region_window = Window.partitionBy("region")
    return (
        hot_cells.join(connected_components(edges), "node", "left")
        .withColumn("region", F.coalesce("component", "node"))
        .select(
            "cell_x",
            "cell_y",
            "trips",
            *cell_columns("region", "region"),
            F.count("*").over(region_window).alias("region_cells"),
            F.sum("trips").over(region_window).alias("region_trips"),
        )
    )


def cell_flow_rank(
    trips: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return departures, arrivals and a trip-weighted PageRank `score` for each cell."""
    by_cell_pair = _with_cell_ids(trips, cells_per_degree).groupBy("src", "dst")
    edges = checkpoint(by_cell_pair.agg(F.count("*").alias("weight")))
    cell_traffic = (
        edges.unpivot("weight", ["src", "dst"], "end", "node")
        .groupBy("node")
        .agg(
            sum_or_zero(F.when(F.col("end") == "src", F.col("weight"))).alias(
                "departures"
            ),
            sum_or_zero(F.when(F.col("end") == "dst", F.col("weight"))).alias(
                "arrivals"
            ),
        )
    )
    ranked_cells = cell_traffic.join(pagerank(edges), "node")
    return ranked_cells.select(*cell_columns("node"), "departures", "arrivals", "score")


def cell_travel_times(
    trips: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return shortest-path `travel_seconds` and `legs` from the busiest pickup cell to each cell.

    Each leg (edge) is weighted by its median trip duration, and ties go to the path with fewer
    legs. Durations are whole seconds up to three hours, so even the busiest leg has only
    thousands of distinct values.
    """
    valid_trips = _with_cell_ids(
        trips.where(has_plausible_duration()), cells_per_degree
    )
    valid_trips = valid_trips.withColumn("seconds", elapsed_seconds().cast("long"))
    leg_medians = checkpoint(
        exact_percentiles(valid_trips, ["src", "dst"], "seconds", [50], LOW_CARDINALITY)
    )
    busiest_cell = (
        leg_medians.groupBy(F.col("src").alias("node"))
        .agg(F.sum("value_count").alias("pickups"))
        .orderBy(F.desc("pickups"), "node")
        .limit(1)
    )
    edges = leg_medians.withColumn("weight", F.shiftleft("p50", _LEG_BITS) + 1)
    return shortest_paths(edges, busiest_cell).select(
        *cell_columns("node"),
        F.shiftright("cost", _LEG_BITS).alias("travel_seconds"),
        (F.col("cost") % 2**_LEG_BITS).cast("int").alias("legs"),
    )


def _with_cell_ids(trips: DataFrame, cells_per_degree: int) -> DataFrame:
    """Drop trips with a null or zero coordinate and add `src` and `dst` cell ids."""
    endpoints = {"src": PICKUP_POINT, "dst": DROPOFF_POINT}
    cell_ids = {
        name: cell_id(*grid_cell(point, cells_per_degree))
        for name, point in endpoints.items()
    }
    return trips.where(all_non_zero(*COORDINATES)).withColumns(cell_ids)
