"""K-means clustering of pickup locations into zones that reports can group by."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns
from farelake.functions.geo import Area, Point
from farelake.functions.numbers import money_sum
from farelake.operators.frames import from_records
from farelake.operators.materialize import checkpoint
from farelake.schemas import DOUBLE, DROPOFF_POINT, INT, LONG, PICKUP_POINT, schema
from farelake.session import run_concurrently

Centre = tuple[float, float]

ZONE_TABLE = "dim_pickup_zone"
ZONE_SCHEMA = schema(
    zone_id=INT,
    centre_longitude=DOUBLE,
    centre_latitude=DOUBLE,
    trips=LONG,
    squared_distance=DOUBLE,
)

_CELLS_PER_DEGREE = 500
_SEEDS = (1, 2, 3)


def fit_zones(trips: DataFrame, area: Area, n_zones: int = 12) -> DataFrame:
    """Cluster the pickups in the service area and return one ZONE_SCHEMA row per cluster centre.

    Every zone has at least one trip. Fewer than `n_zones` zones are returned only if there are
    fewer distinct points.
    """
    points_df = _cast_point_to_double(
        trips.where(area.covers(PICKUP_POINT)), PICKUP_POINT
    ).select(*PICKUP_POINT)
    centres, clusters = _fit_kmeans_centres(points_df, n_zones), []
    while centres:
        assigned_df = _with_nearest_zone(points_df, PICKUP_POINT, centres, "zone_id")
        zone_stats = (
            assigned_df.groupBy("zone_id")
            .agg(F.count("*"), F.sum("squared_distance"))
            .collect()
        )
        clusters = [
            (centres[zone_id - 1], count, sse)
            for zone_id, count, sse in sorted(zone_stats)
        ]
        if len(clusters) == n_zones or not any(sse for _, _, sse in clusters):
            break
        # Too few non-empty clusters: seed a new one at the point farthest from its nearest centre.
        farthest = assigned_df.orderBy(
            F.desc("squared_distance"), *PICKUP_POINT
        ).first()
        centres = sorted([*(centre for centre, _, _ in clusters), farthest[:2]])
    rows = [
        (zone_id, *centre, *stats)
        for zone_id, (centre, *stats) in enumerate(clusters, start=1)
    ]
    return from_records(trips.sparkSession, rows, ZONE_SCHEMA).coalesce(1)


def zone_flows(trips: DataFrame, zones_df: DataFrame, area: Area) -> DataFrame:
    """Aggregate trip counts and revenue by origin and destination zone.

    A pickup or drop-off outside the service area gets a null zone.
    """
    centres = [
        (zone.centre_longitude, zone.centre_latitude)
        for zone in sorted(zones_df.collect())
    ]
    for zone_col, point in {
        "from_zone": PICKUP_POINT,
        "to_zone": DROPOFF_POINT,
    }.items():
        trips = _cast_point_to_double(
            trips.withColumn("is_inside", area.covers(point)), point
        )
        trips = _with_nearest_zone(trips, point, centres, zone_col)
        trips = trips.withColumn(zone_col, F.when(F.col("is_inside"), F.col(zone_col)))
    flows = trips.groupBy("from_zone", "to_zone")
    return flows.agg(
        *alias_columns(trips=F.count("*"), revenue=money_sum("total_amount"))
    )


def _cast_point_to_double(df: DataFrame, point: Point) -> DataFrame:
    return df.withColumns({axis: F.col(axis).cast("double") for axis in point})


def _with_nearest_zone(
    df: DataFrame, point: Point, centres: Sequence[Centre], zone_col: str
) -> DataFrame:
    """Add the nearest centre's 1-based index as `zone_col`, and the `squared_distance` to it.

    Ties resolve to the lowest index.
    """

    def squared_distance(centre: Centre) -> Column:
        dx, dy = (
            F.col(axis) - coordinate
            for axis, coordinate in zip(point, centre, strict=True)
        )
        return dx * dx + dy * dy

    distances = F.array(*map(squared_distance, centres)).cast("array<double>")
    nearest_zone = F.array_position("distances", F.array_min("distances")).cast("int")
    return (
        df.withColumn("distances", distances)
        .withColumns(
            {zone_col: nearest_zone, "squared_distance": F.array_min("distances")}
        )
        .drop("distances")
    )


def _fit_kmeans_centres(points_df: DataFrame, n_zones: int) -> list[Centre]:
    """Run k-means with several seeds and return the centres of the lowest-cost model.

    Training uses weighted grid cells rather than individual trips. If there are at most `n_zones`
    cells, clustering is skipped and each cell becomes a centre.
    """
    cells_df = checkpoint(
        points_df.groupBy(
            *(F.floor(F.col(axis) * _CELLS_PER_DEGREE) for axis in PICKUP_POINT)
        ).agg(
            array_to_vector(F.array(*map(F.avg, PICKUP_POINT))).alias("features"),
            F.count("*").alias("weight"),
        )
    )
    if len(first_cells := cells_df.head(n_zones + 1)) <= n_zones:
        return sorted(tuple(cell.features.toArray().tolist()) for cell in first_cells)
    fit_tasks = (
        partial(KMeans(k=n_zones, seed=seed, weightCol="weight").fit, cells_df)
        for seed in _SEEDS
    )
    best_model = min(
        run_concurrently(points_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted({tuple(centre.tolist()) for centre in best_model.clusterCenters()})
