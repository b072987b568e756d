"""Geospatial helpers for distances, grid cells and the service area."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, all_of, all_not_null, as_column
from farelake.schemas import DROPOFF_POINT, PICKUP_POINT

# A (longitude, latitude) pair of column names.
Point = tuple[str, str]

EARTH_DIAMETER_KM = 12742


class Area(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def covers(self, point: Point) -> Column:
        """Return true where the point lies within the bounding box."""
        longitude, latitude = map(F.col, point)
        return longitude.between(self.west, self.east) & latitude.between(
            self.south, self.north
        )

    def strips(self, point: Point, count: int) -> tuple[Column, Column]:
        """Return the point's (x, y) bin indices, with `count` equal-width bins per axis.

        Indices start at the south-west corner and are null for points outside the box.
        """

        def bin_index(coordinate: str, low: float, high: float) -> Column:
            scaled_offset = (F.col(coordinate).cast("double") - low) * (
                count / (high - low)
            )
            return F.when(
                in_bounds, F.least(scaled_offset.cast("int"), F.lit(count - 1))
            )

        in_bounds = self.covers(point)
        return bin_index(point[0], self.west, self.east), bin_index(
            point[1], self.south, self.north
        )


def great_circle_km(start: Point = PICKUP_POINT, end: Point = DROPOFF_POINT) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    (lon_a, lat_a), (lon_b, lat_b) = map(F.col, start), map(F.col, end)
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    # Rounding error can push the value just outside [0, 1], where asin(sqrt(x)) is undefined.
    half_angle = F.asin(F.sqrt(F.least(F.abs(hav_angle), F.lit(1.0))))
    return F.when(all_not_null(*start, *end), half_angle * EARTH_DIAMETER_KM)


def is_missing_point(point: Point) -> Column:
    """Return true where longitude and latitude are each null or zero."""
    return all_of(F.isnull(name) | (F.col(name) == 0) for name in point)


def grid_cell(point: Point, cells_per_degree: int) -> tuple[Column, Column]:
    """Return the (x, y) indices of the point's grid cell, using exact decimal arithmetic."""
    x, y = (F.floor(F.col(name) * cells_per_degree).cast("int") for name in point)
    return x, y


def cell_id(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Encode a grid cell as a single long that preserves (x, y) sort order."""
    return F.shiftleft(as_column(x).cast("long"), 32) + as_column(y) + 2**31


def cell_columns(cell: ColumnOrName, prefix: str = "cell") -> list[Column]:
    """Decode a `cell_id` into `<prefix>_x` and `<prefix>_y` columns."""
    return [
        F.shiftright(cell, 32).cast("int").alias(f"{prefix}_x"),
        (F.pmod(cell, F.lit(2**32)) - 2**31).cast("int").alias(f"{prefix}_y"),
    ]
