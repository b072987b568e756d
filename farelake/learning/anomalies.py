"""Histogram-based anomaly detection for data quality issues that no fixed rule covers.

Each signal bins one trip feature within a peer group of trips expected to have similar values.
The model captures the frequency of each bin per peer group. A trip's `surprise` for a signal is
ln(count of the peer group's most frequent bin / count of the trip's bin), and its anomaly score
is the sum over all signals. The number of bins and peer groups is fixed, so the model has a few
thousand rows regardless of input size.
"""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns, sum_of
from farelake.functions.geo import Area, Point, great_circle_km
from farelake.functions.labels import CARD, FLAT_FARE
from farelake.functions.times import elapsed_minutes
from farelake.schemas import (
    CHARGES,
    DROPOFF_POINT,
    LOAD_TIME,
    PICKUP,
    PICKUP_POINT,
    TRIP_KEY,
)

ANOMALY_MODEL = "anomaly_model"

_LOG_BINS = 31
_GRID_BINS_PER_AXIS = 20


class _Bins(NamedTuple):
    """A binning of trips, where `of_trip` is the bin index in the range [0, `size`)."""

    of_trip: Column
    size: int


class _Signal(NamedTuple):
    """A trip's peer group and feature bin. A slot is the flat index of a (peer group, bin) pair."""

    peers: _Bins
    bins: _Bins

    @property
    def slots(self) -> _Bins:
        return _cross_bins(self.peers, self.bins)


def fit_anomaly_model(trips: DataFrame, area: Area) -> DataFrame:
    """Compute the `surprise` of each observed (signal, slot) in a single map-side aggregation."""
    signals = _build_signals(area)
    signal_index = F.col("number")
    bins_per_group = F.get(
        F.lit([signal.bins.size for signal in signals.values()]), signal_index
    )
    peer_window = Window.partitionBy(
        signal_index, F.floor(F.col("slot") / bins_per_group)
    )
    return (
        trips.select(
            *(signal.slots.of_trip.alias(name) for name, signal in signals.items())
        )
        .select(F.posexplode_outer(F.array(*signals)).alias("number", "slot"))
        .groupBy("number", "slot")
        .count()
        .select(
            F.get(F.lit(list(signals)), signal_index).alias("signal"),
            "slot",
            F.ln(F.max("count").over(peer_window) / F.col("count")).alias("surprise"),
        )
    )


def score_trips(trips: DataFrame, model: DataFrame, area: Area) -> DataFrame:
    """Return each trip's key, load time, `anomaly_score`, `main_signal` and `main_surprise`.

    Bins not seen in training get the model's maximum surprise. The model is inlined as one
    constant array per signal to avoid a join.
    """
    surprise_lookup = {(row.signal, row.slot): row.surprise for row in model.collect()}
    default = max(surprise_lookup.values(), default=0.0)
    surprises = {}
    for name, signal in _build_signals(area).items():
        slots = signal.slots
        lookup_json = json.dumps(
            [surprise_lookup.get((name, slot), default) for slot in range(slots.size)]
        )
        surprises[name] = F.get(
            F.from_json(F.lit(lookup_json), "array<double>"), slots.of_trip
        )
    max_surprise = F.array_max("surprises")
    max_position = F.array_position("surprises", max_surprise).cast("int")
    return (
        trips.select(*TRIP_KEY, LOAD_TIME, *alias_columns(**surprises))
        .withColumns(
            {"anomaly_score": sum_of(surprises), "surprises": F.array(*surprises)}
        )
        .select(
            *TRIP_KEY,
            LOAD_TIME,
            "anomaly_score",
            F.when(
                max_surprise > 0, F.element_at(F.lit(list(surprises)), max_position)
            ).alias("main_signal"),
            max_surprise.alias("main_surprise"),
        )
    )


def _build_signals(area: Area) -> dict[str, _Signal]:
    global_group = _Bins(F.lit(0), 1)
    distance_bins = _log_bins(F.col("trip_distance"), unit=1, width=0.35)
    tariff_bins = _cross_bins(distance_bins, _flag_bins("ratecode_id", FLAT_FARE))
    tip_ratio = F.try_divide(F.col("tip_amount").cast("double"), "fare_amount")
    total_discrepancy = F.col("total_amount") - sum_of(CHARGES)
    return {
        "distance": _Signal(global_group, distance_bins),
        "duration": _Signal(
            distance_bins, _log_bins(elapsed_minutes(), unit=2, width=0.35)
        ),
        "straight_line": _Signal(
            distance_bins, _log_bins(great_circle_km(), unit=1, width=0.35)
        ),
        "fare": _Signal(
            tariff_bins, _log_bins(F.col("fare_amount"), unit=2, width=0.35)
        ),
        "tip": _Signal(
            _flag_bins("payment_type", CARD), _log_bins(tip_ratio, unit=0.01, width=3)
        ),
        "total": _Signal(
            global_group, _log_bins(total_discrepancy, unit=0.001, width=3)
        ),
        "passengers": _Signal(
            global_group, _log_bins(F.col("passenger_count"), unit=0.15, width=3)
        ),
        "pickup_place": _Signal(global_group, _area_bins(PICKUP_POINT, area)),
        "dropoff_place": _Signal(global_group, _area_bins(DROPOFF_POINT, area)),
        "clock": _Signal(
            global_group,
            _log_bins(F.datediff(LOAD_TIME, PICKUP) + 1, unit=0.4, width=3),
        ),
    }


def _log_bins(value: Column, unit: float, width: float) -> _Bins:
    """Bin a value on a symmetric log (asinh) scale.

    Bins are about `unit` wide near zero and grow by a factor of exp(`width`) in both directions.
    """
    bound = width * _LOG_BINS / 2
    scaled = F.asinh(value.cast("double") * (1 / unit))
    return _with_null_bin(
        F.width_bucket(scaled, F.lit(-bound), F.lit(bound), _LOG_BINS), _LOG_BINS + 2
    )


def _area_bins(point: Point, area: Area) -> _Bins:
    lon_bin, lat_bin = area.strips(point, _GRID_BINS_PER_AXIS)
    return _with_null_bin(
        lon_bin * _GRID_BINS_PER_AXIS + lat_bin, _GRID_BINS_PER_AXIS**2
    )


def _flag_bins(name: str, code: int) -> _Bins:
    return _Bins(F.col(name).eqNullSafe(code).cast("int"), 2)


def _with_null_bin(index: Column, n_bins: int) -> _Bins:
    return _Bins(F.coalesce(index.cast("int"), F.lit(n_bins)), n_bins + 1)


def _cross_bins(major: _Bins, minor: _Bins) -> _Bins:
    return _Bins(major.of_trip * minor.size + minor.of_trip, major.size * minor.size)
