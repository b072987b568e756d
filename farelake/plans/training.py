"""Retrain the persisted models on the core table, and run batch inference with them."""

from pyspark.sql import DataFrame

from farelake.functions.geo import Area
from farelake.learning import anomalies, cash, duration, zones
from farelake.learning.anomalies import ANOMALY_MODEL
from farelake.learning.cash import CASH_MODEL
from farelake.learning.duration import DURATION_MODEL
from farelake.learning.linear import LinearModel
from farelake.learning.zones import ZONE_TABLE
from farelake.models.parsing import parse_trips
from farelake.models.repair import passenger_fill
from farelake.operators.materialize import checkpoint
from farelake.session import run_concurrently
from farelake.sources.catalog import CORE, RAW, STAGING
from farelake.sources.warehouse import Warehouse


def train_models(warehouse: Warehouse, area: Area) -> None:
    """Train and save the duration, cash and anomaly models and pickup zones for a service area.

    All four are trained before any is saved, because they must use the same area.
    """
    spark = warehouse.spark
    trips = warehouse.read(CORE)
    trainers = {
        ANOMALY_MODEL: lambda: checkpoint(anomalies.fit_anomaly_model(trips, area)),
        ZONE_TABLE: lambda: zones.fit_zones(trips, area),
        CASH_MODEL: lambda: cash.fit_cash_model(trips, area).to_table(spark),
        DURATION_MODEL: lambda: duration.fit_duration_model(trips, area).to_table(
            spark
        ),
    }
    for name, model in zip(
        trainers, run_concurrently(spark, *trainers.values()), strict=True
    ):
        warehouse.save(name, model)


def anomaly_scores(warehouse: Warehouse) -> DataFrame:
    """Return an anomaly score for every core trip, including trips loaded after training."""
    model = warehouse.load(ANOMALY_MODEL)
    return anomalies.score_trips(
        warehouse.read(CORE), model, _load_duration_model(warehouse).area
    )


def cash_probabilities(warehouse: Warehouse) -> DataFrame:
    """Return core trips with a missing or unknown payment type, and their cash probability."""
    unknown_payment_trips = warehouse.read(CORE).where(cash.is_payment_unknown())
    return cash.with_cash_probability(
        unknown_payment_trips, LinearModel.from_table(warehouse.load(CASH_MODEL))
    )


def repaired_trips(warehouse: Warehouse) -> DataFrame:
    """Parse and repair raw trips, imputing missing timestamps with the duration model."""
    parsed_trips = parse_trips(warehouse.read(RAW))
    fill = passenger_fill(warehouse.open(STAGING).read())
    return duration.repair_with_model(
        parsed_trips, _load_duration_model(warehouse), fill
    )


def flows_between_zones(warehouse: Warehouse) -> DataFrame:
    """Aggregate core trip counts and revenue between the saved zones."""
    saved_zones = warehouse.load(ZONE_TABLE)
    return zones.zone_flows(
        warehouse.read(CORE), saved_zones, _load_duration_model(warehouse).area
    )


def _load_duration_model(warehouse: Warehouse) -> LinearModel:
    return LinearModel.from_table(warehouse.load(DURATION_MODEL))
