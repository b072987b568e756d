"""Queries that run each model on a directory of exported tables, predicting on holdout trips."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.geo import Area
from farelake.functions.labels import CARD, CASH
from farelake.functions.times import timestamp_ntz_literal
from farelake.learning import anomalies, cash, duration, forecast, tariff, zones
from farelake.learning.linear import LinearModel
from farelake.models.parsing import parse_trips
from farelake.models.repair import passenger_fill
from farelake.schemas import PICKUP, TRIP_KEY
from farelake.sources.catalog import CORE, RAW, STAGING
from farelake.sources.exports import read_export, save_to_scratch_warehouse

SERVICE_AREA = Area(west=-69, east=-68, south=38, north=39)
HELD_OUT_FROM = datetime(2015, 12, 21)
FORECAST_FROM = date(2016, 1, 4)


def learn_trip_duration(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train and save a trip duration model, then return its predictions for the holdout set."""
    trips = read_export(spark, data_dir, CORE)
    is_holdout = F.col(PICKUP) >= timestamp_ntz_literal(holdout_start)
    fitted_model = duration.fit_duration_model(trips.where(~is_holdout), SERVICE_AREA)
    model = LinearModel.from_table(
        save_to_scratch_warehouse(duration.DURATION_MODEL, fitted_model.to_table(spark))
    )
    predictions_df = duration.with_predicted_minutes(
        duration.filter_plausible_trips(trips.where(is_holdout)), model
    )
    return predictions_df.select(
        *TRIP_KEY,
        "trip_distance",
        F.col("minutes").alias("actual_minutes"),
        "predicted_minutes"
    )


def trips_repaired_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and repair raw trips, imputing timestamps with a duration model trained on core."""
    model = duration.fit_duration_model(
        read_export(spark, data_dir, CORE), SERVICE_AREA
    )
    fill_value = passenger_fill(read_export(spark, data_dir, STAGING))
    return duration.repair_with_model(
        parse_trips(read_export(spark, data_dir, RAW)), model, fill_value
    )


def learn_cash_payment(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train the cash model, then score holdout trips and trips with an unknown payment type."""
    trips = read_export(spark, data_dir, CORE)
    payment_type = F.col("payment_type")
    is_holdout = F.col(PICKUP) >= timestamp_ntz_literal(holdout_start)
    model = cash.fit_cash_model(trips.where(~is_holdout), SERVICE_AREA)
    should_score = (
        is_holdout & payment_type.isin(CARD, CASH)
    ) | cash.is_payment_unknown()
    scored_df = cash.with_cash_probability(trips.where(should_score), model)
    return scored_df.select(*TRIP_KEY, payment_type, "cash_probability")


def learn_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's base fare, per-mile rate and per-minute rate from its trips."""
    return tariff.fit_tariffs(read_export(spark, data_dir, CORE))


def learn_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups into twelve zones, then save and return them as a dimension table."""
    zones_df = zones.fit_zones(read_export(spark, data_dir, CORE), SERVICE_AREA)
    return save_to_scratch_warehouse(zones.ZONE_TABLE, zones_df)


def pickup_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit pickup zones and return trip counts and revenue by origin and destination zone."""
    trips = read_export(spark, data_dir, CORE)
    return zones.zone_flows(trips, learn_pickup_zones(spark, data_dir), SERVICE_AREA)


def forecast_daily_trips(
    spark: SparkSession, data_dir: str, start: date = FORECAST_FROM
) -> DataFrame:
    """Return a two-week forecast of daily trip volume alongside the actual counts."""
    return forecast.forecast_daily_trips(read_export(spark, data_dir, CORE), start)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the anomaly model, then return an anomaly score for every trip."""
    trips = read_export(spark, data_dir, CORE)
    model = save_to_scratch_warehouse(
        anomalies.ANOMALY_MODEL, anomalies.fit_anomaly_model(trips, SERVICE_AREA)
    )
    return anomalies.score_trips(trips, model, SERVICE_AREA)
