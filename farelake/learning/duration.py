"""Regression model that predicts trip duration from distance, time and location."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.geo import Area
from farelake.functions.times import (
    PLAUSIBLE_MINUTES,
    elapsed_minutes,
    has_plausible_duration,
)
from farelake.learning.linear import (
    INTERCEPT,
    MAX_MILES,
    LinearModel,
    fit_weights,
    trip_design,
)
from farelake.models.repair import ASSUMED_MPH, repair_trips, repairs
from farelake.schemas import DROPOFF, PICKUP

DURATION_MODEL = "duration_model"


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose distance and duration are valid for training, and add a `minutes` column."""
    distance = F.col("trip_distance")
    is_plausible = (distance > 0) & (distance <= MAX_MILES) & has_plausible_duration()
    return trips.where(is_plausible).withColumn("minutes", elapsed_minutes())


def fit_duration_model(trips: DataFrame, area: Area) -> LinearModel:
    """Fit a model of log(minutes per mile) in a single scan of the plausible trips.

    Congestion has a multiplicative effect on duration, which is additive in log space. With no
    training data, the model falls back to the fixed speed assumed by the repair rules.
    """
    design = trip_design(area, F.col(PICKUP))
    log_pace = F.ln("minutes") - F.ln("trip_distance")
    weights = fit_weights(
        filter_plausible_trips(trips), design, log_pace, "gaussian", penalty=0.001
    )
    return LinearModel(area, weights or {INTERCEPT: math.log(60 / ASSUMED_MPH)})


def with_predicted_minutes(
    trips: DataFrame, model: LinearModel, start_col: str = PICKUP
) -> DataFrame:
    """Add a `predicted_minutes` column, clamped to the duration range used for training."""
    min_minutes, max_minutes = (F.lit(float(minutes)) for minutes in PLAUSIBLE_MINUTES)
    minutes = F.least(
        F.greatest(F.col("trip_distance") * F.exp("score"), min_minutes), max_minutes
    )
    scored_df = model.with_score(trips, trip_design(model.area, F.col(start_col)))
    return scored_df.withColumn("predicted_minutes", minutes).drop("score")


def repair_with_model(
    parsed_df: DataFrame, model: LinearModel, fill_value: float | None = None
) -> DataFrame:
    """Run `repair_trips`, imputing missing timestamps with the model instead of a fixed speed.

    If the pickup timestamp needs repair, the time features come from the drop-off timestamp.
    """
    reference_time = F.when(repairs()["pickup_estimated"], F.col(DROPOFF)).otherwise(
        F.col(PICKUP)
    )
    predictions_df = with_predicted_minutes(
        parsed_df.withColumn("trusted_time", reference_time), model, "trusted_time"
    )
    rounded_minutes = F.round("predicted_minutes").cast("int")
    return repair_trips(predictions_df, fill_value, rounded_minutes).select(
        *parsed_df.columns
    )
