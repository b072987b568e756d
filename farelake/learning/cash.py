"""Logistic regression model that predicts whether a trip is paid in cash or by card."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.geo import Area
from farelake.functions.labels import CARD, CASH, UNKNOWN_PAYMENT
from farelake.learning.linear import (
    INTERCEPT,
    Design,
    LinearModel,
    fit_weights,
    trip_design,
)
from farelake.schemas import PICKUP

CASH_MODEL = "cash_model"


def is_payment_unknown() -> Column:
    """Return true for trips that need a prediction because the payment type is null or unknown."""
    return F.isnull("payment_type") | (F.col("payment_type") == UNKNOWN_PAYMENT)


def fit_cash_model(trips: DataFrame, area: Area) -> LinearModel:
    """Fit the log-odds of cash payment on trips paid in cash or by card.

    Falls back to a probability of 0.5 if there is no training data. Amounts are excluded from the
    features because tips are recorded only for card payments and would leak the label.
    """
    payment_type = F.col("payment_type")
    train_df = trips.where(payment_type.isin(CARD, CASH))
    is_cash = (payment_type == CASH).cast("double")
    weights = fit_weights(
        train_df, _build_design(area), is_cash, "binomial", penalty=0.003
    )
    return LinearModel(area, weights or {INTERCEPT: 0.0})


def with_cash_probability(trips: DataFrame, model: LinearModel) -> DataFrame:
    """Add a non-null `cash_probability` column."""
    scored_df = model.with_score(trips, _build_design(model.area))
    return scored_df.withColumn(
        "cash_probability", 1 / (1 + F.exp(-F.col("score")))
    ).drop("score")


def _build_design(area: Area) -> Design:
    return trip_design(area, F.col(PICKUP)).with_flag(
        "party", F.col("passenger_count") >= 2
    )
