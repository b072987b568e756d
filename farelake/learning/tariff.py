"""Least-squares estimation of each vendor's metered tariff from its trips."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns
from farelake.functions.labels import METERED_FARE
from farelake.learning.duration import filter_plausible_trips

# Miles and minutes are collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12

_VARIABLES = ("miles", "minutes", "fare")


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit `base_fare`, `per_mile` and `per_minute` per vendor by least squares and report `rmse`.

    All four are null if the fit has no unique solution. With two regressors there is a closed-form
    solution in means and covariances, so all vendors are fitted in a single map-side aggregation.
    """
    variable_pairs = combinations_with_replacement(_VARIABLES, 2)
    moments_df = (
        filter_plausible_trips(trips)
        .where((F.col("ratecode_id") == METERED_FARE) & (F.col("fare_amount") > 0))
        .withColumns(
            {
                "miles": F.col("trip_distance"),
                "fare": F.col("fare_amount").cast("double"),
            }
        )
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("trips"),
            *(F.avg(name).alias(f"mean_{name}") for name in _VARIABLES),
            *(F.covar_pop(a, b).alias(f"{a}_by_{b}") for a, b in variable_pairs),
        )
        .where(F.col("trips") >= min_trips)
    )
    per_mile = _partial_slope("miles", beside="minutes")
    per_minute = _partial_slope("minutes", beside="miles")
    mean_variable_fare = per_mile * F.col("mean_miles") + per_minute * F.col(
        "mean_minutes"
    )
    explained_variance = per_mile * _cov("miles", "fare") + per_minute * _cov(
        "minutes", "fare"
    )
    return moments_df.select(
        "vendor_id",
        "trips",
        *alias_columns(
            base_fare=F.col("mean_fare") - mean_variable_fare,
            per_mile=per_mile,
            per_minute=per_minute,
            rmse=F.sqrt(F.abs(_cov("fare", "fare") - explained_variance)),
        ),
    )


def _cov(*pair: str) -> Column:
    return F.col("_by_".join(sorted(pair, key=_VARIABLES.index)))


def _partial_slope(regressor: str, beside: str) -> Column:
    """Solve for the fare coefficient of `regressor` by Cramer's rule, controlling for `beside`."""
    variance_product = _cov(regressor, regressor) * _cov(beside, beside)
    covariance = _cov(regressor, beside)
    determinant = variance_product - covariance * covariance
    numerator = (
        _cov(regressor, "fare") * _cov(beside, beside)
        - _cov(beside, "fare") * covariance
    )
    return F.when(
        determinant > variance_product * _COLLINEARITY_TOLERANCE,
        F.try_divide(numerator, determinant),
    )
