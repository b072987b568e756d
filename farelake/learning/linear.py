"""Linear models on trip distance, time and location, fitted with MLlib and scored in Spark SQL.

Inputs are discretized to bound the number of distinct combinations. A single scan aggregates the
trips per combination on the map side, and the solver iterates over only those weighted rows. This
produces the same model as fitting on the individual trips.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns
from farelake.functions.geo import Area
from farelake.operators.frames import from_records
from farelake.operators.materialize import checkpoint
from farelake.schemas import DOUBLE, PICKUP_POINT, TEXT, schema

INTERCEPT = "intercept"

# Trip distances are clamped to this range.
MIN_MILES, MAX_MILES = 0.1, 100

_STEPS_PER_LOG_MILE = 4
_GRID_BINS_PER_AXIS = 20
_HOUR_FEATURES = [f"hour_{hour}" for hour in range(24)]

_TERM_SCHEMA = schema(
    feature=TEXT, weight=DOUBLE, **dict.fromkeys(Area._fields, DOUBLE)
)


@dataclass(frozen=True)
class Design:
    """A model's discretized `inputs` and the `features` derived from them as SQL expressions.

    In addition, the `start_hour` input is one-hot encoded, with one weight per hour.
    """

    inputs: Mapping[str, Column]
    features: Mapping[str, str]

    def with_flag(self, name: str, condition: Column) -> "Design":
        """Return a copy of the design with `condition` added as both an input and a feature."""
        return Design({**self.inputs, name: condition}, {**self.features, name: name})

    def vector(self) -> Column:
        """Assemble the features, followed by the one-hot encoded hour, into an MLlib vector."""
        hour_flags = (f"start_hour = {hour}" for hour in range(len(_HOUR_FEATURES)))
        values = (
            _null_to_zero_sql(feature)
            for feature in (*self.features.values(), *hour_flags)
        )
        return array_to_vector(F.expr(f"array({', '.join(values)})"))

    def weighted_sum(self, weights: Mapping[str, float]) -> Column:
        """Return the linear predictor: intercept + hour weight + weighted sum of the features."""
        coefs = defaultdict(float, weights)
        hour_weights_sql = ", ".join(f"{coefs[hour]}D" for hour in _HOUR_FEATURES)
        terms = (
            f"{coefs[name]}D * {_null_to_zero_sql(sql)}"
            for name, sql in self.features.items()
        )
        hour_term = _null_to_zero_sql(f"get(array({hour_weights_sql}), start_hour)")
        return F.expr(" + ".join((hour_term, *terms))) + coefs[INTERCEPT]


@dataclass(frozen=True)
class LinearModel:
    """Fitted feature weights and the service area used to compute the location features."""

    area: Area
    weights: Mapping[str, float]

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "LinearModel":
        """Deserialize a model from a DataFrame produced by `to_table`."""
        rows = weights_df.collect()
        area = Area(*(rows[0][field] for field in Area._fields))
        return cls(area, {row.feature: row.weight for row in rows})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one row per feature, so it can be stored like a report table."""
        records = [(*term, *map(float, self.area)) for term in self.weights.items()]
        return from_records(spark, records, _TERM_SCHEMA).coalesce(1)

    def with_score(self, df: DataFrame, design: Design) -> DataFrame:
        """Add the linear predictor as a `score` column, treating null features as 0."""
        score = design.weighted_sum(self.weights)
        return df.withColumns(design.inputs).select(*df.columns, score.alias("score"))


def trip_design(area: Area, start_time: Column) -> Design:
    """Build a design from distance, start hour, a weekend flag and quadratic pickup location terms.

    Pickup locations that are missing or outside the service area are treated as one category.
    """
    distance = F.col("trip_distance").cast("double")
    miles = F.when(
        distance > 0, F.least(F.greatest(distance, F.lit(MIN_MILES)), F.lit(MAX_MILES))
    )
    lon_bin, lat_bin = (
        index - _GRID_BINS_PER_AXIS // 2
        for index in area.strips(PICKUP_POINT, _GRID_BINS_PER_AXIS)
    )
    inputs = {
        "log_miles": F.rint(F.ln(miles) * _STEPS_PER_LOG_MILE) / _STEPS_PER_LOG_MILE,
        "start_hour": F.hour(start_time),
        "weekend": F.weekday(start_time) >= 5,
        "east": lon_bin,
        "north": lat_bin,
    }
    features = {
        "has_distance": "log_miles IS NOT NULL",
        "in_area": "east IS NOT NULL",
        **{name: name for name in ("log_miles", "weekend", "east", "north")},
        **{
            f"{name}_squared": f"{name} * {name}"
            for name in ("log_miles", "east", "north")
        },
    }
    return Design(inputs, features)


def fit_weights(
    df: DataFrame, design: Design, label: Column, family: str, penalty: float
) -> dict[str, float] | None:
    """Fit a 'gaussian' or 'binomial' ridge GLM and return its weights, or None if `df` is empty."""
    aggregated_df = checkpoint(
        df.groupBy(*alias_columns(**design.inputs))
        .agg(*alias_columns(label=F.avg(label), trips=F.count("*")))
        .select("label", "trips", design.vector().alias("features"))
    )
    if aggregated_df.isEmpty():
        return None
    estimator = GeneralizedLinearRegression(
        family=family, regParam=penalty, weightCol="trips"
    )
    model = estimator.setTol(1e-3).fit(aggregated_df)
    weights = [model.intercept, *model.coefficients.toArray().tolist()]
    return dict(
        zip((INTERCEPT, *design.features, *_HOUR_FEATURES), weights, strict=True)
    )


def _null_to_zero_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0)"
