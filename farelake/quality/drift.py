"""Distribution drift detection across loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns
from farelake.functions.labels import PAYMENT_TYPES
from farelake.functions.times import count_minute_boundaries
from farelake.schemas import LOAD_TIME, PICKUP

_NUM_BUCKETS = 12


def load_drift(trips: DataFrame) -> DataFrame:
    """Compute `drift` per load and measure against all earlier loads combined (null for the first).

    A load can pass every row-level check and still be wrong overall, for example when a vendor
    switches to kilometres or shifts its clock. Drift is the total variation distance, from 0 to 1:
    the fraction of the load's trips that would have to change bucket to match the earlier
    distribution. Nulls form their own bucket. The windows process only a few dozen rows per load.
    """
    buckets = {
        "trip_distance": _bucketize(F.col("trip_distance"), width=2),
        "trip_duration_minutes": _bucketize(count_minute_boundaries(), width=5),
        "total_amount": _bucketize(F.col("total_amount"), width=8),
        "pickup_hour": _bucketize(F.hour(PICKUP), width=2),
        "payment_type": F.when(
            F.col("payment_type").isin(*PAYMENT_TYPES), F.col("payment_type")
        ),
    }
    baseline_share = F.try_divide(
        _count_trips_in_earlier_loads("measure", "band"),
        _count_trips_in_earlier_loads("measure"),
    )
    share_diff = F.col("gain")
    return (
        trips.select(LOAD_TIME, *alias_columns(**buckets))
        .unpivot(LOAD_TIME, None, "measure", "band")
        .groupBy(LOAD_TIME, "measure", "band")
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "gain", F.col("trips") / _count_trips_in_load("measure") - baseline_share
        )
        .groupBy(LOAD_TIME, "measure")
        .agg(
            *alias_columns(
                trips=F.sum("trips"),
                drift=F.sum(F.when(share_diff < 0, 0.0).otherwise(share_diff)),
            )
        )
    )


def _bucketize(value: Column, width: int) -> Column:
    """Assign equal-width buckets starting at zero, plus an underflow and an overflow bucket."""
    bucket = F.greatest(
        F.lit(-1.0), F.least(value.cast("double") / width, F.lit(_NUM_BUCKETS))
    )
    return F.when(value.isNotNull(), F.floor(bucket))


def _count_trips_in_load(*partition_cols: str) -> Column:
    return F.sum("trips").over(Window.partitionBy(*partition_cols, LOAD_TIME))


def _count_trips_in_earlier_loads(*partition_cols: str) -> Column:
    return F.sum("trips").over(
        Window.partitionBy(*partition_cols).orderBy(LOAD_TIME)
    ) - _count_trips_in_load(*partition_cols)
