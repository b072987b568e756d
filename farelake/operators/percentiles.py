"""Exact percentiles per group, without loading an entire group into a single task."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Histogram resolution at each refinement step, in buckets per factor of e.
LOW_CARDINALITY = ()
FIXED_POINT = (2**6,)
CONTINUOUS = (2**10, 2**28)

_SEARCH_COLUMNS = ("value_count", "percent", "position")


def exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    resolutions: Sequence[int] = CONTINUOUS,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute `value_count` and a `p<percent>` column for each percentile (1 to 100) per group.

    Percentile p of n values is the value at ascending position ceil(p * n / 100), without
    interpolation. Values must be finite and non-null; null group keys form their own group.
    `weight_col` gives each row's frequency weight, which defaults to 1.

    Equal values are counted map-side. Each step in `resolutions` then sums these counts into
    log-scale buckets and keeps only those containing a target position, so the running sums
    process bucket totals and the values of individual buckets, but never an entire group.
    Use LOW_CARDINALITY for types limited to a few thousand values, FIXED_POINT for amounts
    with a few decimal places, and CONTINUOUS for arbitrary doubles.
    """
    # Pack the group columns into a struct to get a single null-safe join key.
    counts = (
        rows.groupBy(*group_cols, value_col)
        .agg(F.sum(weight_col or F.lit(1)).alias("weight"))
        .select(F.struct(*group_cols).alias("group"), value_col, "weight")
    )
    bucket_exprs = [
        *(_bucketize(value_col, resolution) for resolution in resolutions),
        F.col(value_col),
    ]
    selected = _select_percentile_buckets(
        _compute_bucket_totals(counts, ["group"], bucket_exprs[0])
        .withColumn("value_count", F.sum("weight").over(Window.partitionBy("group")))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("position", F.expr("(percent * value_count + 99) DIV 100"))
    )
    for coarse, fine in pairwise(bucket_exprs):
        targets = selected.select(
            F.struct("group", "band").alias("place"), *_SEARCH_COLUMNS
        )
        bucketed = counts.withColumn("place", F.struct("group", coarse.alias("band")))
        candidates = bucketed.join(targets, "place")
        selected = _select_percentile_buckets(
            _compute_bucket_totals(candidates, ["group", *_SEARCH_COLUMNS], fine)
        )
    agg_exprs = (
        F.max(F.when(F.col("percent") == p, F.col("band"))).alias(f"p{p}")
        for p in percentiles
    )
    return selected.groupBy(
        *(f"group.{name}" for name in group_cols), "value_count"
    ).agg(*agg_exprs)


def _bucketize(value_col: str, resolution: int) -> Column:
    # The offset makes the log of every non-zero double positive, so buckets preserve value order.
    magnitude = F.floor((F.ln(F.abs(value_col)) + 750) * resolution)
    return F.when(F.col(value_col) == 0, 0).otherwise(
        F.signum(value_col).cast("long") * magnitude
    )


def _compute_bucket_totals(
    counts: DataFrame, group_cols: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute each bucket's `weight` and the cumulative weight `below` it within its group."""
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*group_cols).orderBy("band")
    )
    return (
        counts.groupBy(*group_cols, bucket.alias("band"))
        .agg(F.sum("weight").alias("weight"))
        .withColumn("below", cumulative_weight - F.col("weight"))
    )


def _select_percentile_buckets(buckets: DataFrame) -> DataFrame:
    """Keep the buckets containing a target `position`, making it relative to the bucket start."""
    rebased = buckets.withColumn("position", F.col("position") - F.col("below"))
    return rebased.where(F.col("position").between(1, F.col("weight")))
