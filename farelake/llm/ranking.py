"""Per-group running totals and ranks that tolerate heavy data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.session import get_shuffle_partitions


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    order_bits: int = 64,
) -> DataFrame:
    """Add a column with the sum of `amount` over the preceding rows in each group.

    An `amount` of 1 gives the zero-based rank.

    The first `order_by` expression must be an integer uniformly distributed over `order_bits` bits,
    such as a hash. Its high bits split each group into roughly one range bucket per task. One
    window accumulates the bucket totals and another runs within each bucket, so no task sorts a
    whole group. `df` is scanned twice, and the `group_by` columns must not be null.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    bucket = F.shiftright(order_by[0], max(order_bits - bucket_bits, 0))
    df = df.withColumns({"_stretch": bucket, "_amount": amount})
    bucket_key = [*group_by, "_stretch"]
    bucket_offsets = (
        df.groupBy(*bucket_key)
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *bucket_key, _exclusive_prefix_sum(group_by, ["_stretch"]).alias("_base")
        )
    )
    prefix_sum = F.col("_base") + _exclusive_prefix_sum(bucket_key, order_by)
    return (
        df.join(bucket_offsets, bucket_key)
        .withColumn(output_col, prefix_sum)
        .drop("_stretch", "_amount", "_base")
    )


def _exclusive_prefix_sum(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_amount").over(window) - F.col("_amount")
