"""Helpers to create, union and filter DataFrames and to replicate rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.functions.columns import pushdown_barrier
from farelake.session import get_shuffle_partitions

# Rows with up to this many copies are exploded in place; the rest are chunked and repartitioned.
_MAX_INLINE_COPIES = 100
_COPIES_PER_CHUNK = 10_000


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow to avoid starting Python workers."""
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, to avoid recomputing expensive columns."""
    return (
        df.withColumn("passes", pushdown_barrier(condition))
        .where("passes")
        .drop("passes")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    This is the inverse of a group-by count. A row may have billions of copies, so large counts
    are distributed across tasks.
    """
    n_copies = F.col(count_col)
    chunks = (
        df.where(n_copies > _MAX_INLINE_COPIES)
        .withColumn(
            "done",
            F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "done")
        .withColumn(
            count_col, F.least(n_copies - F.col("done"), F.lit(_COPIES_PER_CHUNK))
        )
        .drop("done")
    )
    return (
        df.where(n_copies.between(1, _MAX_INLINE_COPIES))
        .unionByName(chunks)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), n_copies)))
        .drop(count_col, "copy")
    )
