"""Shared helpers for embedding operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_ids_and_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id` and a `vector` of doubles, which is null unless all components are finite."""
    vector = F.col("embedding").cast("array<double>")
    valid_vector = F.when(F.forall(vector, _is_finite), vector)
    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), valid_vector.alias("vector")
    )


def _is_finite(component: Column) -> Column:
    # Spark orders NaN above infinity, so this also rejects NaN.
    return F.abs(component) < float("inf")
