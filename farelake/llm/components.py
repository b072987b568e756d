"""Connected components of an undirected graph given as pairs of ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.materialize import scratch_table, workspace


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `id` to its `component_id`, the minimum id in its component.

    `pairs` has the columns `a` and `b`. In each iteration, every node takes its smallest neighbour
    as parent and jumps to its grandparent, and all other edges are rewired to the parents of their
    endpoints. Path lengths halve and the edge count never grows, until only star graphs remain.
    Both sides of each join are materialised, so adaptive query execution can split the skewed
    partition of a high-degree node.
    """
    with workspace(pairs.sparkSession) as materialize:
        edges = materialize(_build_edges(pairs))
        while True:
            parents = materialize(
                edges.groupBy("high").agg(
                    F.min("low").alias("parent"), F.count("*").alias("lows")
                )
            )
            low_parents = parents.select(
                F.col("high").alias("low"), F.col("parent").alias("above")
            )
            joined = materialize(
                edges.join(parents, "high").join(low_parents, "low", "left")
            )
            if joined.where("lows > 1 OR above IS NOT NULL").isEmpty():
                return scratch_table(
                    parents.selectExpr("high AS id", "parent AS component_id")
                )
            rewire_exprs = (
                "IF(low = parent, high, parent) AS a",
                "coalesce(above, low) AS b",
            )
            edges = materialize(_build_edges(joined.selectExpr(*rewire_exprs)))


def with_component(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add the `component_id` for `id_column`, defaulting to the id itself if it has no match."""
    labelled = df.join(components.withColumnRenamed("id", id_column), id_column, "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", id_column))


def local_connected_components(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Compute component ids in memory for edges (a, b) between nodes in `range(n_nodes)`."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root


def _build_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    return edges.distinct()
