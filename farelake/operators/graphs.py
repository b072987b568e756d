"""Connected components, PageRank and shortest paths over edge tables (`src`, `dst`).

All three algorithms iterate until convergence, checkpointing between iterations.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns
from farelake.operators.materialize import checkpoint

# A block of this size needs well under 100 MB of task memory.
EDGES_PER_BLOCK = 250_000

# Number of supersteps between checkpoints. Each adds a join and an aggregation to the plan.
STEPS_PER_PASS = 8


class NotConvergedError(RuntimeError):
    """Raised when an algorithm exceeds an iteration limit that suffices for any valid graph."""


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` in the undirected edges with the minimum node ID of its `component`.

    Edges are range-partitioned into blocks of bounded size, and union-find reduces each block to
    one root per local component. Nodes shared between blocks produce edges between their roots,
    and this smaller, contracted graph is solved recursively.
    """

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        if not (batches := list(batches)):
            return
        block = pd.concat(batches)
        codes, nodes = pd.factorize(pd.concat([block["src"], block["dst"]]), sort=True)
        src, dst = np.split(codes, 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    edges = checkpoint(edges.select("src", "dst"))
    num_blocks = max(math.ceil(edges.count() / edges_per_block), 1)
    node_type = dict(edges.dtypes)["src"]
    partitioned = edges.repartitionByRange(num_blocks, "src", "dst")
    roots = partitioned.mapInPandas(
        find_local_components, f"node {node_type}, component {node_type}"
    )
    if num_blocks == 1:
        return roots
    roots = checkpoint(roots)
    min_roots = roots.groupBy("node").agg(F.min("component").alias("root"))
    root_edges = roots.join(min_roots, "node").where(
        F.col("component") != F.col("root")
    )
    root_edges = root_edges.select(
        *alias_columns(src=F.col("component"), dst=F.col("root"))
    ).distinct()
    merged_roots = connected_components(root_edges, edges_per_block).withColumnRenamed(
        "node", "root"
    )
    return checkpoint(
        min_roots.join(merged_roots, "root", "left").select(
            "node", F.coalesce("component", "root").alias("component")
        )
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from directed edges with a positive `weight`.

    Each node starts with one unit of mass, which propagates along the edges until it is lost to
    damping or a dangling node. A node's score is its share of all visits. The L1 error of the
    scores is at most `tolerance`.

    Plain power iteration would need well over a hundred shuffles. To converge faster, each
    iteration also fits the linear combination of its supersteps that minimizes the residual
    (reduced rank extrapolation) and continues from it if it is an improvement.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transition_weight = F.col("weight") * damping / F.col("outflow")
    links = _add_self_loops(
        edges.join(out_weights, "src").withColumn("weight", transition_weight)
    )
    state = links.where("is_loop").selectExpr(
        "src AS node", "0D AS visits", "1D AS moving_0"
    )
    relative_threshold = tolerance * (1 - damping) / 2
    residual_threshold = relative_threshold * state.count()
    for _ in range(
        math.ceil(math.log(relative_threshold, damping) / STEPS_PER_PASS) + 1
    ):
        for step in range(STEPS_PER_PASS):
            state = _propagate_messages(
                state, links, **{f"moving_{step + 1}": f"sum(moving_{step} * weight)"}
            )
        state, residual = _extrapolate_state(checkpoint(state))
        if residual <= residual_threshold:
            total_visits = state.agg(F.sum("visits")).scalar()
            return state.select("node", (F.col("visits") / total_visits).alias("score"))
    raise NotConvergedError("the flow does not settle; are all weights positive?")


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum path `cost` to each `node` reachable from any node in `sources`.

    Edges are directed, and their `weight` is a non-negative integer. Each superstep relaxes the
    outgoing edges of the nodes whose cost just decreased (Bellman-Ford).
    """
    links = _add_self_loops(edges, sources)
    state = sources.selectExpr("node", "0L AS cost", "CAST(NULL AS long) AS before")
    min_cost_expr = "min(IF(is_loop OR NOT cost <=> before, cost + weight, NULL))"
    for _ in range(links.where("is_loop").count() // STEPS_PER_PASS + 1):
        for _ in range(STEPS_PER_PASS):
            state = _propagate_messages(
                state, links, cost=min_cost_expr, before="max(IF(is_loop, cost, NULL))"
            )
        state = checkpoint(state)
        if state.where("NOT cost <=> before").isEmpty():
            return state.drop("before")
    raise NotConvergedError("costs keep falling; is there a cycle of negative weight?")


def _add_self_loops(
    edges: DataFrame, extra_nodes: DataFrame | None = None
) -> DataFrame:
    """Add a zero-weight self-loop to each node so it retains its state between supersteps."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    if extra_nodes is not None:
        nodes = nodes.union(extra_nodes.select("node"))
    loops = nodes.distinct().selectExpr("node", "node", "0", "true")
    return checkpoint(
        edges.selectExpr("src", "dst", "weight", "false AS is_loop").union(loops)
    )


def _propagate_messages(
    state: DataFrame, links: DataFrame, **agg_exprs: str
) -> DataFrame:
    """Send node state along `links` and aggregate it. Columns not in `agg_exprs` are unchanged."""
    passthrough = {
        name: f"max(IF(is_loop, {name}, NULL))"
        for name in state.columns
        if name != "node"
    }
    columns = (
        F.expr(f"{expr} AS {name}") for name, expr in (passthrough | agg_exprs).items()
    )
    messages = links.join(state.withColumnRenamed("node", "src"), "src")
    return messages.groupBy(F.col("dst").alias("node")).agg(*columns)


def _extrapolate_state(state: DataFrame) -> tuple[DataFrame, float]:
    """Return the better of the plain and extrapolated states, with the L1 norm of its residual.

    Adding a multiple of one superstep's mass to the visits subtracts it from the residual and adds
    the same multiple of the next superstep's mass. Plain iteration sets every coefficient to 1.
    """
    step_cols = [f"moving_{step}" for step in range(STEPS_PER_PASS)]
    deltas = [f"({name} - moving_{step + 1})" for step, name in enumerate(step_cols)]
    dot_products = (
        f"coalesce(sum({a} * {b}), 0)" for a in deltas for b in (*deltas, step_cols[0])
    )
    sums = np.array(state.selectExpr(*dot_products).first()).reshape(len(deltas), -1)
    scale = np.sqrt(sums.diagonal()) + (sums.diagonal() == 0)
    fitted_coeffs = (
        np.linalg.lstsq(sums[:, :-1] / np.outer(scale, scale), sums[:, -1] / scale)[0]
        / scale
    )

    def build_weighted_sum(coeffs: Sequence[float], terms: Sequence[str]) -> str:
        return " + ".join(
            f"{coeff:.17e}D * {term}" for coeff, term in zip(coeffs, terms)
        )

    candidates = (
        (
            build_weighted_sum(np.ones(len(step_cols)), step_cols),
            f"moving_{len(step_cols)}",
        ),
        (
            build_weighted_sum(fitted_coeffs, step_cols),
            f"{step_cols[0]} - ({build_weighted_sum(fitted_coeffs, deltas)})",
        ),
    )
    norms = state.selectExpr(
        *(f"coalesce(sum(abs({residual})), 0)" for _, residual in candidates)
    ).first()
    norm, (new_visits, residual) = min(zip(norms, candidates))
    return (
        state.selectExpr(
            "node", f"visits + {new_visits} AS visits", f"{residual} AS moving_0"
        ),
        norm,
    )
