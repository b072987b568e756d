"""Group embeddings by cosine similarity using collision counting over sorted random projections.

Similar unit vectors stay close under most random projections. Vectors are sorted along each
projection, a window is centred on every vector, and a pair is verified once it collides in enough
windows (Huang et al., "Query-aware locality-sensitive hashing", 2015).

A window holds a fixed fraction of all vectors, so counting over the whole dataset would take
quadratic time. Counting therefore runs within bounded-size cells (LSH buckets), defined by the
signs of additional projections, in several independent hash tables. The collision threshold and
the number of tables are both derived from the target recall. An oversized cell is split into
tiles, and each tile returns one row per linked vector rather than one per pair.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import list_array, list_values, concat_ranges
from farelake.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from farelake.llm.tasks import Columns, map_groups, map_partitions
from farelake.llm.vectors import select_ids_and_vectors
from farelake.operators.materialize import Materializer, scratch_table, workspace

MIN_COSINE = 0.95
RECALL = 0.999
PROJECTIONS = 32

# Approximate maximum number of vectors on each side of a tile. The target cell size is half that.
TILE_VECTORS = 1024

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_PROJECTION_WINDOW = 1.5

_DISTINCT_VECTOR_SCHEMA = (
    "digest binary, vec_id long, copies long, vector array<double>"
)
_LINKED_VECTOR_SCHEMA = "digest binary, vec_id long, root_id long, links long"


@dataclass(frozen=True)
class CollisionPlan:
    """LSH parameters, including the candidate collision threshold and the number of hash tables."""

    min_cosine: float
    projections: int
    half_window: float
    min_collisions: int
    cell_bits: int
    tables: int
    seed: int

    @classmethod
    def calibrated(
        cls, min_cosine: float, recall: float, projections: int, cells: float, seed: int
    ) -> "CollisionPlan":
        """Build a plan that finds a pair at the threshold with probability at least `recall`.

        The false negative budget is split evenly between too few collisions (a binomial count) and
        sharing no cell. More similar pairs have higher recall.
        """
        if not (0 < min_cosine <= 1 and 0 < recall < 1 and 0 < projections < 256):
            raise ValueError(
                "min_cosine and recall must be shares, and projections 1 to 255"
            )
        miss_budget = (1 - recall) / 2
        p_collision = math.erf(_PROJECTION_WINDOW / math.sqrt(2))
        collision_cdf = accumulate(
            math.comb(projections, n)
            * p_collision**n
            * (1 - p_collision) ** (projections - n)
            for n in range(projections)
        )
        min_collisions = sum(p <= miss_budget for p in collision_cdf)
        cell_bits = math.ceil(math.log2(max(cells, 1)))
        p_cell_miss = 1 - (1 - math.acos(min_cosine) / math.pi) ** cell_bits
        tables = math.ceil(math.log(miss_budget, p_cell_miss)) if p_cell_miss else 1
        half_window = _PROJECTION_WINDOW * math.sqrt(2 - 2 * min_cosine) + 1e-9
        return cls(
            min_cosine,
            projections,
            half_window,
            min_collisions,
            cell_bits,
            tables,
            seed,
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector in each hash table."""
        signs = (
            self._projected(unit_vectors, self.tables * self.cell_bits, purpose=0) > 0
        )
        signs = signs.reshape(len(unit_vectors), self.tables, self.cell_bits)
        return signs @ (1 << np.arange(self.cell_bits))

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """For each pair of unit vectors, count the query's windows that contain the target."""
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        rank_dtype = np.min_scalar_type(2 * len(targets))
        project = partial(self._projected, count=self.projections, purpose=1)
        for centres, values in zip(project(queries).T, project(targets).T):
            order = np.argsort(values)
            ranks = np.argsort(order).astype(rank_dtype)
            bounds = np.add.outer((-self.half_window, self.half_window), centres)
            start, end = (
                values[order].searchsorted(bounds).astype(rank_dtype)[:, :, None]
            )
            # Ranks are unsigned, so a rank below `start` wraps around and fails the range check.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts

    def _projected(
        self, unit_vectors: np.ndarray, count: int, purpose: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, purpose])
        return unit_vectors @ rng.normal(size=(unit_vectors.shape[1], count))


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    *,
    projections: int = PROJECTIONS,
    tile_vectors: int = TILE_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `min_cosine`.

    Returns one row per input row with vec_id, n_links (the number of other rows linked directly),
    component_id (the minimum vec_id in its component) and kept (whether vec_id equals
    component_id). Pairs below the threshold are never linked.

    Identical vectors, including duplicate rows, are compared once and always linked. Rows with the
    same id belong to the same component. Vectors of different dimensions are never linked. Null,
    empty and zero vectors, vectors with a null or non-finite element, and rows with a null id are
    kept and have no links. Empty input produces empty output.
    """
    is_valid = F.isnotnull("vec_id") & F.exists("vector", lambda x: x != 0)
    hashes = (F.xxhash64(F.lit(salt), "vector") for salt in range(2))
    digest = F.when(
        is_valid, F.unhex(F.concat(*(F.lpad(F.hex(h), 16, "0") for h in hashes)))
    )
    hashed = select_ids_and_vectors(embeddings).withColumn("digest", digest)
    with workspace(embeddings.sparkSession) as materialize:
        distinct_vectors = materialize(
            hashed.where(F.isnotnull("digest"))
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("copies"),
                F.any_value("vector").alias("vector"),
            )
        )
        n_cells = 2 * distinct_vectors.count() / tile_vectors
        plan = CollisionPlan.calibrated(min_cosine, recall, projections, n_cells, seed)
        linked = materialize(
            _link_vectors_by_tile(distinct_vectors, plan, tile_vectors, materialize)
        )
        link_counts = linked.groupBy("digest").agg(F.sum("links").alias("links"))
        totals = materialize(
            distinct_vectors.join(link_counts, "digest", "left").selectExpr(
                "digest",
                "vec_id AS root_id",
                "copies - 1 + zeroifnull(links) AS n_links",
            )
        )
        members = scratch_table(
            hashed.drop("vector").join(totals, "digest", "left").drop("digest")
        )
        edge_exprs = ("vec_id AS a", "root_id AS b")
        components = connected_components(
            members.selectExpr(*edge_exprs).union(linked.selectExpr(*edge_exprs))
        )
    return with_component(members, "vec_id", components).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _link_vectors_by_tile(
    distinct_vectors: DataFrame,
    plan: CollisionPlan,
    tile_vectors: int,
    materialize: Materializer,
) -> DataFrame:
    """Return each tile's linked vectors, with their link count and component root in that tile."""
    assign_cells = partial(map, partial(_with_cells, plan))
    assigned = materialize(
        map_partitions(
            distinct_vectors,
            assign_cells,
            f"{_DISTINCT_VECTOR_SCHEMA}, cells array<long>",
        )
    )
    assigned = assigned.select("*", F.posexplode("cells").alias("table", "cell"))
    assigned = assigned.withColumn("width", F.size("vector"))
    cell_keys = ["width", "table", "cell"]
    salt_counts = assigned.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / tile_vectors).alias("lots")
    )
    tiled = (
        assigned.join(materialize(salt_counts.where("lots > 1")), cell_keys, "left")
        .withColumn("lots", F.coalesce("lots", F.lit(1)))
        .withColumn("lot", F.pmod(F.xxhash64("digest"), "lots"))
        .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
        .withColumns(
            {"low": F.least("lot", "against"), "high": F.greatest("lot", "against")}
        )
        .drop("lots", "against")
    )
    return map_groups(
        tiled,
        [*cell_keys, "low", "high"],
        partial(_link_tile, plan),
        _LINKED_VECTOR_SCHEMA,
    )


def _with_cells(plan: CollisionPlan, batch: pa.RecordBatch) -> Columns:
    values, offsets = list_values(batch["vector"])
    dims = np.diff(offsets)
    cells = np.zeros((len(batch), plan.tables), np.int64)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        vectors = values[concat_ranges(offsets[rows], dims[rows])].reshape(-1, dim)
        cells[rows] = plan.cells(_l2_normalise(vectors))
    cell_lists = list_array(cells.ravel(), np.arange(len(batch) + 1) * plan.tables)
    return dict(zip(batch.schema.names, batch.columns), cells=cell_lists)


def _link_tile(plan: CollisionPlan, tile: pa.Table) -> Columns:
    tile = tile.sort_by("vec_id")
    table_index, low_salt, high_salt = (
        tile[name][0].as_py() for name in ("table", "low", "high")
    )
    unit_vectors = _l2_normalise(list_values(tile["vector"])[0].reshape(len(tile), -1))
    queries, targets = (
        np.flatnonzero(tile["lot"].to_numpy() == salt) for salt in (low_salt, high_salt)
    )

    # Evaluate each pair only once, in the first hash table where both vectors share a cell.
    is_new_pair = (queries[:, None] < targets) | (low_salt != high_salt)
    for cells in list_values(tile["cells"])[0].reshape(len(tile), -1).T[:table_index]:
        is_new_pair &= cells[queries, None] != cells[targets]
    collisions = plan.collisions(unit_vectors[queries], unit_vectors[targets])
    candidates = is_new_pair & (collisions >= plan.min_collisions)

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    queries, targets = queries[rows], targets[columns]
    is_similar = unit_vectors[queries] @ unit_vectors[targets].T >= plan.min_cosine
    a, b = np.nonzero(is_similar & candidates[np.ix_(rows, columns)])
    a, b = queries[a], targets[b]

    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    linked_rows = np.flatnonzero(link_counts)
    return {
        "digest": tile["digest"].take(linked_rows),
        "vec_id": tile["vec_id"].take(linked_rows),
        "root_id": tile["vec_id"].take(
            local_connected_components(a, b, len(tile))[linked_rows]
        ),
        "links": link_counts[linked_rows].astype(np.int64),
    }


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise to unit length, rescaling first to avoid overflow or underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
