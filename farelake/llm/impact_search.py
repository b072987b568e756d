"""Exact top-k search by integer inner product on an impact-ordered index.

The index is a table with one row per bounded-size shard. Within a shard, the postings of each
dimension are grouped into segments by their quantised value (the impact). A query scans segments
in descending order of absolute contribution, adding it to each posting's accumulator (Anh and
Moffat, "Pruned query evaluation using pre-computed impacts", 2006). It terminates early only when
upper bounds on the unread segments and the quantisation error leave just a few candidates that can
reach the k-th score. Those candidates are rescored exactly.

Every query block is cogrouped with every shard, so nothing is broadcast and neither side has to be
small. Sparse or peaked vectors allow early termination; dense, uniform ones require reading most
postings.
"""

from io import BytesIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    list_values,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    row_sums,
    run_start_mask,
)
from farelake.llm.tasks import Columns, map_groups
from farelake.llm.vectors import select_ids_and_vectors
from farelake.operators.materialize import scratch_table
from farelake.schemas import LONG, schema
from farelake.session import ship_package

SCALE = 1024

# Target number of vector components per index shard and per query block.
SHARD_COMPONENTS = 2**19
BLOCK_COMPONENTS = 2**16

# Impacts are quantised to the range [-_LEVELS, _LEVELS].
_LEVELS = 64

# Candidates are pruned after these fractions of the postings have been read.
_PRUNING_CHECKPOINTS = (1 / 16, 1 / 4, 1 / 2, 5 / 8, 3 / 4, 7 / 8)

# Keep scanning while more than this fraction of a shard would need exact rescoring.
_RESCORED_SHARE = 1 / 16

# Shard arrays are serialised in NumPy's .npy format, which takes a third of the memory of lists.
_ARRAY_COLUMNS = (
    "vec_ids",
    "lengths",
    "components",
    "postings",
    "dimensions",
    "levels",
    "sizes",
)
_INDEX_SCHEMA = "shard long, step double, error double, " + ", ".join(
    f"{name} binary" for name in _ARRAY_COLUMNS
)
_HIT_SCHEMA = schema(query_id=LONG, vec_id=LONG, score=LONG)


def quantise_embeddings(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return `vec_id` and `vector`, with each component x quantised to floor(scale * x).

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors
    whose squared norm would overflow a 64-bit score.
    """
    scaled = F.transform("vector", lambda x: x * scale)
    fits_int64 = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
        < 2.0**63
    )
    valid_vectors = select_ids_and_vectors(embeddings).where(
        F.isnotnull("vec_id") & fits_int64
    )
    return valid_vectors.select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    )


def build_impact_index(
    vectors: DataFrame, shard_components: int = SHARD_COMPONENTS
) -> DataFrame:
    """Build a Parquet-compatible index from `quantise_embeddings` output, deduplicating rows."""
    return map_groups(
        _assign_buckets(vectors, "shard", shard_components)[0],
        ["shard"],
        _build_shard_index,
        _INDEX_SCHEMA,
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the top k indexed vectors by inner product for each query, excluding its own id.

    `queries` must come from `quantise_embeddings`. Returns query_id, rank (1-based), vec_id and
    score. Ties are broken by ascending vec_id, and a query gets fewer than k rows if there are not
    enough other vectors. Shorter vectors are treated as zero-padded. Identical queries are
    deduplicated; different queries with the same id are ranked together. The result is empty if
    there are no queries or no indexed vectors.
    """
    ship_package(index.sparkSession)
    index = scratch_table(index)
    last_shard = index.agg(F.zeroifnull(F.max("shard"))).first()[0]
    queries, n_blocks = _assign_buckets(queries, "block", block_components)
    hits = (
        index.withColumn("block", _explode_range(n_blocks - 1))
        .groupBy("shard", "block")
        .cogroup(
            queries.withColumn("shard", _explode_range(last_shard)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(lambda shard, block: _search_shard(k, shard, block), _HIT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class Shard:
    """A deserialised, searchable index row. `postings_read` counts the postings scanned."""

    def __init__(self, row: pa.Table):
        arrays = {
            name: np.load(BytesIO(row[name][0].as_py())).astype(np.int64)
            for name in _ARRAY_COLUMNS
        }
        self._vec_ids = arrays["vec_ids"]
        self._components = arrays["components"]
        self._lengths = arrays["lengths"]
        self._offsets = lengths_to_offsets(arrays["lengths"])
        self._postings = arrays["postings"]
        self._dimensions = arrays["dimensions"]
        self._impacts = arrays["levels"] * row["step"][0].as_py()
        self._sizes = arrays["sizes"]
        self._starts = lengths_to_offsets(arrays["sizes"])
        self._first_segments = np.flatnonzero(run_start_mask(self._dimensions))
        self._error, self._width = row["error"][0].as_py(), int(self._lengths.max())
        self.postings_held = len(self._postings)
        self.postings_read = 0

    def top_k(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k vectors, excluding `query_id`."""
        query = np.append(query, np.zeros(self._width, np.int64))[: self._width]
        candidates = self._possible_members(
            query, np.flatnonzero(self._vec_ids != query_id), k
        )
        vec_ids = self._vec_ids[candidates]
        scores = self._scores(query, candidates)
        top_indices = np.lexsort((vec_ids, -scores))[:k]
        return vec_ids[top_indices], scores[top_indices]

    def _possible_members(
        self, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        gains = query[self._dimensions] * self._impacts
        order = np.argsort(-np.abs(gains))[: np.count_nonzero(gains)]
        offsets = lengths_to_offsets(self._sizes[order])
        checkpoints = [
            0,
            *offsets.searchsorted(np.multiply(_PRUNING_CHECKPOINTS, offsets[-1])),
            len(order),
        ]
        # Cauchy-Schwarz bound on the quantisation error of any score.
        error_bound = np.linalg.norm(query.astype(float)) * self._error
        accumulators = np.zeros(len(self._vec_ids))
        unread_gains = np.maximum(gains, 0)
        for start, end in pairwise(checkpoints):
            if len(candidates) <= max(k, _RESCORED_SHARE * len(self._vec_ids)):
                break
            segments = order[start:end]
            sizes = self._sizes[segments]
            postings = self._postings.take(concat_ranges(self._starts[segments], sizes))
            accumulators += np.bincount(
                postings, gains[segments].repeat(sizes), len(accumulators)
            )
            unread_gains[segments] = 0
            self.postings_read += len(postings)

            # A vector has one posting per dimension, so at most one unread segment in each applies.
            max_gain = np.maximum.reduceat(unread_gains, self._first_segments).sum()
            partial_scores = accumulators[candidates]
            threshold = self._scores(
                query, candidates[np.argpartition(partial_scores, -k)[-k:]]
            ).min()
            candidates = candidates[
                partial_scores + max_gain + error_bound >= threshold
            ]
        return candidates

    def _scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        lengths = self._lengths[rows]
        components = self._components[concat_ranges(self._offsets[rows], lengths)]
        return row_sums(
            components * query[concat_ranges(0, lengths)], lengths_to_offsets(lengths)
        )


def _assign_buckets(
    vectors: DataFrame, bucket_column: str, bucket_components: int
) -> tuple[DataFrame, int]:
    """Hash distinct rows into buckets of about `bucket_components` components each.

    Returns the bucketed rows and the number of buckets.
    """
    n_buckets = (
        vectors.agg(F.zeroifnull(F.sum(F.size("vector") + 1))).first()[0]
        // bucket_components
        + 1
    )
    bucket = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_buckets))
    return (
        vectors.select("vec_id", "vector").distinct().withColumn(bucket_column, bucket),
        n_buckets,
    )


def _explode_range(last: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last)))


def _build_shard_index(shard: pa.Table) -> Columns:
    components, offsets = list_values(shard["vector"])
    lengths = np.diff(offsets)
    row = parent_row_indices(lengths)
    dimension = concat_ranges(0, lengths)
    step = max(np.abs(components).max(initial=0) / _LEVELS, 1.0)
    level = np.rint(components / step).astype(np.int64)
    # The second term allows for floating-point rounding error when summing doubles.
    errors = np.abs(components - level * step) + 1e-9 * np.abs(components)
    nonzero = np.flatnonzero(level)
    nonzero = nonzero[np.lexsort((-level[nonzero], dimension[nonzero]))]
    segment_starts = np.flatnonzero(
        run_start_mask(dimension[nonzero]) | run_start_mask(level[nonzero])
    )
    arrays = {
        "vec_ids": shard["vec_id"].to_numpy(),
        "lengths": lengths,
        "components": components,
        "postings": row[nonzero],
        "dimensions": dimension[nonzero[segment_starts]],
        "levels": level[nonzero[segment_starts]],
        "sizes": np.diff(segment_starts, append=len(nonzero)),
    }
    return {
        "shard": shard["shard"][:1],
        "step": [step],
        "error": [np.sqrt(np.bincount(row, errors**2, len(shard)).max())],
        **{name: [_pack_integers(values)] for name, values in arrays.items()},
    }


def _pack_integers(integers: np.ndarray) -> bytes:
    """Serialise an array using the narrowest signed dtype that fits its values."""
    dtype = np.min_scalar_type(min(integers.min(initial=0), ~integers.max(initial=0)))
    np.save(buffer := BytesIO(), integers.astype(dtype))
    return buffer.getvalue()


def _search_shard(k: int, index_row: pa.Table, queries: pa.Table) -> pa.Table:
    hits = [np.empty((len(_HIT_SCHEMA), 0), np.int64)]
    if len(index_row) and len(queries):
        shard = Shard(index_row)
        components, offsets = list_values(queries["vector"])
        for query_id, (start, end) in zip(
            queries["vec_id"].to_pylist(), pairwise(offsets)
        ):
            vec_ids, scores = shard.top_k(query_id, components[start:end], k)
            hits.append(np.stack((np.full_like(vec_ids, query_id), vec_ids, scores)))
    return pa.table(list(np.hstack(hits)), names=_HIT_SCHEMA.names)
