"""Packing of tokenized documents into fixed-length training sequences with little padding.

A document is split only if it exceeds the context window. Spark computes a histogram of piece
lengths, `packing_plan` turns that histogram into packing patterns, and each piece is assigned to a
pattern slot of matching length.
"""

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from farelake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
)
from farelake.llm.packing_plan import Pattern, plan_packing
from farelake.llm.ranking import with_exclusive_prefix_sum
from farelake.llm.tasks import (
    Columns,
    select_ids_and_texts,
    map_text_chunks,
    use_small_batches,
)
from farelake.llm.tokenizing import ENCODING_CHUNK_BYTES, TOKEN_DTYPE, DocumentEncoder
from farelake.operators.frames import from_records
from farelake.operators.materialize import scratch_table

CONTEXT_WINDOW = 1024

# Depth 3 yields about window**2 / 12 combinations. Use 2 for windows above a few thousand tokens.
MAX_PACKING_DEPTH = 3

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, copies long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    window: int = CONTEXT_WINDOW,
    depth: int = MAX_PACKING_DEPTH,
) -> DataFrame:
    """Return the pieces from `split_documents` with their assigned `sequence_id` and `offset`."""
    return assign_pieces_to_sequences(
        split_documents(docs, encoder, window), window, depth
    )


def split_documents(
    docs: DataFrame, encoder: DocumentEncoder, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each document and split it into window-sized pieces plus any shorter remainder.

    Returns doc_id, start (the piece's token offset in the document), length, doc_tokens, and
    token_ids as little-endian unsigned 32-bit integers. Every row is a separate document, even if
    its ID is null or duplicated. A null or empty text yields one piece containing the end token.
    """
    split_chunk = partial(_encode_and_split, encoder, window)
    return map_text_chunks(
        select_ids_and_texts(docs), split_chunk, _PIECE_SCHEMA, ENCODING_CHUNK_BYTES
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, depth: int = MAX_PACKING_DEPTH
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row. `length` must be between 1 and `window`.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Existing columns with
    those two names are replaced; all others are preserved. Pieces of equal length are ranked by row
    hash, which shuffles documents deterministically. Ranks and sequence IDs are then permuted so
    that a trainer does not see duplicate rows or sequences of the same pattern consecutively.

    Only the histogram is collected for planning, and the size of the broadcast plan is bounded by
    the window size. Empty input produces empty output.
    """
    piece_structs = pieces.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("piece")
    )
    with use_small_batches(pieces.sparkSession):
        pieces = scratch_table(piece_structs.withColumn("draw", F.xxhash64("piece")))
    length = F.col("length")
    histogram = np.zeros(window + 1, np.int64)
    for size, count in (
        pieces.groupBy(F.when(length.between(1, window), length)).count().collect()
    ):
        if size is None:
            raise ValueError(f"{count} pieces have no length from 1 to {window}")
        histogram[size] = count
    patterns = plan_packing(histogram, depth)
    placements = from_records(
        pieces.sparkSession,
        _iter_placements(patterns),
        DataType.fromDDL(_PLACEMENT_SCHEMA),
    )
    n_sequences = int(sum(repeats for _, repeats in patterns))
    counts = F.lit(histogram)
    strides = F.lit(np.array(list(map(_find_coprime_stride, histogram.tolist()))))

    ranked_pieces = with_exclusive_prefix_sum(
        pieces, "rank", F.lit(1), ["length"], ["draw"]
    )
    return (
        ranked_pieces.withColumn(
            "rank", _permute_index("rank", counts[length], strides[length])
        )
        .join(F.broadcast(placements), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "sequence_id + (rank - first_rank) DIV copies AS sequence_id",
            "offset + (rank - first_rank) % copies * length AS offset",
        )
        .withColumn(
            "sequence_id",
            _permute_index(
                "sequence_id", max(n_sequences, 1), _find_coprime_stride(n_sequences)
            ),
        )
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Aggregate the output of `pack_documents` into one training-ready row per sequence.

    Returns sequence_id, n_tokens, token_ids padded to the window size, and the ordered doc_ids and
    lengths of the sequence's pieces, from which attention masks can be derived.
    """
    piece = F.struct("offset", "doc_id", "length", "token_ids")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array([pad_id], TOKEN_DTYPE).tobytes())
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(piece)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(token_ids, window * TOKEN_DTYPE.itemsize, padding).alias(
                "token_ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _encode_and_split(
    encoder: DocumentEncoder, window: int, chunk: pa.RecordBatch
) -> Columns:
    token_ids, offsets = encoder.encode(chunk["text"])
    doc_tokens = np.diff(offsets)
    n_pieces = -(-doc_tokens // window)
    row_indices = parent_row_indices(n_pieces)
    starts = concat_ranges(0, n_pieces) * window
    lengths = np.minimum(doc_tokens[row_indices] - starts, window)
    return {
        "doc_id": chunk["doc_id"].take(row_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[row_indices],
        "token_ids": binary_array(token_ids, lengths_to_offsets(lengths)),
    }


def _permute_index(index_col: str, count: Column | int, stride: Column | int) -> Column:
    """Permute the indices in [0, count). Uses decimals because the product can overflow 64 bits."""
    return (F.col(index_col).cast("decimal(19, 0)") * stride % count).cast("long")


def _find_coprime_stride(count: int) -> int:
    """Find a stride coprime to `count`, so it visits every index, that maps adjacent indices far apart."""
    candidates = itertools.count(round(count * _GOLDEN_SECTION))
    return next(stride for stride in candidates if math.gcd(stride, count) == 1)


def _iter_placements(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each piece length in each pattern."""
    assigned_counts, sequence_id = Counter(), 0
    for piece_counts, repeats in patterns:
        offset = 0
        for length, copies in sorted(piece_counts.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += copies * repeats
            yield length, first_rank, assigned_counts[
                length
            ], copies, sequence_id, offset
            offset += copies * length
        sequence_id += repeats
