"""Exact substring deduplication using a bucketed suffix array.

A suffix array over the whole corpus is too large for one machine. It is also unnecessary: only
suffixes with a common prefix need to be sorted together.

1. Each suffix is bucketed by its anchor (minimizer), the short substring with the smallest hash in
   its first `min_bytes`. Adjacent suffixes usually share an anchor and are shuffled as one excerpt.
2. A unique anchor cannot belong to a duplicate, so its text is not shuffled. Identical excerpts are
   deduplicated map-side, and suffixes with a hot anchor are distributed individually to avoid skew.
3. `suffix_sort` sorts each bucket and finds the first occurrence of every passage in it.
4. All other suffixes with a shared anchor are duplicates, and their bytes are removed.

Hashes are only used to partition suffixes. Equality is always checked on the actual bytes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import (
    binary_array,
    list_array,
    list_values,
    lengths_to_offsets,
    concat_ranges,
    parent_row_indices,
    row_sums,
    run_start_mask,
    text_bytes,
)
from farelake.llm.suffix_sort import flag_first_occurrences
from farelake.llm.tasks import (
    Columns,
    select_ids_and_texts,
    map_groups,
    map_text_chunks,
)
from farelake.operators.materialize import Materializer, scratch_table, workspace

MIN_BYTES = 100

# Target bytes of text per sort bucket. An anchor is hot if its excerpts could fill half a bucket.
BUCKET_BYTES = 2**20

# Suffixes scanned for anchors per block, sized to keep the working set in the CPU cache.
_SCAN_SUFFIXES = 2**15

# Use smaller chunks for extraction: overlapping excerpts can expand text up to `min_bytes` times.
_CUT_CHUNK_BYTES = 2**18

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# `version` is a hash of the text, used to distinguish rows with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_SUFFIX_RANGE_SCHEMA = "doc_id long, version int, start int, suffixes int"
_EXCERPT_SCHEMA = "doc_id long, version int, start int, anchor long, excerpt binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by doc_id, then by start offset. Text is compared as UTF-8 bytes,
    passages never span documents, and all matches are found on the original input. For each row,
    returns doc_id, n_bytes, the maximal removed `spans` (end exclusive) and the `kept` bytes.
    `kept` is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Rows with the
    same id and text are treated as one document and get the same result; other rows with the same
    id are ordered by text hash. Rows with a null id are excluded from matching and left unchanged.
    Empty input produces empty output.
    """
    texts = select_ids_and_texts(docs).withColumn("version", F.hash("text"))
    with workspace(docs.sparkSession) as materialize:
        skew_threshold = max(bucket_bytes // (4 * min_bytes), 1)
        shared_runs = _find_shared_runs(
            texts.where(F.isnotnull("doc_id")), min_bytes, skew_threshold, materialize
        )
        excerpts = _build_distinct_excerpts(
            texts.join(shared_runs, _DOCUMENT_KEY), min_bytes, materialize
        )
        bucketed = _assign_buckets(excerpts, min_bytes, bucket_bytes)
        first_occurrences = map_groups(
            bucketed,
            ["bucket"],
            partial(_find_first_occurrence_ranges, min_bytes),
            _SUFFIX_RANGE_SCHEMA,
        )
        repeat_boundaries = scratch_table(
            _find_repeat_boundaries(
                shared_runs,
                _collect_by_document(first_occurrences, "start", "suffixes"),
            )
        )
    texts_with_boundaries = texts.join(repeat_boundaries, _DOCUMENT_KEY, "left")
    return map_text_chunks(
        texts_with_boundaries,
        partial(_remove_repeated_spans, min_bytes),
        _RESULT_SCHEMA,
    )


def _find_shared_runs(
    texts: DataFrame, min_bytes: int, skew_threshold: int, materialize: Materializer
) -> DataFrame:
    """Find each document's suffix runs with a non-unique anchor. Hot anchors are set to null."""
    with workspace(texts.sparkSession) as materialize_temp:
        runs = materialize_temp(
            map_text_chunks(
                texts,
                partial(_find_anchor_runs, min_bytes),
                f"{_SUFFIX_RANGE_SCHEMA}, anchor long",
            )
        )
        anchor_counts = materialize_temp(
            runs.groupBy("anchor").count().where("count > 1")
        )
        anchor = F.when(F.col("count") <= skew_threshold, F.col("anchor"))
        shared_runs = runs.join(anchor_counts, "anchor").withColumn("anchor", anchor)
        return materialize(
            _collect_by_document(shared_runs, "start", "suffixes", "anchor")
        )


def _collect_by_document(df: DataFrame, *columns: str) -> DataFrame:
    """Collect each document's sorted, distinct rows into parallel arrays, one per column."""
    sorted_structs = F.sort_array(F.collect_set(F.struct(*columns))).alias("listed")
    array_cols = (F.col("listed")[name].alias(name) for name in columns)
    return (
        df.groupBy(*_DOCUMENT_KEY)
        .agg(sorted_structs)
        .select(*_DOCUMENT_KEY, *array_cols)
    )


def _build_distinct_excerpts(
    texts_with_runs: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Extract and deduplicate the text of each run.

    Materializing an intermediate table avoids holding two large shuffles at once.
    """
    with workspace(texts_with_runs.sparkSession) as materialize_temp:
        excerpts = map_text_chunks(
            texts_with_runs,
            partial(_extract_excerpts, min_bytes),
            _EXCERPT_SCHEMA,
            _CUT_CHUNK_BYTES,
        )
        return materialize(_deduplicate_excerpts(materialize_temp(excerpts)))


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    first_location = F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("place")
    return (
        excerpts.groupBy("anchor", "excerpt")
        .agg(first_location)
        .select("anchor", "excerpt", "place.*")
    )


def _assign_buckets(
    excerpts: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Bucket excerpts by anchor hash, exploding those with a hot anchor into single suffixes."""
    is_hot = F.isnull("anchor")
    last_offset = F.length("excerpt") - min_bytes
    shuffle_bytes = F.when(is_hot, (last_offset + 1) * min_bytes).otherwise(
        F.length("excerpt")
    )
    n_buckets = (
        excerpts.agg(F.zeroifnull(F.sum(shuffle_bytes))).first()[0] // bucket_bytes + 1
    )
    exploded = (
        excerpts.where(is_hot)
        .withColumn("step", F.explode(F.sequence(F.lit(0), last_offset)))
        .withColumn("start", F.col("start") + F.col("step"))
        .withColumn("excerpt", F.substring("excerpt", F.col("step") + 1, min_bytes))
        .withColumn("anchor", F.xxhash64("excerpt"))
    )
    combined = excerpts.where(~is_hot).unionByName(_deduplicate_excerpts(exploded))
    return combined.withColumn(
        "bucket", F.pmod(F.xxhash64("anchor"), F.lit(n_buckets))
    ).drop("anchor")


def _find_repeat_boundaries(
    shared_runs: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Find the start and end offsets of each document's duplicate suffix ranges.

    Duplicates are the shared runs minus their first occurrences, so coinciding boundaries cancel.
    """

    def symmetric_difference(left: Column | str, right: Column | str) -> Column:
        return F.concat(F.array_except(left, right), F.array_except(right, left))

    boundaries = symmetric_difference(
        "start", F.zip_with("start", "suffixes", lambda start, n: start + n)
    )
    joined = shared_runs.select(*_DOCUMENT_KEY, boundaries.alias("of_shared")).join(
        first_occurrences.select(*_DOCUMENT_KEY, boundaries.alias("of_firsts")),
        _DOCUMENT_KEY,
        "left",
    )
    repeat_boundaries = symmetric_difference(
        "of_shared", F.coalesce("of_firsts", F.array())
    )
    return joined.select(
        *_DOCUMENT_KEY, F.sort_array(repeat_boundaries).alias("changes")
    )


def _find_anchor_runs(min_bytes: int, chunk: pa.RecordBatch) -> Columns:
    """Find runs of consecutive suffixes in each text that share the same anchor occurrence."""
    content, offsets = text_bytes(chunk["text"])
    is_first_byte = np.zeros(len(content) + 1, bool)
    is_first_byte[offsets] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for block_start in range(0, len(content) - min_bytes + 1, _SCAN_SUFFIXES):
        block = content[block_start : block_start + _SCAN_SUFFIXES + min_bytes - 1]
        hashes = _rolling_reduce(
            block * _HASH_FACTOR, max(min_bytes // 3, 1), _combine_hashes
        )
        keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _rolling_reduce(
            keys, len(hashes) - (len(block) - min_bytes), np.minimum
        )
        run_starts = np.flatnonzero(
            run_start_mask(min_keys)
            | is_first_byte[block_start : block_start + len(min_keys)]
        )
        starts.append(block_start + run_starts)
        anchors.append(hashes[min_keys[run_starts].astype(np.uint32)])
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors).view(np.int64)
    row = offsets.searchsorted(start, side="right") - 1
    end = np.minimum(
        np.append(start[1:], len(content)), offsets[row + 1] - min_bytes + 1
    )
    in_bounds = start < end
    return {name: chunk[name].take(row[in_bounds]) for name in _DOCUMENT_KEY} | {
        "start": (start - offsets[row])[in_bounds],
        "suffixes": (end - start)[in_bounds],
        "anchor": anchor[in_bounds],
    }


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window to one value by combining sub-windows of doubling size."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ left >> 29) + right) * _HASH_FACTOR + left


def _extract_excerpts(min_bytes: int, chunk: pa.RecordBatch) -> Columns:
    content, offsets = text_bytes(chunk["text"])
    start, list_offsets = list_values(chunk["start"])
    lengths = list_values(chunk["suffixes"])[0] + min_bytes - 1
    row = parent_row_indices(np.diff(list_offsets))
    buffer_starts = offsets[row] + start
    buffer = content.tobytes()
    return {name: chunk[name].take(row) for name in _DOCUMENT_KEY} | {
        "start": start,
        "anchor": chunk["anchor"].flatten(),
        "excerpt": [
            buffer[pos:end]
            for pos, end in zip(
                buffer_starts.tolist(), (buffer_starts + lengths).tolist()
            )
        ],
    }


def _find_first_occurrence_ranges(min_bytes: int, bucket: pa.Table) -> Columns:
    """Find the ranges of suffixes in a bucket that start the first occurrence of a passage."""
    bucket = bucket.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEY, "start")])
    content, offsets = text_bytes(bucket["excerpt"].combine_chunks())
    suffix_counts = np.diff(offsets) - min_bytes + 1
    row = parent_row_indices(suffix_counts)
    suffix_offset = concat_ranges(0, suffix_counts)
    is_first = flag_first_occurrences(content, offsets[row] + suffix_offset, min_bytes)
    run_starts = np.flatnonzero(run_start_mask(is_first) | (suffix_offset == 0))
    lengths = np.diff(run_starts, append=len(is_first))[is_first[run_starts]]
    run_starts = run_starts[is_first[run_starts]]
    return {name: bucket[name].take(row[run_starts]) for name in _DOCUMENT_KEY} | {
        "start": bucket["start"].to_numpy()[row[run_starts]]
        + suffix_offset[run_starts],
        "suffixes": lengths,
    }


def _remove_repeated_spans(min_bytes: int, chunk: pa.RecordBatch) -> Columns:
    """Remove duplicate spans. `changes` alternates suffix range starts and exclusive ends."""
    content, offsets = text_bytes(chunk["text"])
    boundaries, list_offsets = list_values(chunk["changes"])
    row = parent_row_indices(np.diff(list_offsets) // 2)
    start = boundaries[::2].astype(np.int64)
    end = boundaries[1::2].astype(np.int64) + min_bytes - 1
    is_span_start = run_start_mask(row) | (start > np.roll(end, 1))
    row = row[is_span_start]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]
    span_offsets = lengths_to_offsets(np.bincount(row, minlength=len(chunk)))
    keep_mask = np.ones(len(content), bool)
    keep_mask[concat_ranges(offsets[row] + start, end - start)] = False
    kept_lengths = np.diff(offsets) - row_sums(end - start, span_offsets)
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": list_array(
            pa.StructArray.from_arrays([start, end], ["start", "end"]), span_offsets
        ),
        "kept": binary_array(content[keep_mask], lengths_to_offsets(kept_lengths)),
    }
