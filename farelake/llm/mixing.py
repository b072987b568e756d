"""Weighted source mixing that keeps source proportions uniform throughout the output.

Each source's documents are reshuffled every epoch, concatenated up to the source's target size and
split into blocks with a fixed word count. Each output slot maps to a point of the van der Corput
sequence and is assigned to the source whose cumulative weight range contains that point. A
source's n-th slot holds its n-th block.

Only DataFrame functions are used. Unpartitioned windows process just one row per source.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.ranking import with_exclusive_prefix_sum
from farelake.operators.materialize import scratch_table
from farelake.session import get_shuffle_partitions

BLOCK_WORDS = 1024

# Maximum number of high-order bits used as the equi-join key between points and sources.
_CELL_BITS = 16

Weights = Mapping[str | None, float] | Sequence[float]


class Mix(NamedTuple):
    """The result of `mix_sources`.

    Attributes:
        documents: one row per input row: doc_id, source, size, source_size, target (per source)
            and taken (the number of words sampled from the document, including repeats).
        pieces: the mixed output, to be read in ascending slot and offset order. Each row covers
            `length` words from word `start` of doc_id, with its source and epoch. Slot numbers
            are not contiguous.
        rows: the `keep` columns of each document, repeated once per epoch that samples at least
            half of it. Only the last document of a source can be partially sampled.
    """

    documents: DataFrame
    pieces: DataFrame
    rows: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: float,
    *,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> Mix:
    """Sample `share` times the total word count, split across sources by `compute_source_targets`.

    Each source meets its target to the nearest word, and the result is deterministic for a given
    seed. Null is treated as a regular source. Every row is a separate document, even if its ID is
    null or duplicated. Null or blank texts have size 0 and are never sampled. Empty input produces
    an empty mix.
    """
    sized_docs = scratch_table(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"),
            F.struct(*(docs[f"`{name}`"] for name in keep)).alias("kept"),
        )
    )
    source_sizes = sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(source_sizes, weights, share, max_epochs)
    sources = scratch_table(_with_block_quotas(targets, block_words))
    join_condition = sized_docs["source"].eqNullSafe(sources["source"])
    sized_docs = sized_docs.join(sources, join_condition).drop(sources["source"])

    blocks = _build_shuffled_blocks(sized_docs, block_words, seed)
    pieces = scratch_table(
        blocks.join(_schedule_blocks(sources), ["source_no", "block"])
    )
    sampled_counts = pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    doc_stats = sized_docs.join(sampled_counts, "row", "left").withColumn(
        "taken", F.zeroifnull("taken")
    )
    n_repeats = F.round(F.try_divide("taken", "size")).cast("int")
    return Mix(
        doc_stats.select("doc_id", "source", "size", "source_size", "target", "taken"),
        pieces.select("slot", "offset", "source", "doc_id", "epoch", "start", "length"),
        doc_stats.select(F.inline(F.array_repeat("kept", n_repeats))),
    )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Add `source_no`, `weight` and `target` to a DataFrame of `source` and `source_size`.

    Sources are numbered in code point order, nulls last. A mapping assigns weights by name,
    defaulting to 0; a list is assigned round-robin. A budget of `share` times the total size is
    allocated by weight. Each source is capped at `max_epochs` times its own size, and any excess
    is redistributed to the other sources.

    If the first k sources to saturate are capped, the allocation per unit of weight is the
    remaining budget divided by the remaining weight. The correct allocation is the maximum over
    all k, so no iteration is needed.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source_no"
    )
    capped_size = F.sum(cap).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    reverse_window = Window.orderBy(
        F.try_divide(cap, weight).desc_nulls_first(), F.desc("source_no")
    )
    remaining_weight = F.sum(weight).over(reverse_window)
    words_per_weight = F.try_divide(
        F.sum(size).over(global_window) * share - F.zeroifnull(capped_size),
        remaining_weight,
    )
    source_no = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        source_sizes.withColumn("source_no", source_no)
        .withColumn("weight", _source_weight(weights))
        .withColumn("per_weight", words_per_weight)
        .withColumn(
            "target",
            F.least(
                cap, weight * F.zeroifnull(F.max("per_weight").over(global_window))
            ),
        )
        .drop("per_weight")
    )


def van_der_corput(slot: Column, bits: int) -> Column:
    """Compute a slot's van der Corput point, scaled by 2**bits, by reversing its bits."""
    return F.conv(F.reverse(F.lpad(F.bin(slot), bits, "0")), 2, 10).cast("long")


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("there must be weights, all of them finite and none negative")
    weight_array = F.lit([float(value) for value in values])
    if not isinstance(weights, Mapping):
        return weight_array[F.col("source_no") % len(values)]
    named_weights = {
        name: float(value) for name, value in weights.items() if name is not None
    }
    source_names = F.lit(list(named_weights)).cast("array<string>")
    weight_map = F.map_from_arrays(
        source_names, F.lit(list(named_weights.values())).cast("array<double>")
    )
    fallback_weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        0.0
    )
    return F.coalesce(F.try_element_at(weight_map, F.col("source")), fallback_weight)


def _with_block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word `quota` and its cumulative weight range, measured in blocks."""
    n_blocks = F.expr(f"(quota + {block_words - 1}) DIV {block_words}")
    return (
        targets.withColumn("quota", F.round("target").cast("long"))
        .withColumn("end_point", F.sum(n_blocks).over(Window.orderBy("source_no")))
        .withColumn("first_point", F.col("end_point") - n_blocks)
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a `source_no` and `block` to each `slot`.

    The first 2**bits points cover each multiple of 2**-bits exactly once, so every source gets
    one slot per block. Slots whose point falls beyond the last source's range are unused.
    """
    spark = sources.sparkSession
    n_blocks = sources.agg(F.zeroifnull(F.max("end_point"))).first()[0]
    bits = max(n_blocks - 1, 1).bit_length()
    cell_shift = max(bits - _CELL_BITS, 0)
    points = (
        spark.range(0, 2**bits, numPartitions=get_shuffle_partitions(spark))
        .select(
            F.col("id").alias("slot"), van_der_corput(F.col("id"), bits).alias("point")
        )
        .withColumn("cell", F.shiftright("point", cell_shift))
    )
    first_point = F.col("first_point")
    last_point = F.col("end_point") - 1
    cells = F.sequence(
        F.shiftright(first_point, cell_shift), F.shiftright(last_point, cell_shift)
    )
    source_cells = sources.where(first_point <= last_point).withColumn(
        "cell", F.explode(cells)
    )
    slots = points.join(source_cells, "cell").where(
        F.col("point").between(first_point, last_point)
    )
    slots = slots.select("source_no", "slot")
    return with_exclusive_prefix_sum(
        slots, "block", F.lit(1), ["source_no"], ["slot"], bits
    )


def _build_shuffled_blocks(
    sized_docs: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch and split them into pieces at `block` boundaries."""
    epochs = F.sequence(F.lit(0), F.expr("CAST((quota - 1) DIV source_size AS int)"))
    epoch_docs = (
        sized_docs.where("size > 0 AND quota > 0")
        .select("row", "doc_id", "source", "size", "source_no", "source_size", "quota")
        .withColumn("epoch", F.explode(F.when(F.col("source_size") > 0, epochs)))
        .withColumn("draw", F.xxhash64("doc_id", "size", "epoch", F.lit(seed)))
    )
    sort_keys = ["draw", "doc_id", "size", "row"]
    doc_offsets = with_exclusive_prefix_sum(
        epoch_docs, "before", F.col("size"), ["source_no", "epoch"], sort_keys
    )
    blocks_expr = (
        f"explode(sequence(first DIV {block_words}, (end - 1) DIV {block_words}))"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("first", block_start)
    end = F.least("end", block_start + block_words)
    return (
        doc_offsets.withColumn("first", F.expr("epoch * source_size + before"))
        .withColumn("end", F.expr("least(first + size, quota)"))
        .where("first < end")
        .withColumn("block", F.expr(blocks_expr))
        .select(
            *("source_no", "block", "row", "source", "doc_id", "epoch"),
            (start - block_start).alias("offset"),
            (start - F.col("first")).alias("start"),
            (end - start).alias("length"),
        )
    )
