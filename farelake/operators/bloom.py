"""A Bloom filter stored as a table, so that it can scale beyond a single machine's memory.

Each key sets a few bits within a single 64-bit word, so building the filter is a `bit_or`
aggregation and a lookup is a single equi-join.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, alias_columns

# Together these give a false positive rate of about 0.2%.
KEYS_PER_WORD = 3
BITS_PER_KEY = 7


class BloomFilter(NamedTuple):
    """A filter of `word_count` words, with the non-zero words stored as (`word`, `bits`) rows."""

    words: DataFrame
    word_count: int


def build_filter(df: DataFrame, key: Sequence[str], capacity: int) -> BloomFilter:
    """Build a Bloom filter from the keys in `df`, sized for `capacity` distinct keys."""
    word_count = capacity // KEYS_PER_WORD + 1
    grouped_by_word = df.select(*_build_probe_columns(key, word_count)).groupBy("word")
    return BloomFilter(grouped_by_word.agg(F.bit_or("probe").alias("bits")), word_count)


def might_contain(
    bloom: BloomFilter, df: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Return the distinct keys in `df`, with `flag_col` false only for definitely absent keys."""
    probes = (
        df.select(*key)
        .distinct()
        .select(*key, *_build_probe_columns(key, bloom.word_count))
    )
    has_all_bits = F.col("bits").bitwiseAND(F.col("probe")).eqNullSafe(F.col("probe"))
    return probes.join(bloom.words, "word", "left").select(
        *key, has_all_bits.alias(flag_col)
    )


def with_membership_flag(
    bloom: BloomFilter, df: DataFrame, key: Sequence[ColumnOrName], flag_col: str
) -> DataFrame:
    """Add the `might_contain` flag to every row. The filter must be small enough to broadcast."""
    # Compute probes before the join; otherwise a downstream filter would rehash the key per bit.
    probe_columns = dict(
        zip(
            ("own_word", "own_bits"),
            _build_probe_columns(key, bloom.word_count),
            strict=True,
        )
    )
    words = F.broadcast(bloom.words.toDF("bloom_word", "bloom_bits"))
    joined = df.withColumns(probe_columns).join(
        words, F.col("own_word") == F.col("bloom_word"), "left"
    )
    missing_bits = F.bitwise_not(F.zeroifnull("bloom_bits")).bitwiseAND(
        F.col("own_bits")
    )
    return joined.withColumn(flag_col, missing_bits == 0).drop(
        *probe_columns, *words.columns
    )


def _build_probe_columns(key: Sequence[ColumnOrName], word_count: int) -> list[Column]:
    # Each 6-bit slice of a second hash selects one bit position in the word.
    bit_hash = F.xxhash64(F.lit("bits"), *key)
    positions = (
        F.shiftright(bit_hash, 6 * index).bitwiseAND(63)
        for index in range(BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    masks = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    probe = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    return alias_columns(word=F.pmod(F.xxhash64(*key), F.lit(word_count)), probe=probe)
