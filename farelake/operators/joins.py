"""Many-to-one lookup joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import sum_of
from farelake.functions.numbers import sum_or_zero
from farelake.operators.materialize import checkpoint
from farelake.operators.sieve import Sieve
from farelake.session import get_shuffle_partitions

BROADCAST_BYTES = 128 * 2**20

# Conservative estimate of hash table memory per value, excluding string contents.
_BYTES_PER_VALUE = 24

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 100_000

# Maximum number of hot keys to salt. Any other key has under 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 2_000

# Expected count, in the skew detection sample, of a key right at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 50


class Lookup(NamedTuple):
    """A checkpointed lookup table with one row per key, and its estimated size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Checkpoint `rows` and estimate their size."""
        rows = checkpoint(rows)
        return cls(rows, rows.agg(estimate_size_in_bytes(rows)).first()[0])

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    def where(self, condition: Column) -> "Lookup":
        """Filter the lookup, re-estimating its size unless it can already be broadcast."""
        filtered = self.rows.where(condition)
        return Lookup(filtered, self.size) if self.is_small else Lookup.of(filtered)


class KeySet(NamedTuple):
    """A set of keys for null-safe semi and anti joins.

    Only hashes are stored, so a rare collision can match a row with a different key. If the hashes
    are too large to broadcast, a Bloom filter (`sieve`) keeps most non-matching rows out of the
    shuffle.
    """

    key: Sequence[str]
    hashes: Lookup
    sieve: Sieve | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "KeySet":
        """Build a key set from the distinct keys in `rows`."""
        hashes = Lookup.of(rows.select(F.xxhash64(*key).alias("key_hash")).distinct())
        return cls(
            key,
            hashes,
            None if hashes.is_small else Sieve.of(hashes.rows, ["key_hash"]),
        )

    @classmethod
    def of_counted(
        cls, rows: DataFrame, key: Sequence[str], row_count: int
    ) -> "KeySet":
        """Build a key set from at most `row_count` stored rows without triggering a Spark job."""
        hashes = rows.select(F.xxhash64(*key).alias("key_hash"))
        return cls(key, Lookup(hashes, row_count * _BYTES_PER_VALUE))

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, without a shuffle if the set is small."""
        return self._joined(rows, "left_semi")

    def besides(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._joined(rows, "left_anti")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        hashed = rows.withColumn("key_hash", F.xxhash64(*self.key))
        candidates = self.sieve.among(hashed) if self.sieve else hashed
        joined = join_lookup(candidates, self.hashes, ["key_hash"], how)
        if self.sieve and how == "left_anti":
            joined = joined.unionByName(self.sieve.besides(hashed))
        return joined.drop("key_hash")


def estimate_size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate estimating the broadcast size of numeric, time and string columns."""
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return sum_or_zero(
        sum_of([F.lit(_BYTES_PER_VALUE * len(rows.columns)), *string_sizes])
    )


def join_lookup(
    rows: DataFrame, lookup: Lookup, key: Sequence[str], how: str
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, otherwise fall back to `salted_join`."""
    if lookup.is_small:
        return rows.join(F.broadcast(lookup.rows), list(key), how)
    return salted_join(rows, lookup.rows, key, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `rows` to reduce skew.

    Rows with a hot key, which may be null, are salted with their input partition ID, and the
    matching lookup row is replicated for every salt. Salts are deterministic across task retries.
    The choice of hot keys only affects how work is distributed, never the result.
    """
    key_hash = F.xxhash64(*key)
    hot_keys = (
        rows.sample(min(_HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS, 1.0), seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .agg(F.count("*").alias("sightings"))
        .where(F.col("sightings") >= _HOT_KEY_SAMPLE_HITS)
        .orderBy(F.desc("sightings"))
        .head(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return rows.join(lookup, list(key), how)
    is_hot = key_hash.isin([row.key_hash for row in hot_keys])
    num_salts = F.when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted_rows = rows.withColumn("salt", F.spark_partition_id() % num_salts)
    salted_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(salted_lookup, [*key, "salt"], how).drop("salt")
