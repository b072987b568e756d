"""Pre-filtering with Bloom filters, so that only candidate rows need to be shuffled."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName
from farelake.operators.bloom import BloomFilter, build_filter, with_membership_flag
from farelake.operators.materialize import checkpoint
from farelake.session import table_job

# Maximum filter capacity in keys (two million words). More keys raise the false positive rate.
SIEVE_KEYS = 6_000_000

# Short hashes compress well in a shuffle. With a billion distinct keys, about 1 in 1000 collides.
_FINGERPRINT_BITS = 40

_FILTER_MATCH_COLUMN = "is_caught_by_sieve"


class Sieve(NamedTuple):
    """A null-safe key membership filter with a few false positives but no false negatives.

    Rows with the same key either all match or all miss, so an exact operation on the matches gives
    exact results. `bloom` is a broadcast Bloom filter of bounded size, or None if there are no keys.
    """

    key: Sequence[ColumnOrName]
    bloom: BloomFilter | None

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[ColumnOrName]) -> "Sieve":
        """Build a filter from the distinct keys in `rows`."""
        fingerprints = rows.select(_fingerprint(key).alias("fingerprint")).distinct()
        return cls._of_fingerprints(fingerprints, key)

    @classmethod
    def of_repeated(cls, rows: DataFrame, key: Sequence[ColumnOrName]) -> "Sieve":
        """Build a filter from the duplicate keys in `rows`, shuffling only key fingerprints."""
        counts = rows.groupBy(_fingerprint(key).alias("fingerprint")).count()
        return cls._of_fingerprints(counts.where(F.col("count") > 1).drop("count"), key)

    @classmethod
    def _of_fingerprints(
        cls, fingerprints: DataFrame, key: Sequence[ColumnOrName]
    ) -> "Sieve":
        with table_job(fingerprints.sparkSession):
            fingerprints = checkpoint(fingerprints)
        capacity = min(fingerprints.count(), SIEVE_KEYS)
        return cls(
            key,
            build_filter(fingerprints, ["fingerprint"], capacity) if capacity else None,
        )

    def flagged(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` indicating whether each row matches the filter."""
        if self.bloom is None:
            return rows.withColumn(flag_col, F.lit(False))
        return with_membership_flag(
            self.bloom, rows, [_fingerprint(self.key)], flag_col
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match the filter, including false positives."""
        return (
            self.flagged(rows, _FILTER_MATCH_COLUMN)
            .where(_FILTER_MATCH_COLUMN)
            .drop(_FILTER_MATCH_COLUMN)
        )

    def besides(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not match the filter."""
        return (
            self.flagged(rows, _FILTER_MATCH_COLUMN)
            .where(~F.col(_FILTER_MATCH_COLUMN))
            .drop(_FILTER_MATCH_COLUMN)
        )


def _fingerprint(key: Sequence[ColumnOrName]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - _FINGERPRINT_BITS)
