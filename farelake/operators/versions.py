"""Deduplication that keeps the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: str, ties: Sequence[str] | None = None
) -> DataFrame:
    """Return the row with the highest `version` for each key.

    Null keys are treated as equal, and a null version counts as the latest. Ties are broken by the
    `ties` columns (default: all), ascending with nulls last, so the result is independent of row
    order.

    Spark plans the rank filter as a window group limit on both sides of the shuffle, so each map
    task emits at most one row per key, however many versions a hot key has.
    """
    ties = [name for name in ties or rows.columns if name not in (*key, version)]
    # Spark sorts on a prefix of the first column before comparing full keys. A leading hash
    # resolves nearly every comparison on the prefix, which a low-cardinality column would not.
    key_window = Window.partitionBy(F.xxhash64(*key), *key)
    rank_window = key_window.orderBy(
        F.desc_nulls_first(version), *map(F.asc_nulls_last, ties)
    )
    ranked = rows.withColumn("version_rank", F.row_number().over(rank_window))
    return ranked.where(F.col("version_rank") == 1).drop("version_rank")


def latest_per_complete_key(
    rows: DataFrame, key: Sequence[str], version: str, ties: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate like `latest_per_key`, but keep every row whose key contains a null."""
    surrogate_key = F.when(~all_not_null(*key), F.monotonically_increasing_id())
    keyed = rows.withColumn("own_key", surrogate_key)
    return latest_per_key(keyed, (*key, "own_key"), version, ties).drop("own_key")
