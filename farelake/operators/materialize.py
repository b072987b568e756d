"""Materialization of intermediate results that tolerates executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelake.session import get_checkpoint_root, create_scratch_folder, setting
from farelake.sources.filesystem import Folder, escape_glob

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint folder, truncating their lineage."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Prefer this to `checkpoint` for column pruning on large data.

    Upstream shuffle files are released as soon as the table is written.
    """
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "table")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `scratch_table` whose tables are deleted when the context exits."""
    with Folder(spark, get_checkpoint_root(spark)).temporary(
        f"work-{uuid.uuid4().hex}"
    ) as folder:
        yield lambda rows: _materialize_to_parquet(rows, folder)


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
