"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from farelake.functions.columns import as_column
from farelake.llm.arrays import slice_by_size
from farelake.session import setting, ship_package

# Array code uses tens of bytes of memory per byte of text. Soft limit: a text is never split.
CHUNK_BYTES = 2**20

# Per-row overhead added to the text size, so chunks of empty texts are also bounded.
_ROW_BYTES = 32

Columns = Mapping[str, object]


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `chunk_bytes` in the `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in _iter_chunk_slices(batch["text"], chunk_bytes)
        )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to arrays or lists."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        ),
        schema,
    )


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk from `iter_text_chunks` and return the resulting rows."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame, key: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group with `applyInArrow`. The caller must bound the group size."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return df.groupBy(*key).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def apply_text_udf(
    text: Column | str, func: Callable[[pa.Array], object], return_type: str
) -> Column:
    """Apply `func` to chunks of a text column as an Arrow UDF that returns one value per text."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def from_text(texts: pa.Array) -> pa.Array:
        results = (
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in _iter_chunk_slices(texts, CHUNK_BYTES)
        )
        return pa.chunked_array(list(results), arrow_type).combine_chunks()

    return from_text(as_column(text).cast("string"))


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batch size for memory-heavy Python workers."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(8 * CHUNK_BYTES)
    )


def _iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    ):
        yield row_slice
        # Python workers are reused across tasks, and Arrow would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
