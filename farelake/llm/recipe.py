"""Table readers and production settings shared by the built-in queries and the corpus pipeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.mixing import Mix, mix_sources
from farelake.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from farelake.sources.filesystem import escape_glob

# Minimum quality score to keep a document. Dropping good text costs more than keeping bad text.
MIN_QUALITY = 0.3

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: doc_id, text, source and any additional columns."""
    return spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings: vec_id, embedding and any additional columns."""
    return spark.read.parquet(escape_glob(f"{data_dir}/embeddings.parquet"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the doc_id and quality `label` of labelled documents, excluding the held-out set."""
    labels = spark.read.parquet(escape_glob(f"{data_dir}/labels.parquet"))
    return labels.where(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out for evaluating the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def record_encoder() -> DocumentEncoder:
    """Return the encoder (vocabulary and end-of-document token) for binary records."""
    return DocumentEncoder(get_tokenizer_path("word_bpe_49k.json"), end_id=2)


def packing_encoder() -> DocumentEncoder:
    """Return the encoder (vocabulary and end-of-document token) for packed sequences."""
    return DocumentEncoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


def mix_corpus(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> Mix:
    """Mix sources to a target of 1.5 times the corpus size, with at most two epochs per source."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, MAX_EPOCHS, keep=keep)
