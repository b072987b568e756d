"""Queries that run each operator on a full table with production parameters.

`data_dir` contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`. Where an
operator produces text, token ids or files, its query reports sizes and checksums instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import recipe
from farelake.llm.embedding_dedup import group_similar_embeddings
from farelake.llm.impact_search import (
    build_impact_index,
    quantise_embeddings,
    search_top_k,
)
from farelake.llm.jaccard import find_near_duplicates
from farelake.llm.licences import scan_licences
from farelake.llm.packing import split_documents, assign_pieces_to_sequences
from farelake.llm.pii import default_pii_model
from farelake.llm.pii_formats import RULE_BASED_KINDS
from farelake.llm.quality import fit_quality_model
from farelake.llm.records import read_token_records, write_token_records
from farelake.llm.substrings import remove_repeated_passages
from farelake.session import create_scratch_folder


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary records, then read them back and summarise each record."""
    path = create_scratch_folder(spark, "token-records")
    write_token_records(
        recipe.documents(spark, data_dir), path, recipe.record_encoder()
    )
    records = read_token_records(spark, path)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1024-token sequences."""
    pieces = split_documents(
        recipe.documents(spark, data_dir), recipe.packing_encoder()
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    mix = recipe.mix_corpus(recipe.documents(spark, data_dir))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte passages, keeping first occurrences, and report per-document stats."""
    return remove_repeated_passages(recipe.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return scan_licences(recipe.documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, formatted as kind:start:end.

    The per-kind counts and `base_sha256` cover only rule-based matches; `n_added` counts the
    additional spans detected by the model.
    """
    detections = recipe.documents(spark, data_dir).select(
        "doc_id", default_pii_model().spans("text").alias("spans")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    rule_based_spans = filter_spans(*RULE_BASED_KINDS)
    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        F.sha2(format_spans(rule_based_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(rule_based_spans)).cast("long").alias("n_added"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector, by integer inner product."""
    vectors = quantise_embeddings(recipe.read_embeddings(spark, data_dir))
    return search_top_k(
        build_impact_index(vectors), vectors.where("vec_id % 100 = 0"), k=10
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity >= 0.95 and select a representative per group."""
    return group_similar_embeddings(recipe.read_embeddings(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = recipe.documents(spark, data_dir)
    model = fit_quality_model(docs, recipe.read_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicates(recipe.documents(spark, data_dir)).documents
