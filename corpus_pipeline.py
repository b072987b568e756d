"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents.parquet` and
`labels.parquet`. Every stage except the last preserves the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from farelake.llm import recipe
from farelake.llm.jaccard import drop_near_duplicates
from farelake.llm.packing import assemble_sequences, pack_documents
from farelake.llm.pii import default_pii_model, redact_documents
from farelake.llm.quality import fit_quality_model
from farelake.operators.materialize import scratch_table, workspace
from farelake.session import session_builder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score, treating null text as empty. Without labels, all rows are kept."""
    model = fit_quality_model(docs, recipe.read_training_labels(spark, sf_dir))
    return docs.where(model.score("text") >= recipe.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per cluster and all documents with no words."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null text stays null."""
    return redact_documents(docs, default_pii_model())


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target mix, each at most twice, dropping those with no words."""
    return recipe.mix_corpus(docs, keep=docs.columns).rows


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and return token id chunks assigned to sequences."""
    return pack_documents(docs, recipe.packing_encoder())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as the input to the next stage."""
    docs = recipe.documents(spark, sf_dir)
    *preprocessing_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return scratch_table(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write one row per padded sequence as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument("--pad-id", type=int, default=0)
    args = parser.parse_args()
    chunks = run(session_builder("corpus pipeline").getOrCreate(), args.data_dir)
    assemble_sequences(chunks, args.pad_id).write.parquet(args.output)


if __name__ == "__main__":
    main()
