"""Small test corpora. All texts and vectors are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from farelake.operators.frames import from_records

# Column names that operators use internally. Inputs are still allowed to contain them.
CONFLICTING_COLUMNS = (
    *(
        "start",
        "end",
        "length",
        "size",
        "rank",
        "row",
        "version",
        "digest",
        "count",
        "offset",
    ),
    *(
        "score",
        "label",
        "spans",
        "kept",
        "component_id",
        "shard",
        "vector",
        "target",
        "a",
        "b",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Zoë\xa0naïve  İstanbul \u2003 東京 😀 e\u0301, ΣΑΣ.",
    "nul\0byte\x1f and\x85 it's <|endoftext|> 'tis\n\n  end  ",
    "x" * 3000,
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pa re si to vü".split()


def words(rng: Random, count: int) -> list[str]:
    """Generate `count` synthetic words."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, count: int) -> str:
    """Generate a text of `count` synthetic words with random punctuation and line breaks."""
    separators = rng.choices((" ", ", ", ". ", ".\n"), (20, 2, 2, 1), k=count)
    return "".join(
        word + separator for word, separator in zip(words(rng, count), separators)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of doc_id, text, `extra_ddl` and CONFLICTING_COLUMNS."""
    return _create_df_with_conflicting_columns(
        spark, rows, f"doc_id long, text string{extra_ddl}"
    )


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of vec_id, embedding and CONFLICTING_COLUMNS."""
    return _create_df_with_conflicting_columns(
        spark, rows, "vec_id long, embedding array<double>"
    )


def _create_df_with_conflicting_columns(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    df = from_records(spark, rows, DataType.fromDDL(schema_ddl)).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))
