"""Pre-ingestion audits of the files in the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.schemas import LOAD_TIME, RAW_TRIP
from farelake.sources.csv_lines import header_names
from farelake.sources.landing import csv_files


def list_csv_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """List each CSV file's line count, size in bytes and whether it matches the load pattern."""
    size_bytes = F.zeroifnull(F.octet_length("header") + 1) + F.col("line_bytes")
    csv_files_df = _with_line_totals(csv_files(files_df), lines_df)
    return csv_files_df.select(
        "filename", "matches_pattern", "line_count", size_bytes.alias("size_bytes")
    )


def detect_header_drift(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compare headers to the raw schema for missing, unknown, duplicate or reordered columns."""
    actual = F.col("names")
    expected = F.lit(RAW_TRIP.names)
    missing = F.array_except(F.array_remove(expected, LOAD_TIME), actual)
    unknown = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    duplicates = F.filter(
        actual, lambda name, index: F.array_position(actual, name) <= index
    )
    headers_df = files_df.where(F.isnotnull("header")).withColumn(
        "names", header_names()
    )
    return _with_line_totals(headers_df, lines_df).select(
        "filename",
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(unknown, ",").alias("unknown_columns"),
        F.size(F.array_distinct(duplicates)).alias("repeated_names"),
        (
            F.array_intersect(actual, expected) != F.array_intersect(expected, actual)
        ).alias("reordered"),
        "line_count",
    )


def _with_line_totals(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    totals_df = lines_df.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line") + 1).alias("line_bytes"),
    )
    return files_df.join(totals_df, "file_id", "left").fillna(
        0, ["line_count", "line_bytes"]
    )
