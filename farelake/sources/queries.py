"""Queries on exported tables that preview which files a load would ingest and how it parses them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.catalog import LANDING_FILES, LOAD_HISTORY
from farelake.sources.exports import (
    RUN_TIME,
    read_export,
    read_landing_export,
    save_to_scratch_warehouse,
)
