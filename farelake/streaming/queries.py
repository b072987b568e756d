"""Run each stream against a scratch warehouse until an exported table is fully processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.sources.catalog import (
    CORE,
    DEMAND,
    FACT,
    LIVE_GROWTH,
    LOAD_METRICS,
    RAW,
    STAGING,
)
from farelake.sources.exports import get_export_path, create_scratch_warehouse
from farelake.sources.table import TableSpec
from farelake.sources.warehouse import Warehouse
from farelake.streaming import activity, totals
