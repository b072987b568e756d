"""Helpers for running any job or report on exported tables, without an existing warehouse.

The export folder holds a `<table>.parquet` file or folder for each table. It is never modified:
jobs write their output to a scratch warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.session import create_scratch_folder
from farelake.sources.catalog import LANDING_FILES, LANDING_LINES
from farelake.sources.filesystem import escape_glob
from farelake.sources.table import TableSpec
from farelake.sources.warehouse import Warehouse

# The default "current time" for runs on exported tables.
RUN_TIME = datetime(2016, 9, 5, 3)


def get_export_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table's export."""
    return f"{data_dir}/{spec.name}.parquet"


def read_export(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(spec.schema).parquet(
        escape_glob(get_export_path(data_dir, spec))
    )


def read_landing_export(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the exported list of landing files and their lines."""
    return read_export(spark, data_dir, LANDING_FILES), read_export(
        spark, data_dir, LANDING_LINES
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse that references the given exported tables without copying them."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    for spec in specs:
        warehouse.open(spec).adopt(get_export_path(data_dir, spec))
    return warehouse


def save_to_scratch_warehouse(name: str, df: DataFrame) -> DataFrame:
    """Save a report to a new scratch warehouse and return the stored rows."""
    spark = df.sparkSession
    return Warehouse(spark, create_scratch_folder(spark, "warehouse")).save(name, df)
