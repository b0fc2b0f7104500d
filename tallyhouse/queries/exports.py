"""Queries on the CSV exports from branches."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import exports
from tallyhouse.plans import bronze
from tallyhouse.schemas import BRANCH_BRONZE
from tallyhouse.session import scratch_folder
from tallyhouse.sources.layers import read_layer
from tallyhouse.sources.tables import read_table


def branch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branch exports, one row per file."""
    return read_table(spark, data_dir, "export_files")


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each branch file into bronze using its own header, and return the stored rows."""
    bronze_dir = scratch_folder(spark, "bronze")
    bronze.ingest_export_files(branch_files(spark, data_dir), bronze_dir)
    return read_layer(spark, bronze_dir, BRANCH_BRONZE)


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each branch file and flag schema drift from the usual types."""
    return exports.infer_types(
        exports.parse_export_records(branch_files(spark, data_dir))
    )
