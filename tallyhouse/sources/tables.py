"""Read input tables, each stored as a `<name>.parquet` file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.session import configure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(INPUT_TABLES[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )
