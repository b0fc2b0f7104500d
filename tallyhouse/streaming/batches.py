"""Shared micro-batch utilities for the streaming jobs."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.session import configure, short_lived_steps
from tallyhouse.sources import files
from tallyhouse.sources.layers import empty_table


def table_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the schema of the input table `table`."""
    reader = configure(spark).readStream.schema(INPUT_TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def for_each_batch(
    stream_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `handler(batch_df, batch_id)` and cleans up intermediate tables after each batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_steps():
            handler(batch_df, batch_id)

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def append_once(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Idempotently append a batch to a plain Parquet table and return the batch's stored rows.

    Rows are written to a hidden staging directory that is then renamed, so partial writes are never visible.
    """
    spark = df.sparkSession
    batch_path = f"{table}/batch={batch_id}"
    staging_path = f"{table}/_draft-{uuid.uuid4().hex}"
    if not files.exists(spark, batch_path):
        df.write.parquet(staging_path)
        files.move(spark, staging_path, batch_path)
    return spark.read.schema(df.schema).parquet(batch_path)


def read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read all batches written by `append_once` (empty if there are none). `schema` may include `batch`."""
    empty_df = empty_table(configure(spark), schema)
    return (
        spark.read.schema(schema).parquet(table).select(*empty_df.columns)
        if files.exists(spark, table)
        else empty_df
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop; the next call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
