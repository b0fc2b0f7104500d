"""Streaming ingestion of branch export files into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.exports import build_export_manifest, parse_export_records
from tallyhouse.session import materialize
from tallyhouse.streaming.batches import append_once, for_each_batch, read_appended

LEDGER_SCHEMA = "file_name string, landed_at timestamp, lines bigint, malformed_lines bigint, invoices bigint, batch bigint"


def load_export_files(
    exports_df: DataFrame, bronze: str, ledger: str, checkpoint: str
) -> DataStreamWriter:
    """Append each file's records to bronze, then log the file and its stored counts in the ingestion ledger.

    File names logged by an earlier batch are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loaded_df = read_appended(batch_df.sparkSession, ledger, LEDGER_SCHEMA).filter(
            F.col("batch") < batch_id
        )
        new_files_df = materialize(batch_df.join(loaded_df, "file_name", "left_anti"))
        records_df = append_once(parse_export_records(new_files_df), bronze, batch_id)
        append_once(build_export_manifest(new_files_df, records_df), ledger, batch_id)

    return for_each_batch(exports_df, checkpoint, process_batch)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the ingestion ledger, with one row per loaded file."""
    return read_appended(spark, ledger, LEDGER_SCHEMA).drop("batch")
