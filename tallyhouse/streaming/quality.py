"""Streaming data quality monitoring for daily deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.cleaning import parse_lines
from tallyhouse.operators.quality import delivery_quality
from tallyhouse.sources.layers import read_layer, replace_layer
from tallyhouse.streaming.batches import for_each_batch

COUNTS_SCHEMA = (
    "export_date date, lines bigint, cancelled bigint, incomplete bigint, bad_amount bigint, "
    "test_country bigint, rejected bigint, alert boolean"
)


def monitor_quality(
    lines: DataFrame, table: str, checkpoint: str, alert_share: float = 0.2
) -> DataStreamWriter:
    """Maintain validation failure counts and an alert flag for each export_date.

    The state store holds only one row per day, so no watermark is needed and each batch replaces the table.
    """
    counts_df = delivery_quality(parse_lines(lines), alert_share)
    return for_each_batch(
        counts_df, checkpoint, lambda batch_df, _: replace_layer(batch_df, table)
    ).outputMode("complete")


def read_quality(spark: SparkSession, table: str) -> DataFrame:
    """Read the data quality counts and alerts as of the latest batch."""
    return read_layer(spark, table, COUNTS_SCHEMA, missing_ok=True)
