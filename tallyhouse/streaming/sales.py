"""Incrementally update sales tables from a stream of raw invoice lines.

A duplicate may arrive months later and supersede the stored line, so no watermark could safely evict
streaming deduplication state. The silver table serves as the state instead: each batch is upserted into it,
and the resulting deltas are applied to the aggregates (see `plans.totals`). These include any changes
merged by an earlier, interrupted attempt at the same batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators import cleaning, kpis
from tallyhouse.plans.gold import update_monthly_sales
from tallyhouse.plans.silver import merge_delivery, merge_lines
from tallyhouse.plans.totals import update_product_totals, update_totals
from tallyhouse.session import materialize
from tallyhouse.sources.layers import Layer, read_layer, replace_layer
from tallyhouse.streaming.batches import append_once, for_each_batch

TOP_PRODUCTS_SCHEMA = "rank int, stock_code string, description string, total_quantity double, total_revenue double"
DAILY_REVENUE_SCHEMA = (
    "sale_date date, country string, lines bigint, revenue double, late_lines bigint"
)
MARKET_DAY_KEY = ["sale_date", "country"]


def maintain_silver(
    lines: DataFrame, silver: str, salt: str, checkpoint: str
) -> DataStreamWriter:
    """Clean each batch of invoice lines and upsert it into the silver table."""
    return for_each_batch(
        lines, checkpoint, lambda batch_df, _: merge_delivery(batch_df, silver, salt)
    )


def maintain_monthly_sales(
    lines: DataFrame, silver: str, gold: str, salt: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain silver and the gold monthly_sales table. Late data is accepted for any month."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_delivery(batch_df, silver, salt)
        update_monthly_sales(batch_df.sparkSession, silver, gold)

    return for_each_batch(lines, checkpoint, process_batch)


def maintain_top_products(
    lines: DataFrame, silver: str, place: str, salt: str, checkpoint: str, k: int = 10
) -> DataStreamWriter:
    """Maintain silver and the top `k` products, using stored per-product totals."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_delivery(batch_df, silver, salt)
        totals_df = update_product_totals(
            Layer.open(batch_df.sparkSession, silver), f"{place}/totals"
        )
        replace_layer(kpis.top_products(totals_df, k), f"{place}/top")

    return for_each_batch(lines, checkpoint, process_batch)


def read_top_products(spark: SparkSession, place: str) -> DataFrame:
    """Read the top products as of the latest batch."""
    return read_layer(
        spark, f"{place}/top", TOP_PRODUCTS_SCHEMA, missing_ok=True
    ).orderBy("rank")


def maintain_daily_revenue(
    lines: DataFrame, place: str, salt: str, checkpoint: str, grace_days: int = 7
) -> DataStreamWriter:
    """Maintain revenue by day and country from lines exported within `grace_days` of the invoice date.

    Valid lines exported later are written to `<place>/late` and counted, but excluded from revenue. Lateness
    is derived from each line's own dates, so the results do not depend on batch boundaries.
    """
    on_time_path = f"{place}/on_time"
    daily_path = f"{place}/daily"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Layer.open(batch_df.sparkSession, daily_path)
        if snapshot.facts.get("batch") == batch_id:
            return
        valid_df = materialize(
            cleaning.pseudonymize(
                cleaning.valid_lines(cleaning.parse_lines(batch_df)), salt
            )
        )
        is_late = F.datediff("export_date", "invoice_date") > grace_days
        late_df = append_once(
            cleaning.as_silver(valid_df.filter(is_late)), f"{place}/late", batch_id
        )
        deduped_df = cleaning.best_copies_in_time_order(
            valid_df.filter(~is_late), cleaning.SILVER_KEY
        )
        merge_lines(cleaning.as_silver(deduped_df), on_time_path, salt, True)
        totals_df = update_totals(
            Layer.open(batch_df.sparkSession, on_time_path),
            f"{place}/totals",
            MARKET_DAY_KEY,
        )
        replace_layer(
            _build_daily_metrics(
                totals_df, snapshot.read(DAILY_REVENUE_SCHEMA), late_df
            ),
            daily_path,
            batch=batch_id,
        )

    return for_each_batch(lines, checkpoint, process_batch)


def _build_daily_metrics(
    totals_df: DataFrame, previous_df: DataFrame, late_df: DataFrame
) -> DataFrame:
    """Join the on-time totals with cumulative late-line counts, including the current batch."""
    combined_df = previous_df.select(*MARKET_DAY_KEY, "late_lines").union(
        late_df.select(*MARKET_DAY_KEY, F.lit(1))
    )
    late_counts_df = combined_df.groupBy(MARKET_DAY_KEY).agg(
        F.sum("late_lines").alias("late_lines")
    )
    metrics_df = (
        totals_df.drop("quantity")
        .join(late_counts_df, MARKET_DAY_KEY, "full")
        .fillna(0)
    )
    return metrics_df.filter((F.col("lines") > 0) | (F.col("late_lines") > 0))


def read_daily_revenue(spark: SparkSession, place: str) -> DataFrame:
    """Read the daily metrics as of the latest batch, including days still within the grace period."""
    return read_layer(spark, f"{place}/daily", DAILY_REVENUE_SCHEMA, missing_ok=True)
