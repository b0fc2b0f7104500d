"""The gold layer: four small KPI tables, each in its own directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import kpis, quality
from tallyhouse.plans.silver import MONTH, changed_months, in_months, read_silver
from tallyhouse.plans.totals import update_product_totals, update_totals
from tallyhouse.schemas import GOLD
from tallyhouse.sources.database import Database
from tallyhouse.sources.layers import Layer, read_layer, replace_layer

MONTHLY = "monthly_sales"


def read_gold(
    spark: SparkSession, gold: str, table: str, missing_ok: bool = False
) -> DataFrame:
    """Read one gold table."""
    return read_layer(spark, f"{gold}/{table}", GOLD[table], missing_ok)


def read_gold_tables(spark: SparkSession, gold: str) -> dict[str, DataFrame]:
    """Read all four gold tables, keyed by name."""
    return {table: read_gold(spark, gold, table) for table in GOLD}


def write_gold(
    df: DataFrame, gold: str, table: str, database: Database | None = None, **metadata
) -> DataFrame:
    """Atomically overwrite a gold table, then replace its database copy, if any. Return the stored table."""
    stored = replace_layer(df.select(*GOLD[table].names), f"{gold}/{table}", **metadata)
    if database:
        database.replace_table(stored, table)
    return stored


def publish_gold(
    spark: SparkSession, silver: str, gold: str, database: Database | None = None
) -> None:
    """Rebuild the four gold tables in three scans of the silver layer, overwriting them one at a time."""
    sales = read_silver(spark, silver)
    monthly_layer = Layer.open(spark, f"{gold}/{MONTHLY}")
    part = monthly_layer.new_part()
    monthly = monthly_layer.write(kpis.monthly_sales(sales), part)
    write_gold(kpis.total_revenue(monthly), gold, "total_revenue", database)
    write_gold(kpis.bestsellers(sales), gold, "top_products", database)
    monthly_layer.publish([part])
    if database:
        database.replace_table(monthly, MONTHLY)
    write_gold(kpis.monthly_stats(monthly), gold, "monthly_stats", database)


def update_gold(
    spark: SparkSession, silver: str, gold: str, database: Database | None = None
) -> None:
    """Incrementally update the four gold tables from silver merges, using the aggregates under `<gold>/totals`."""
    monthly = update_monthly_sales(spark, silver, gold, database)
    product_totals = update_product_totals(
        Layer.open(spark, silver), f"{gold}/totals/products"
    )
    write_gold(kpis.total_revenue(monthly), gold, "total_revenue", database)
    write_gold(kpis.top_products(product_totals), gold, "top_products", database)
    write_gold(kpis.monthly_stats(monthly), gold, "monthly_stats", database)


def update_monthly_sales(
    spark: SparkSession, silver: str, gold: str, database: Database | None = None
) -> DataFrame:
    """Recompute the months changed by silver merges, using stored invoice totals instead of line items."""
    silver_layer = Layer.open(spark, silver)
    monthly_layer = Layer.open(spark, f"{gold}/{MONTHLY}")
    invoice_totals = update_totals(
        silver_layer, f"{gold}/totals/invoices", [MONTH, "invoice_no"]
    )
    new_parts = silver_layer.parts_after(monthly_layer.facts.get("through"))
    is_stale = (
        F.lit(True)
        if new_parts is None
        else in_months(changed_months(silver_layer, new_parts))
    )
    updated = (
        monthly_layer.read(GOLD[MONTHLY])
        .filter(~is_stale)
        .unionByName(kpis.monthly_sales(invoice_totals.filter(is_stale)))
    )
    return write_gold(
        updated.hint("rebalance"),
        gold,
        MONTHLY,
        database,
        through=max(silver_layer.parts, default=None),
    )


def refresh_months(
    spark: SparkSession, silver: str, gold: str, months: Sequence[str]
) -> DataFrame:
    """Recompute monthly_sales for `months`, reading only those silver partitions.

    Returns the stored table with `refreshed` and `previous_revenue` columns. A missing table is built in full.
    """
    layer = Layer.open(spark, f"{gold}/{MONTHLY}")
    existing = layer.read(GOLD[MONTHLY])
    should_refresh = in_months(months) if layer.parts else F.lit(True)
    recomputed = kpis.monthly_sales(
        read_silver(spark, silver, missing_ok=True).filter(should_refresh)
    )
    stored = write_gold(
        existing.filter(~should_refresh).unionByName(recomputed).hint("rebalance"),
        gold,
        MONTHLY,
    )
    previous = existing.select(MONTH, F.col("revenue").alias("previous_revenue"))
    return stored.withColumn("refreshed", should_refresh).join(previous, MONTH, "left")


def reconcile(spark: SparkSession, silver: str, gold: str) -> DataFrame:
    """Reconcile stored gold revenue against the silver line items, overall and per month."""
    total, monthly = (
        read_gold(spark, gold, table) for table in ("total_revenue", MONTHLY)
    )
    return quality.reconcile_revenue(read_silver(spark, silver), total, monthly)
