"""Approximate aggregations that trade a documented error for much smaller shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_sum
from tallyhouse.session import materialize

DISTINCT_COUNT_COLUMNS = {
    "invoices": "invoice_no",
    "customers": "customer_id_hash",
    "products": "stock_code",
}

# Levels of the cube over month and country, indexed by grouping ID.
GROUPING_LEVELS = ("month_country", "month", "country", "all")


def approx_distinct_counts(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct invoices, customers and products at each level of a month and country cube.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable, so rows are sketched once and
    the sketches are merged for higher levels. The standard error is under 1% at the default precision.
    """
    sketches = sales.groupBy("sale_month", "country").agg(
        F.count("*").alias("lines"),
        *[
            F.hll_sketch_agg(column, precision).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ],
        # Sketches ignore the empty string, which is a valid invoice number.
        F.max((F.col("invoice_no") == "").cast("int")).alias("blank_invoice"),
    )
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name))
        for name in DISTINCT_COUNT_COLUMNS
    }
    estimates["invoices"] += F.max("blank_invoice")
    cube = sketches.cube("sale_month", "country").agg(
        F.get(F.lit(list(GROUPING_LEVELS)), F.grouping_id().cast("int")).alias("level"),
        F.sum("lines").alias("lines"),
        *[estimate.alias(name) for name, estimate in estimates.items()],
    )
    return cube.select(
        "level", "sale_month", "country", "lines", *DISTINCT_COUNT_COLUMNS
    )


def approx_order_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate unit price, order value and order size percentiles per country, with rank error up to 1/`accuracy`."""
    prices = sales.select(
        "country",
        F.lit("unit_price").alias("measure"),
        F.col("unit_price").alias("value"),
    )
    orders = (
        sales.groupBy("country", "invoice_no")
        .agg(
            money_sum("revenue").alias("order_value"),
            F.count("*").cast("double").alias("order_lines"),
        )
        .unpivot("country", ["order_value", "order_lines"], "measure", "value")
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        prices.unionByName(orders)
        .groupBy("country", "measure")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("percent", "value"))
        .select("country", "measure", "percent", "n", "value")
    )


def heavy_hitter_products(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the products that account for at least `min_share` of a month's units.

    Partial aggregation runs before the shuffle, so exact sums cost no more than a sketch would.
    """
    product_totals = materialize(
        sales.groupBy("sale_month", "stock_code").agg(
            F.sum("quantity").alias("estimated_quantity")
        )
    )
    monthly_totals = product_totals.groupBy("sale_month").agg(
        F.sum("estimated_quantity").alias("month_quantity")
    )
    # The tolerance stops floating-point error from excluding a product exactly at the threshold.
    is_heavy_hitter = F.col("estimated_quantity") >= (min_share - 1e-12) * F.col(
        "month_quantity"
    )
    return product_totals.join(F.broadcast(monthly_totals), "sale_month").filter(
        is_heavy_hitter
    )
