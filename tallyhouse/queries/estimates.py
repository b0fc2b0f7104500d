"""Fast approximate aggregations with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import estimates
from tallyhouse.queries.lines import clean_sales, reusable_sales


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices, customers and products by month, by country, by both and overall."""
    return estimates.approx_distinct_counts(clean_sales(spark, data_dir))


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of unit price, order value and order size by country."""
    sales = reusable_sales(
        spark, data_dir, "country", "invoice_no", "unit_price", "revenue"
    )
    return estimates.approx_order_quantiles(sales)


def approx_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 0.5% of a month's units sold."""
    return estimates.heavy_hitter_products(clean_sales(spark, data_dir))
