"""Product performance and market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import baskets, products
from tallyhouse.operators.cleaning import SILVER_KEY
from tallyhouse.queries.kpis import WITH_GOLD
from tallyhouse.queries.lines import WITH_SALES, clean_sales, reusable_sales


def volume_value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by quantity and by revenue, flagging high-volume, low-value products."""
    return products.volume_value_ranks(clean_sales(spark, data_dir))


VOLUME_VALUE_RANKS_SQL = f"""{WITH_GOLD}, ranks AS (
    SELECT stock_code, total_quantity, total_revenue::DOUBLE AS total_revenue,
           total_revenue::DOUBLE / total_quantity AS revenue_per_unit,
           rank() OVER (ORDER BY total_quantity DESC) AS quantity_rank,
           rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
    FROM products
)
SELECT *, 10 * quantity_rank <= count(*) OVER () AND 5 * revenue_rank > count(*) OVER ()
           AS high_volume_low_value
FROM ranks"""


def product_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of quantity and revenue by product rank."""
    return products.product_concentration(clean_sales(spark, data_dir))


PRODUCT_CONCENTRATION_SQL = f"""{WITH_GOLD}
SELECT stock_code, rank AS position, total_quantity, total_revenue::DOUBLE AS total_revenue,
       sum(total_quantity) OVER (ORDER BY rank) / sum(total_quantity) OVER () AS cumulative_quantity_share,
       sum(total_revenue) OVER (ORDER BY rank)::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE
           AS cumulative_revenue_share
FROM ranked_products"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items with outlier prices that are likely data entry errors."""
    return products.price_outliers(
        reusable_sales(spark, data_dir, *SILVER_KEY, "unit_price")
    )


# Adds the CTEs `items` (distinct products per basket) and `pairs` (product pairs that co-occur in a basket).
WITH_BASKETS = f"""{WITH_SALES}, items AS (
    SELECT invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM sales GROUP BY invoice_no, stock_code
), pairs AS (
    SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets
)"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five baskets."""
    return baskets.product_pairs(clean_sales(spark, data_dir))


PRODUCT_PAIRS_SQL = f"""{WITH_BASKETS}
SELECT *, baskets * (SELECT count(DISTINCT invoice_no) FROM items) / (baskets_a * baskets_b) AS lift
FROM pairs WHERE baskets >= 5"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently co-purchased products into families (connected components)."""
    return baskets.product_families(
        reusable_sales(spark, data_dir, "invoice_no", "stock_code", "revenue")
    )


PRODUCT_FAMILIES_SQL = f"""{WITH_BASKETS}, links AS MATERIALIZED (
    SELECT unnest([stock_code_a, stock_code_b]) AS here, unnest([stock_code_b, stock_code_a]) AS there
    FROM pairs WHERE baskets >= 3 AND 4 * baskets >= baskets_a + baskets_b - baskets
), reach AS (
    SELECT stock_code, stock_code AS origin FROM items
    UNION
    SELECT there, origin FROM reach JOIN links ON here = stock_code WHERE origin < there
), members AS (
    SELECT stock_code, min(origin) AS family FROM reach GROUP BY stock_code
)
SELECT stock_code, family, count(*) OVER (PARTITION BY family) AS family_size,
       sum(sum(amount)) OVER (PARTITION BY family)::DOUBLE AS family_revenue
FROM members JOIN sales USING (stock_code) GROUP BY stock_code, family"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size with a minimum support of 2% and at least ten baskets."""
    return baskets.frequent_itemsets(clean_sales(spark, data_dir))


FREQUENT_PRODUCT_SETS_SQL = f"""{WITH_BASKETS}, singles AS MATERIALIZED (
    SELECT stock_code, list(invoice_no) AS invoices, (SELECT count(DISTINCT invoice_no) FROM items) AS total
    FROM items GROUP BY stock_code
    HAVING count(*) >= 10 AND 50 * count(*) >= (SELECT count(DISTINCT invoice_no) FROM items)
), bundles AS (
    SELECT [stock_code] AS codes, invoices, total FROM singles
    UNION ALL
    SELECT list_append(b.codes, s.stock_code), list_intersect(b.invoices, s.invoices) AS common, b.total
    FROM bundles b JOIN singles s ON s.stock_code > b.codes[-1]
    WHERE len(common) >= greatest(10, b.total / 50)
)
SELECT array_to_string(codes, ',') AS stock_codes, len(codes) AS set_size, len(invoices) AS baskets,
       len(invoices) / total AS support
FROM bundles"""


def stock_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by revenue (ABC) and demand variability (XYZ) for inventory planning."""
    return products.stock_classes(clean_sales(spark, data_dir))


STOCK_CLASSES_SQL = f"""{WITH_SALES}, calendar AS (
    SELECT stock_code,
           unnest(generate_series(min(sale_month), (SELECT max(sale_month) FROM sales), INTERVAL 1 MONTH))
               AS sale_month
    FROM sales GROUP BY stock_code
), months AS (
    SELECT stock_code, sale_month, coalesce(sum(quantity), 0) AS units, sum(amount) AS amount
    FROM calendar LEFT JOIN sales USING (stock_code, sale_month) GROUP BY ALL
), products AS (
    SELECT stock_code, sum(amount) AS total, round(stddev_pop(units) / avg(units), 6) AS variation,
           sum(total) OVER (ORDER BY total DESC, stock_code) - total AS earlier, sum(total) OVER () AS overall
    FROM months GROUP BY stock_code
)
SELECT stock_code, total::DOUBLE AS total_revenue,
       CASE WHEN earlier < 0.8 * overall THEN 'A' WHEN earlier < 0.95 * overall THEN 'B' ELSE 'C' END AS value_class,
       variation, CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS demand_class
FROM products"""
