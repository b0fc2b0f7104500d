"""Sales KPI queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import kpis
from tallyhouse.plans import gold
from tallyhouse.plans.metrics import numeric_cells
from tallyhouse.plans.silver import write_silver
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.queries.lines import (
    SAMPLE_SALT,
    WITH_SALES,
    clean_sales,
    mean_money_sql,
)
from tallyhouse.session import scratch_folder

# Extends WITH_SALES with CTEs for `products`, `ranked_products` and the four gold tables.
WITH_GOLD = f"""{WITH_SALES}, total_revenue AS (
    SELECT sum(amount) AS total_revenue FROM sales
), products AS (
    SELECT stock_code, max(description) AS description, sum(quantity) AS total_quantity,
           sum(amount) AS total_revenue
    FROM sales GROUP BY stock_code
), ranked_products AS (
    SELECT row_number() OVER (ORDER BY total_quantity DESC, total_revenue DESC, stock_code) AS rank, *
    FROM products
), top_products AS (
    SELECT * FROM ranked_products WHERE rank <= 10
), monthly_sales AS (
    SELECT sale_month, count(DISTINCT invoice_no) AS invoices_count, sum(amount) AS revenue,
           sum(quantity) AS items_sold
    FROM sales GROUP BY sale_month
), monthly_stats AS (
    SELECT {mean_money_sql("sum(revenue)", "count(*)")} AS avg_monthly_revenue,
           round(median(revenue::DECIMAL(38, 3)), 2)::DOUBLE AS median_monthly_revenue,
           max(revenue)::DOUBLE AS peak_monthly_revenue,
           min(revenue)::DOUBLE AS lowest_monthly_revenue,
           round(stddev_samp(revenue), 2) AS standard_deviation_monthly_revenue
    FROM monthly_sales
)"""


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue of all cleaned lines."""
    return kpis.total_revenue(clean_sales(spark, data_dir))


TOTAL_REVENUE_SQL = (
    f"{WITH_GOLD} SELECT total_revenue::DOUBLE AS total_revenue FROM total_revenue"
)


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue by product."""
    return kpis.product_totals(clean_sales(spark, data_dir))


PRODUCT_TOTALS_SQL = f"{WITH_GOLD} SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM products"


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return kpis.top_products(product_totals(spark, data_dir))


TOP_PRODUCTS_SQL = f"{WITH_GOLD} SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM top_products"


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice count, revenue and units sold by month, oldest first."""
    return kpis.monthly_trend(kpis.monthly_sales(clean_sales(spark, data_dir)))


MONTHLY_SALES_SQL = (
    f"{WITH_GOLD} SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM monthly_sales"
)


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for monthly revenue."""
    return kpis.monthly_stats(kpis.monthly_sales(clean_sales(spark, data_dir)))


MONTHLY_STATS_SQL = f"{WITH_GOLD} SELECT * FROM monthly_stats"


def best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 24 months by revenue."""
    return kpis.top_months(kpis.monthly_sales(clean_sales(spark, data_dir)))


BEST_MONTHS_SQL = f"""
SELECT row_number() OVER (ORDER BY revenue DESC, sale_month) AS rank, *
FROM ({MONTHLY_SALES_SQL}) QUALIFY rank <= 24"""


def extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the highest and lowest revenue."""
    return kpis.best_and_worst_months(kpis.monthly_sales(clean_sales(spark, data_dir)))


EXTREME_MONTHS_SQL = f"""
SELECT kind, sale_month, revenue, invoices_count
FROM ({MONTHLY_SALES_SQL}), (VALUES ('strongest', -1), ('weakest', 1)) AS kinds(kind, direction)
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY direction * revenue, sale_month) = 1"""


def monthly_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue for every month in which it had sales."""
    return kpis.monthly_product_sales(clean_sales(spark, data_dir)).drop("quantity")


MONTHLY_PRODUCT_REVENUE_SQL = f"""{WITH_SALES}
SELECT sale_month, stock_code, max(description) AS description, sum(amount)::DOUBLE AS revenue
FROM sales GROUP BY sale_month, stock_code"""


def market_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's sales totals, revenue share and revenue gap to the top country."""
    return kpis.market_mix(clean_sales(spark, data_dir))


MARKET_MIX_SQL = f"""{WITH_SALES}, markets AS (
    SELECT country, sum(amount)::DOUBLE AS revenue, count(*) AS lines,
           count(DISTINCT customer_id_hash) AS customers, count(DISTINCT invoice_no) AS invoices
    FROM sales GROUP BY country
)
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       1 - revenue / nullif(max(revenue) OVER (), 0) AS gap_to_leader
FROM markets"""


def basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall basket size metrics."""
    return kpis.basket_profile(clean_sales(spark, data_dir))


BASKET_PROFILE_SQL = f"""{WITH_SALES}
SELECT count(*) AS lines, count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id_hash) AS customers,
       round(avg(unit_price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_unit_price,
       (20 * lines + invoices) // nullif(2 * invoices, 0) / 10 AS avg_lines_per_invoice
FROM sales"""


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cleaned lines: row, product and country counts, revenue and date range."""
    return kpis.clean_snapshot(clean_sales(spark, data_dir))


CLEAN_SNAPSHOT_SQL = f"""{WITH_SALES}
SELECT count(*) AS lines, count(DISTINCT stock_code) AS products, count(DISTINCT country) AS countries,
       sum(amount)::DOUBLE AS revenue, min(sale_date)::VARCHAR AS min_date, max(sale_date)::VARCHAR AS max_date
FROM sales"""


def publish_warehouse(sales: DataFrame, salt: str = SAMPLE_SALT) -> Warehouse:
    """Create a warehouse in the shared scratch directory, write `sales` to silver and publish the gold tables.

    Lines are written without repartitioning, so cleaning them in time order produces the fewest files.
    """
    warehouse = Warehouse(scratch_folder(sales.sparkSession, "warehouse"))
    write_silver(sales, warehouse.silver, salt, in_time_order=True)
    gold.publish_gold(sales.sparkSession, warehouse.silver, warehouse.gold)
    return warehouse


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four gold tables and return their metrics unpivoted to one row per value."""
    tables = gold.read_gold_tables(
        spark, publish_warehouse(clean_sales(spark, data_dir, in_time_order=True)).gold
    )
    metric_dfs = [
        numeric_cells(table).select(
            F.lit(name).alias("table_name"),
            F.coalesce("label", F.lit("all")).alias("row_key"),
            F.col("field").alias("metric"),
            "value",
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


# Adds the `cells` CTE: the unpivoted gold metrics, each with the `position` and `label` of its source row.
WITH_GOLD_CELLS = f"""{WITH_GOLD}, cells AS (
    FROM (SELECT 'total_revenue' AS table_name, 1 AS position, NULL::VARCHAR AS label,
                 total_revenue::DOUBLE AS total_revenue FROM total_revenue)
    UNPIVOT INCLUDE NULLS (value FOR field IN (total_revenue))
    UNION ALL
    FROM (SELECT 'top_products', rank, stock_code, total_quantity, total_revenue::DOUBLE AS total_revenue
          FROM top_products)
    UNPIVOT INCLUDE NULLS (value FOR field IN (total_quantity, total_revenue))
    UNION ALL
    FROM (SELECT 'monthly_sales', row_number() OVER (ORDER BY sale_month), strftime(sale_month, '%Y-%m'),
                 invoices_count::DOUBLE AS invoices_count, revenue::DOUBLE AS revenue, items_sold
          FROM monthly_sales)
    UNPIVOT INCLUDE NULLS (value FOR field IN (invoices_count, revenue, items_sold))
    UNION ALL
    FROM (SELECT 'monthly_stats', 1, NULL, * FROM monthly_stats)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS('_monthly_revenue')))
)"""

GOLD_CELLS_SQL = f"""{WITH_GOLD_CELLS}
SELECT table_name, coalesce(label, 'all') AS row_key, field AS metric, value FROM cells"""
