"""Queries on invoices, accounts and returns."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import accounts, loyalty, returns
from tallyhouse.operators.cleaning import SILVER_KEY
from tallyhouse.queries.lines import (
    SAMPLE_SALT,
    WITH_SALES,
    deduplicate_sql,
    clean_sales,
    parse_line_types,
)
from tallyhouse.queries.reports import money_sql, table_sql
from tallyhouse.session import materialize


def invoice_order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, value and top product by revenue of each invoice."""
    return accounts.invoice_order_sizes(clean_sales(spark, data_dir))


INVOICE_ORDER_SIZES_SQL = f"""{WITH_SALES}
SELECT invoice_no, count(*) AS lines, count(DISTINCT stock_code) AS products, sum(quantity) AS units,
       sum(amount)::DOUBLE AS revenue, min(invoice_date) AS first_at,
       first(stock_code ORDER BY earned DESC, stock_code) AS top_stock_code
FROM (SELECT *, sum(amount) OVER (PARTITION BY invoice_no, stock_code) AS earned FROM sales)
GROUP BY invoice_no"""


def most_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by invoice count in each country."""
    return accounts.most_active_accounts(clean_sales(spark, data_dir))


MOST_ACTIVE_ACCOUNTS_SQL = f"""{WITH_SALES}, activity AS (
    SELECT country, customer_id_hash, count(DISTINCT invoice_no) AS invoices, count(*) AS lines,
           count(DISTINCT sale_month) AS active_months, sum(amount)::DOUBLE AS revenue
    FROM sales GROUP BY country, customer_id_hash
)
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY invoices DESC, revenue DESC, customer_id_hash) AS rank,
       * EXCLUDE (country)
FROM activity QUALIFY rank <= 10"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return accounts.customer_rfm(clean_sales(spark, data_dir))


CUSTOMER_RFM_SQL = f"""{WITH_SALES}, accounts AS (
    SELECT customer_id_hash, max(max(sale_date)) OVER () - max(sale_date) AS recency_days,
           count(DISTINCT invoice_no) AS frequency, sum(amount)::DOUBLE AS monetary
    FROM sales GROUP BY customer_id_hash
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM accounts"""


def account_statement_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each account's monthly totals as a Markdown table."""
    return accounts.account_statement_tables(clean_sales(spark, data_dir))


_STATEMENT_COLUMNS = {
    "Month": "strftime(sale_month, '%Y-%m')",
    "Revenue": money_sql("amount"),
    "Invoices": "invoices",
}

ACCOUNT_STATEMENT_TABLES_SQL = f"""{WITH_SALES}, months AS (
    SELECT customer_id_hash, sale_month, sum(amount) AS amount, count(DISTINCT invoice_no) AS invoices
    FROM sales GROUP BY customer_id_hash, sale_month
)
SELECT customer_id_hash, count(*) AS months, {table_sql(_STATEMENT_COLUMNS, "sale_month")} AS table_md
FROM months GROUP BY customer_id_hash"""

# Adds the `credits` CTE: cleaned cancellations and returns.
WITH_CREDITS = f"""{WITH_SALES}, taken_back AS (
    SELECT * FROM complete WHERE quantity < 0 OR (quantity > 0 AND starts_with(invoice_no, 'C'))
), credits AS ({deduplicate_sql("taken_back")}
)"""


def _load_sales_and_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.sales_and_credits(parse_line_types(spark, data_dir), SAMPLE_SALT)


def net_revenue_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month and country, net of cancellations and returns."""
    return returns.net_revenue(
        _load_sales_and_credits(spark, data_dir), "sale_month", "country"
    )


def _net_revenue_sql(group_by: str) -> str:
    return f"""{WITH_CREDITS}
    SELECT {group_by}, sum(sold)::DOUBLE AS gross_revenue, sum(credit)::BIGINT AS credit_lines,
           sum(back)::DOUBLE AS credited, sum(sold - back)::DOUBLE AS net_revenue
    FROM (SELECT {group_by}, amount AS sold, 0 AS credit, 0 AS back FROM sales
          UNION ALL SELECT {group_by}, 0, 1, abs(amount) FROM credits)
    GROUP BY {group_by}"""


NET_REVENUE_SQL = _net_revenue_sql("sale_month, country")


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each product's revenue credited for cancellations and returns."""
    return returns.product_return_rates(_load_sales_and_credits(spark, data_dir))


PRODUCT_RETURN_RATES_SQL = f"""
SELECT *, credited / nullif(gross_revenue, 0) AS return_rate FROM ({_net_revenue_sql("stock_code")})"""


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation or return to its most likely original sale."""
    return returns.match_credits(
        materialize(_load_sales_and_credits(spark, data_dir).select(*SILVER_KEY))
    )


MATCHED_CREDITS_SQL = f"""{WITH_CREDITS}
SELECT c.customer_id_hash, c.invoice_no, c.stock_code, c.invoice_date, c.quantity,
       s.invoice_no AS sale_invoice_no, s.invoice_date AS sold_at, s.quantity AS sold_quantity,
       c.sale_date - s.sale_date AS days_after
FROM credits c LEFT JOIN sales s
  ON s.customer_id_hash = c.customer_id_hash AND s.stock_code = c.stock_code AND s.invoice_date <= c.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY c.customer_id_hash, c.invoice_no, c.stock_code, c.invoice_date, c.quantity
    ORDER BY s.invoice_date DESC, s.invoice_no DESC, s.quantity DESC) = 1"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each cohort of accounts, grouped by first purchase month."""
    return loyalty.cohort_retention(clean_sales(spark, data_dir))


COHORT_RETENTION_SQL = f"""{WITH_SALES}, members AS (
    SELECT customer_id_hash, min(sale_month) AS cohort,
           unnest(generate_series(min(sale_month), (SELECT max(sale_month) FROM sales), INTERVAL 1 MONTH)) AS month
    FROM sales GROUP BY customer_id_hash
)
SELECT cohort, date_diff('month', cohort, month) AS age, count(DISTINCT m.customer_id_hash) AS accounts,
       count(DISTINCT s.customer_id_hash) AS active_accounts, active_accounts / accounts AS retained_share,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM members m LEFT JOIN sales s ON s.customer_id_hash = m.customer_id_hash AND s.sale_month = m.month
GROUP BY cohort, month"""


def reorder_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's median reorder interval and whether it has been inactive for over twice as long."""
    return loyalty.reorder_cadence(clean_sales(spark, data_dir))


REORDER_RHYTHM_SQL = f"""{WITH_SALES}, days AS (SELECT DISTINCT customer_id_hash, sale_date FROM sales)
SELECT d.customer_id_hash, count(*) AS order_days, max(d.sale_date) AS last_order_date,
       median(d.sale_date - earlier.sale_date) AS median_gap_days,
       (SELECT max(sale_date) FROM days) - last_order_date AS silent_days,
       (SELECT max(sale_date) FROM days) - last_order_date > 2 * median_gap_days AS overdue
FROM days d ASOF LEFT JOIN days earlier
  ON d.customer_id_hash = earlier.customer_id_hash AND d.sale_date > earlier.sale_date
GROUP BY d.customer_id_hash"""
