"""Data quality queries for the sales extract."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality
from tallyhouse.queries.lines import (
    VIOLATION_PREDICATES_SQL,
    SAMPLE_SALT,
    WITH_SALES,
    clean_sales,
    finite_number_sql,
    parse_line_types,
    raw_lines,
    rounded_sql,
    timestamp_sql,
    whole_number_sql,
)
from tallyhouse.sources.tables import read_table


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract before cleaning: row count, date range, distinct counts and source revenue."""
    return quality.raw_profile(parse_line_types(spark, data_dir))


RAW_PROFILE_SQL = f"""{WITH_SALES}
SELECT count(*) AS lines, min(invoice_date)::DATE AS first_date, max(invoice_date)::DATE AS last_date,
       count(DISTINCT invoice_no) FILTER (invoice_no NOT LIKE 'C%') AS invoices,
       count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS products,
       count(DISTINCT country) AS countries, sum(revenue_source) AS gross_revenue
FROM typed"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank and unparseable values in each raw column."""
    return quality.null_profile(raw_lines(spark, data_dir))


NULL_PROFILE_SQL = f"""
WITH fields AS (
    FROM invoice_lines UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
)
SELECT column_name, count(export_date) FILTER (coalesce(field, '') = '') AS null_lines,
       count(*) FILTER (regexp_full_match(field, ' +')) AS blank_lines,
       count(*) FILTER (regexp_matches(field, '[^ ]') AND CASE
           WHEN column_name IN ('stockcode', 'customerid') THEN {whole_number_sql("field")} IS NULL
           WHEN column_name IN ('quantity', 'unitprice', 'revenue') THEN {finite_number_sql("field")} IS NULL
           WHEN column_name = 'invoicedate' THEN {timestamp_sql("field")} IS NULL END) AS unreadable_lines,
       null_lines / nullif(count(export_date), 0) AS null_share
FROM (SELECT column_name FROM (DESCRIBE invoice_lines) WHERE column_name <> 'export_date')
LEFT JOIN fields USING (column_name) GROUP BY column_name"""


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each cleaning rule."""
    return quality.rule_violations(parse_line_types(spark, data_dir))


_RULE_COUNTS = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) AS lines FROM typed WHERE {predicate}"
    for rule, predicate in VIOLATION_PREDICATES_SQL.items()
)

RULE_VIOLATIONS_SQL = f"""{WITH_SALES}
SELECT *, lines / (SELECT nullif(count(*), 0) FROM typed) AS share
FROM ({_RULE_COUNTS} UNION ALL SELECT 'duplicate', count(*) - (SELECT count(*) FROM sales) FROM valid)"""


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row count and revenue before and after cleaning."""
    return quality.cleaning_impact(
        read_table(spark, data_dir, "invoice_lines"), clean_sales(spark, data_dir)
    )


CLEANING_IMPACT_SQL = f"""{WITH_SALES}, totals AS (
    SELECT 'lines' AS metric, count(*)::DOUBLE AS before_cleaning,
           (SELECT count(*)::DOUBLE FROM sales) AS after_cleaning
    FROM typed
    UNION ALL
    SELECT 'revenue', coalesce(sum(revenue_source), 0), (SELECT coalesce(sum(amount), 0)::DOUBLE FROM sales)
    FROM typed
)
SELECT *, 100 * (after_cleaning - before_cleaning) / nullif(before_cleaning, 0) AS change_pct FROM totals"""


def source_revenue_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source line totals against recomputed revenue by month."""
    return quality.source_revenue_mismatch(parse_line_types(spark, data_dir))


SOURCE_REVENUE_MISMATCH_SQL = f"""{WITH_SALES}, amounts AS (
    SELECT date_trunc('month', invoice_date)::TIMESTAMP AS sale_month, {rounded_sql("revenue_source")} AS stated,
           {rounded_sql("quantity * unit_price")} AS recomputed
    FROM typed WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT sale_month, count(*) AS lines, count(*) - count(stated) AS missing_lines,
       count(*) FILTER (stated <> recomputed) AS mismatched_lines,
       coalesce(sum(stated - recomputed), 0)::DOUBLE AS net_difference
FROM amounts GROUP BY sale_month"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales records with conflicting prices or countries."""
    return quality.duplicate_conflicts(parse_line_types(spark, data_dir), SAMPLE_SALT)


DUPLICATE_CONFLICTS_SQL = f"""{WITH_SALES}, copies AS (
    SELECT *, {rounded_sql("quantity * unit_price")} AS amount FROM valid
)
SELECT sha256(customer_id::VARCHAR || '{SAMPLE_SALT}') AS customer_id_hash, invoice_no, stock_code, invoice_date,
       quantity, count(*) AS copies, min(unit_price) AS lowest_price, max(unit_price) AS highest_price,
       count(DISTINCT country) AS countries, (max(amount) - min(amount))::DOUBLE AS revenue_at_stake
FROM copies GROUP BY customer_id, invoice_no, stock_code, invoice_date, quantity
HAVING count(DISTINCT (unit_price, country)) > 1"""


def invoice_number_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers reused across dates, customers or countries."""
    return quality.invoice_number_reuse(clean_sales(spark, data_dir))


INVOICE_NUMBER_REUSE_SQL = f"""{WITH_SALES}
SELECT invoice_no, count(DISTINCT sale_date) AS days, count(DISTINCT customer_id_hash) AS customers,
       count(DISTINCT country) AS countries, count(*) AS lines, min(sale_date) AS first_date,
       max(sale_date) AS last_date, sum(amount)::DOUBLE AS revenue
FROM sales GROUP BY invoice_no HAVING count(DISTINCT (sale_date, customer_id_hash, country)) > 1"""


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the lag in days between a sale and its first export."""
    return quality.delivery_lag(parse_line_types(spark, data_dir))


DELIVERY_LAG_SQL = f"""{WITH_SALES}, lags AS (
    SELECT min(export_date) - invoice_date::DATE AS lag_days
    FROM valid GROUP BY customer_id, invoice_no, stock_code, invoice_date, quantity
)
SELECT DISTINCT lag_days, count(*) OVER (PARTITION BY lag_days) AS lines,
       cume_dist() OVER (ORDER BY lag_days) AS delivered_share
FROM lags"""


def fingerprint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse fingerprint after each export, flagging changes that require a report refresh."""
    return quality.fingerprint_history(parse_line_types(spark, data_dir))


FINGERPRINT_HISTORY_SQL = f"""{WITH_SALES}, versions AS (
    SELECT export_date AS since, lead(export_date) OVER copies AS until,
           max({rounded_sql("quantity * unit_price")}) OVER copies AS amount
    FROM valid
    WINDOW copies AS (PARTITION BY customer_id, invoice_no, stock_code, invoice_date, quantity ORDER BY export_date)
), fingerprints AS (
    SELECT export_date, count(amount) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS total_revenue
    FROM (SELECT DISTINCT export_date FROM typed)
    LEFT JOIN versions ON since <= export_date AND export_date < coalesce(until, DATE 'infinity')
    GROUP BY export_date
)
SELECT *, [row_count, total_revenue] IS DISTINCT FROM lag([row_count, total_revenue]) OVER (ORDER BY export_date)
           AS changed
FROM fingerprints"""
