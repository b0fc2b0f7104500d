"""Queries for the five Markdown reports. The SQL covers file names and tables, but not narrative text."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import anomalies, kpis, reports
from tallyhouse.queries.kpis import (
    BASKET_PROFILE_SQL,
    CLEAN_SNAPSHOT_SQL,
    MARKET_MIX_SQL,
    WITH_GOLD,
)
from tallyhouse.queries.lines import clean_sales
from tallyhouse.session import materialize


def money_sql(amount: str) -> str:
    return f"format('£{{:,.2f}}', coalesce({amount}, 0)::DOUBLE)"


def _row_sql(cells: Iterable[str]) -> str:
    return "concat('| ', " + ", ' | ', ".join(cells) + ", ' |')"


def _heading_sql(headers: list[str]) -> str:
    return (
        _row_sql(f"'{header}'" for header in headers)
        + ", "
        + _row_sql("'---'" for _ in headers)
    )


def table_sql(columns: Mapping[str, str], order_by: str) -> str:
    rows_sql = f"string_agg({_row_sql(columns.values())}, chr(10) ORDER BY {order_by})"
    return f"concat_ws(chr(10), {_heading_sql(list(columns))}, {rows_sql})"


def _metrics_sql(metrics: Mapping[str, str]) -> str:
    rows_sql = ", ".join(
        _row_sql([f"'{label}'", expr]) for label, expr in metrics.items()
    )
    return f"concat_ws(chr(10), {_heading_sql(['Metric', 'Value'])}, {rows_sql})"


def report_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue report with the overall total, monthly statistics and monthly time series."""
    monthly_df = materialize(
        kpis.monthly_sales(
            clean_sales(spark, data_dir), F.max("sale_date").alias("last_sale_date")
        )
    )
    anomalies_df = anomalies.monthly_anomalies(monthly_df)
    return reports.monthly_revenue_report(
        kpis.total_revenue(monthly_df),
        monthly_df,
        kpis.monthly_stats(monthly_df),
        anomalies_df,
    )


_MONTHLY_METRICS = {
    "Average monthly revenue": money_sql("avg_monthly_revenue"),
    "Median monthly revenue": money_sql("median_monthly_revenue"),
    "Peak month revenue": money_sql("peak_monthly_revenue"),
    "Lowest month revenue": money_sql("lowest_monthly_revenue"),
    "Std dev": money_sql("standard_deviation_monthly_revenue"),
}
_MONTHLY_COLUMNS = {
    "Month": "strftime(sale_month, '%Y-%m')",
    "Revenue": money_sql("revenue"),
    "Invoices": "invoices_count",
    "Items": "items_sold",
}

MONTHLY_REVENUE_TABLES_SQL = f"""{WITH_GOLD}
SELECT '01-monthly-revenue-trends.md' AS source,
       (SELECT {money_sql("total_revenue")} FROM total_revenue) AS total, count(*) AS months,
       (SELECT {_metrics_sql(_MONTHLY_METRICS)} FROM monthly_stats) AS stats_md,
       {table_sql(_MONTHLY_COLUMNS, "sale_month")} AS series_md
FROM monthly_sales"""


def report_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report on the ten best-selling products."""
    return reports.product_report(kpis.product_totals(clean_sales(spark, data_dir)))


_BESTSELLER_COLUMNS = {
    "Rank": "rank",
    "Stock code": "stock_code",
    "Description": "description",
    "Quantity": "total_quantity",
    "Revenue": money_sql("total_revenue"),
}

PRODUCT_TABLE_SQL = f"""{WITH_GOLD}
SELECT '02-product-performance.md' AS source, {table_sql(_BESTSELLER_COLUMNS, "rank")} AS table_md
FROM top_products"""


def report_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report on revenue, line items and customers by country."""
    return reports.geography_report(clean_sales(spark, data_dir))


_MARKET_COLUMNS = {
    "Country": "country",
    "Revenue": money_sql("revenue"),
    "Lines": "lines",
    "Customers": "customers",
}

GEOGRAPHY_TABLE_SQL = f"""
SELECT '03-geographic-distribution.md' AS source, {table_sql(_MARKET_COLUMNS, "revenue DESC, country")} AS table_md
FROM ({MARKET_MIX_SQL})"""


def report_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order size report."""
    profile_df = materialize(kpis.basket_profile(clean_sales(spark, data_dir)))
    return reports.basket_report(profile_df, anomalies.basket_anomalies(profile_df))


_BASKET_METRICS = {
    "Line items": "format('{:,}', lines)",
    "Distinct invoices": "format('{:,}', invoices)",
    "Distinct customers": "format('{:,}', customers)",
    "Avg unit price": money_sql("avg_unit_price"),
    "Avg lines per invoice": "coalesce(avg_lines_per_invoice::VARCHAR, 'None')",
}

BASKET_TABLE_SQL = f"""
SELECT '04-b2b-behavior.md' AS source, {_metrics_sql(_BASKET_METRICS)} AS table_md
FROM ({BASKET_PROFILE_SQL})"""


def report_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data quality report covering the cleaned snapshot and the cleaning rules."""
    return reports.data_quality_report(
        kpis.clean_snapshot(clean_sales(spark, data_dir))
    )


_SNAPSHOT_METRICS = {
    "Lines": "format('{:,}', lines)",
    "Products": "format('{:,}', products)",
    "Countries": "countries",
    "Revenue": money_sql("revenue"),
    "Date range": "coalesce(min_date || ' → ' || max_date, 'None → None')",
}

DATA_QUALITY_TABLE_SQL = f"""
SELECT '05-data-quality-cleaning.md' AS source, {_metrics_sql(_SNAPSHOT_METRICS)} AS table_md
FROM ({CLEAN_SNAPSHOT_SQL})"""
