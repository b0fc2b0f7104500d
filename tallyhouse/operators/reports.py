"""The five Markdown reports. Each is a single row with `source`, its rendered tables and the full `text`."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.markdown import (
    count_text,
    decimal_text,
    metric_table,
    money_text,
    table_agg,
)
from tallyhouse.functions.months import month_label
from tallyhouse.operators import anomalies, kpis

# File name and title of each report. Chunk IDs are derived from file names and headings, so both must stay stable.
REPORTS = {
    "monthly": ("01-monthly-revenue-trends.md", "Revenue month by month"),
    "products": ("02-product-performance.md", "Bestselling products"),
    "geography": ("03-geographic-distribution.md", "Markets"),
    "baskets": ("04-b2b-behavior.md", "Wholesale ordering"),
    "quality": ("05-data-quality-cleaning.md", "Data quality"),
}

# Section headings shared by several reports.
SUMMARY = "Executive summary"
NOTES = "Notes for the agent"

CLEANING_RULES = (
    "Cancellations, whose invoice number starts with a capital C, are left out.",
    "Required fields are invoice, stock code, quantity, date, price, customer and country.",
    "Valid amounts are a quantity above zero and a price of zero or more.",
    "The test country Utopia is left out, in any case.",
    "Duplicates agree in customer, invoice, stock code, time and quantity; the dearest copy stays.",
    "The customer number is hashed with a salt and never stored.",
    "Revenue is recomputed as quantity times price, to the penny.",
)


def _build_report(
    formatted_df: DataFrame,
    report_key: str,
    sections: Mapping[str, Column | str],
    generated_at: datetime | None,
) -> DataFrame:
    """Add the report's file name (`source`) and Markdown `text` to a single-row DataFrame of formatted metrics."""
    source, title = REPORTS[report_key]
    timestamp = F.current_timestamp() if generated_at is None else F.lit(generated_at)
    blocks = [
        F.lit(f"# {title}"),
        F.date_format(timestamp, "'Generated' yyyy-MM-dd HH:mm 'UTC.'"),
    ]
    for heading, body in sections.items():
        blocks += [F.lit(f"## {heading}"), F.lit(body)]
    text = F.concat(F.concat_ws("\n\n", *blocks), F.lit("\n"))
    return formatted_df.select(F.lit(source).alias("source"), "*", text.alias("text"))


def _or_none_label(text: Column | str) -> Column:
    return F.coalesce(text, F.lit("None"))


def _with_warnings(
    notes: str, findings: DataFrame, anomaly_types: Sequence[str]
) -> Column:
    return F.concat_ws(
        "\n\n- ", F.lit(notes), anomalies.notes_on(findings, anomaly_types, "\n- ")
    )


def monthly_revenue_report(
    total: DataFrame,
    monthly: DataFrame,
    stats: DataFrame,
    findings: DataFrame,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Report total revenue, monthly statistics and the monthly series from the gold tables, with any anomalies."""
    metrics = {
        "Average monthly revenue": money_text("avg_monthly_revenue"),
        "Median monthly revenue": money_text("median_monthly_revenue"),
        "Peak month revenue": money_text("peak_monthly_revenue"),
        "Lowest month revenue": money_text("lowest_monthly_revenue"),
        "Std dev": money_text("standard_deviation_monthly_revenue"),
    }
    series_columns = {
        "Month": month_label("sale_month"),
        "Revenue": money_text("revenue"),
        "Invoices": F.col("invoices_count"),
        "Items": decimal_text("items_sold"),
    }
    formatted_df = monthly.agg(
        F.count("*").cast("int").alias("months"),
        table_agg(series_columns, ["sale_month"]).alias("series_md"),
    ).select(
        total.select(money_text("total_revenue")).scalar().alias("total"),
        "months",
        stats.select(metric_table(metrics)).scalar().alias("stats_md"),
        "series_md",
    )
    summary = F.format_string(
        "Total revenue is %s, earned in %s months with sales.", "total", "months"
    )
    notes = "A month without sales has no row. Late deliveries can still raise earlier months."
    sections = {
        SUMMARY: F.concat_ws(
            " ", summary, anomalies.notes_on(findings, anomalies.BREAKS, " ")
        ),
        "Gold KPIs (monthly_stats)": F.col("stats_md"),
        "Monthly series (monthly_sales)": F.col("series_md"),
        NOTES: _with_warnings(notes, findings, anomalies.MONTHLY),
    }
    return _build_report(formatted_df, "monthly", sections, generated_at)


def product_report(
    top_products: DataFrame, generated_at: datetime | None = None
) -> DataFrame:
    """Report the top ten products by quantity, given product totals such as the top_products gold table."""
    table_columns = {
        "Rank": F.col("rank"),
        "Stock code": F.col("stock_code"),
        "Description": F.col("description"),
        "Quantity": decimal_text("total_quantity"),
        "Revenue": money_text("total_revenue"),
    }
    formatted_df = kpis.top_products(top_products).agg(
        table_agg(table_columns, ["rank"]).alias("table_md")
    )
    sections = {
        SUMMARY: "These are the bestsellers: the products that sold most units over the whole period.",
        "Top 10 by quantity": F.col("table_md"),
        NOTES: (
            "The ranking is by volume, so a dear product can earn more and still be missing. "
            "Identify products by stock code, because their descriptions vary from line to line."
        ),
    }
    return _build_report(formatted_df, "products", sections, generated_at)


def geography_report(
    sales: DataFrame, generated_at: datetime | None = None
) -> DataFrame:
    """Report revenue, line count and customer count per country, by descending revenue."""
    table_columns = {
        "Country": F.col("country"),
        "Revenue": money_text("revenue"),
        "Lines": F.col("lines"),
        "Customers": F.col("customers"),
    }
    table = table_agg(table_columns, [-F.col("revenue"), "country"])
    formatted_df = kpis.revenue_by_country(sales).agg(table.alias("table_md"))
    sections = {
        "Revenue by country (sales_clean)": F.col("table_md"),
        NOTES: (
            "A customer who buys in several markets counts in each, so do not add up the customers. "
            "Countries are listed as written; another spelling is another row."
        ),
    }
    return _build_report(formatted_df, "geography", sections, generated_at)


def basket_report(
    profile: DataFrame, findings: DataFrame, generated_at: datetime | None = None
) -> DataFrame:
    """Report the five `kpis.basket_profile` metrics and any related anomalies."""
    metrics = {
        "Line items": count_text("lines"),
        "Distinct invoices": count_text("invoices"),
        "Distinct customers": count_text("customers"),
        "Avg unit price": money_text("avg_unit_price"),
        "Avg lines per invoice": _or_none_label(decimal_text("avg_lines_per_invoice")),
    }
    formatted_df = profile.select(metric_table(metrics).alias("table_md"))
    notes = "The average price is per line and includes free goods. An invoice number that was reused counts once."
    sections = {
        SUMMARY: "Basket size shows how accounts order: many lines per invoice point to wholesale buying.",
        "Metrics": F.col("table_md"),
        NOTES: _with_warnings(notes, findings, anomalies.BASKETS),
    }
    return _build_report(formatted_df, "baskets", sections, generated_at)


def data_quality_report(
    snapshot: DataFrame, generated_at: datetime | None = None
) -> DataFrame:
    """Report the `kpis.clean_snapshot` metrics and the cleaning rules that were applied."""
    metrics = {
        "Lines": count_text("lines"),
        "Products": count_text("products"),
        "Countries": F.col("countries"),
        "Revenue": money_text("revenue"),
        "Date range": F.concat_ws(
            " → ", _or_none_label("min_date"), _or_none_label("max_date")
        ),
    }
    formatted_df = snapshot.select(metric_table(metrics).alias("table_md"))
    sections = {
        "Cleaned snapshot (sales_clean)": F.col("table_md"),
        "Cleaning rules": "\n".join(
            f"{number}. {rule}" for number, rule in enumerate(CLEANING_RULES, 1)
        ),
        NOTES: (
            "Every published figure comes from the cleaned lines and will not match the raw extract. "
            "Returns are left out, not subtracted, so revenue is gross."
        ),
    }
    return _build_report(formatted_df, "quality", sections, generated_at)


def all_reports(
    sales: DataFrame,
    gold_tables: Mapping[str, DataFrame],
    profile: DataFrame,
    findings: DataFrame,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Return all five reports as `source` and `text` rows, given the `kpis.sales_profile` and known anomalies."""
    revenue_tables = [
        gold_tables[name]
        for name in ("total_revenue", "monthly_sales", "monthly_stats")
    ]
    reports = [
        monthly_revenue_report(*revenue_tables, findings, generated_at),
        product_report(gold_tables["top_products"], generated_at),
        geography_report(sales, generated_at),
        basket_report(profile, findings, generated_at),
        data_quality_report(profile, generated_at),
    ]
    return reduce(
        DataFrame.unionByName, [report.select("source", "text") for report in reports]
    )
