"""KPIs over the cleaned sales lines (`sales`). Distinct counts and monetary sums are exact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_difference, money_sum, to_pence, to_pounds
from tallyhouse.operators.ranking import global_aggregate, top_ranked
from tallyhouse.session import materialize

BASKET_PROFILE_COLUMNS = (
    "lines",
    "invoices",
    "customers",
    "avg_unit_price",
    "avg_lines_per_invoice",
)
SNAPSHOT_COLUMNS = ("lines", "products", "countries", "revenue", "min_date", "max_date")


def total_revenue(sales: DataFrame) -> DataFrame:
    """Return one row with the sum of `revenue`, which is null for empty input."""
    return sales.agg(money_sum("revenue").alias("total_revenue"))


def fingerprint(sales: DataFrame) -> DataFrame:
    """Return one row with the row count and total revenue, as a cheap check for warehouse changes."""
    return sales.agg(
        F.count("*").alias("row_count"),
        F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("total_revenue"),
    )


def product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate quantity and revenue per product from sales lines or `monthly_product_sales` output.

    Descriptions vary within a product, so the maximum is used to keep the result deterministic.
    """
    return sales.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("revenue").alias("total_revenue"),
    )


def bestseller_order() -> list[Column]:
    """Return the bestseller sort keys: quantity descending, then revenue descending, then stock code."""
    return [F.desc("total_quantity"), F.desc("total_revenue"), F.asc("stock_code")]


def top_products(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` bestsellers from `product_totals` output, with their rank."""
    return top_ranked(totals, bestseller_order(), k)


def bestsellers(sales: DataFrame, k: int = 10) -> DataFrame:
    """Compute `top_products` from stored sales lines.

    A second scan fetches descriptions for the top `k` only, to avoid sorting or shuffling the rest.
    """
    top_codes = top_products(product_totals(sales), k).select(
        F.col("stock_code").alias("winner")
    )
    matched_sales = sales.join(
        F.broadcast(top_codes),
        F.col("stock_code").eqNullSafe(F.col("winner")),
        "left_semi",
    )
    return top_products(product_totals(matched_sales), k)


def monthly_product_sales(sales: DataFrame) -> DataFrame:
    """Aggregate description, quantity and revenue per product for each month in which it sold."""
    return sales.groupBy("sale_month", "stock_code").agg(
        F.max("description").alias("description"),
        F.sum("quantity").alias("quantity"),
        money_sum("revenue").alias("revenue"),
    )


def monthly_sales(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate invoice count, revenue, quantity and any `extra_aggs` for each month with sales."""
    return sales.groupBy("sale_month").agg(
        F.count_distinct("invoice_no").alias("invoices_count"),
        money_sum("revenue").alias("revenue"),
        F.sum("quantity").alias("items_sold"),
        *extra_aggs,
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Sort `monthly_sales` output chronologically."""
    return monthly.orderBy("sale_month")


def monthly_stats(monthly: DataFrame) -> DataFrame:
    """Compute the mean, median, max, min and sample standard deviation of `monthly_sales` revenue."""
    revenue_pence = to_pence("revenue")
    return monthly.agg(
        to_pounds(F.avg(revenue_pence)).alias("avg_monthly_revenue"),
        to_pounds(F.median(revenue_pence)).alias("median_monthly_revenue"),
        to_pounds(F.max(revenue_pence)).alias("peak_monthly_revenue"),
        to_pounds(F.min(revenue_pence)).alias("lowest_monthly_revenue"),
        to_pounds(F.stddev_samp(revenue_pence)).alias(
            "standard_deviation_monthly_revenue"
        ),
    )


def top_months(monthly: DataFrame, k: int = 24) -> DataFrame:
    """Return the top `k` rows of `monthly_sales`, ranked by revenue. Ties go to the earlier month."""
    return top_ranked(monthly, [F.desc("revenue"), "sale_month"], k)


def best_and_worst_months(monthly: DataFrame) -> DataFrame:
    """Return the highest- and lowest-revenue months in `monthly_sales`. Ties go to the earlier month."""

    def first_month_by(kind: str, sort_key: Column) -> Column:
        month = F.struct(
            F.lit(kind).alias("kind"), "sale_month", "revenue", "invoices_count"
        )
        return F.min_by(month, F.struct(sort_key, "sale_month"))

    extremes = F.array(
        first_month_by("strongest", -F.col("revenue")),
        first_month_by("weakest", F.col("revenue")),
    )
    return monthly.agg(extremes.alias("both")).select(F.inline(F.array_compact("both")))


def revenue_by_country(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, lines, customers and invoices per country. The distinct counts are not additive."""
    return sales.groupBy("country").agg(
        money_sum("revenue").alias("revenue"),
        F.count("*").alias("lines"),
        F.count_distinct("customer_id_hash").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
    )


def market_mix(sales: DataFrame) -> DataFrame:
    """Return `revenue_by_country` with revenue share and relative gap to the top market, highest revenue first."""
    markets = materialize(revenue_by_country(sales))
    max_revenue = global_aggregate(markets, F.max("revenue"))
    return markets.select(
        "*",
        F.try_divide("revenue", global_aggregate(markets, money_sum("revenue"))).alias(
            "revenue_share"
        ),
        F.try_divide(money_difference(max_revenue, "revenue"), max_revenue).alias(
            "gap_to_leader"
        ),
    ).orderBy(F.desc("revenue"), "country")


def sales_profile(sales: DataFrame) -> DataFrame:
    """Compute `BASKET_PROFILE_COLUMNS` and `SNAPSHOT_COLUMNS` as one row, in a single scan."""
    line_count = F.count("*")
    invoice_count = F.count_distinct("invoice_no")
    # Round to 9 decimal places first so that floating-point error cannot change how an exact half rounds.
    mean_price = F.round(F.round(F.avg("unit_price"), 9), 2)
    return sales.agg(
        line_count.alias("lines"),
        invoice_count.alias("invoices"),
        F.count_distinct("customer_id_hash").alias("customers"),
        mean_price.alias("avg_unit_price"),
        F.round(F.try_divide(line_count, invoice_count), 1).alias(
            "avg_lines_per_invoice"
        ),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct("country").alias("countries"),
        money_sum("revenue").alias("revenue"),
        F.min("sale_date").cast("string").alias("min_date"),
        F.max("sale_date").cast("string").alias("max_date"),
    )


def basket_profile(sales: DataFrame) -> DataFrame:
    """Return one row with line, invoice and customer counts, mean unit price and mean lines per invoice."""
    return sales_profile(sales).select(*BASKET_PROFILE_COLUMNS)


def clean_snapshot(sales: DataFrame) -> DataFrame:
    """Summarize the cleaned sales in one row: line, product and country counts, revenue and date range."""
    return sales_profile(sales).select(*SNAPSHOT_COLUMNS)
