"""Invoice and account metrics. Rows are always aggregated before they are ranked or collected into lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.markdown import money_text, table_agg
from tallyhouse.functions.money import money_sum
from tallyhouse.functions.months import month_label
from tallyhouse.operators.ranking import (
    count_smaller_values,
    global_aggregate,
    top_per_group,
)
from tallyhouse.session import materialize


def invoice_order_sizes(sales: DataFrame) -> DataFrame:
    """Return one row per invoice number with its size, revenue, earliest timestamp and top product by revenue."""
    per_product = sales.groupBy("invoice_no", "stock_code").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        money_sum("revenue").alias("revenue"),
        F.min("invoice_date").alias("first_at"),
    )
    return per_product.groupBy("invoice_no").agg(
        F.sum("lines").alias("lines"),
        F.count("*").alias("products"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        F.min("first_at").alias("first_at"),
        F.min(F.struct(-F.col("revenue"), "stock_code"))["stock_code"].alias(
            "top_stock_code"
        ),
    )


def most_active_accounts(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` accounts per country by invoice count, breaking ties by revenue, then customer hash."""
    activity = sales.groupBy("country", "customer_id_hash").agg(
        F.count_distinct("invoice_no").alias("invoices"),
        F.count("*").alias("lines"),
        F.count_distinct("sale_month").alias("active_months"),
        money_sum("revenue").alias("revenue"),
    )
    ranked = top_per_group(
        activity,
        "country",
        [F.desc("invoices"), F.desc("revenue"), "customer_id_hash"],
        k,
    )
    return ranked.select(
        "country",
        "rank",
        "customer_id_hash",
        "invoices",
        "lines",
        "active_months",
        "revenue",
    )


def account_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute each account's recency in days (as of the latest sale overall), invoice count and revenue."""
    accounts = materialize(
        sales.groupBy("customer_id_hash").agg(
            F.max("sale_date").alias("last_sale_date"),
            F.count_distinct("invoice_no").alias("frequency"),
            money_sum("revenue").alias("monetary"),
        )
    )
    recency = F.datediff(
        global_aggregate(accounts, F.max("last_sale_date")), "last_sale_date"
    )
    return accounts.select(
        "customer_id_hash", recency.alias("recency_days"), "frequency", "monetary"
    )


def customer_rfm(sales: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each of `account_rfm_metrics` from 1 to `num_buckets` by the exact fraction of accounts ranked lower.

    Accounts are only compared with each bucket's lower bound, which avoids sorting or joining them.
    """
    accounts = account_rfm_metrics(sales)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    thresholds = (
        count_smaller_values(
            accounts.select(*[metric.alias(name) for name, metric in metrics.items()])
        )
        .groupBy(
            "measure",
            (F.expr(f"{num_buckets} * ahead div population") + 1)
            .cast("int")
            .alias("score"),
        )
        .agg(F.min("value").alias("floor"))
    )

    def score_metric(name: str) -> Column:
        thresholds_met = F.filter(
            "floors", lambda t: (t["measure"] == name) & (t["floor"] <= metrics[name])
        )
        return F.array_max(thresholds_met["score"]).alias(name)

    with_thresholds = accounts.withColumn(
        "floors",
        global_aggregate(
            materialize(thresholds), F.collect_list(F.struct(*thresholds.columns))
        ),
    )
    return with_thresholds.select(*accounts.columns, *map(score_metric, metrics))


def account_statement_tables(sales: DataFrame) -> DataFrame:
    """Build one Markdown table per account of monthly revenue and invoice counts, oldest month first."""
    monthly = sales.groupBy("customer_id_hash", "sale_month").agg(
        money_sum("revenue").alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
    )
    cells = {
        "Month": month_label("sale_month"),
        "Revenue": money_text("revenue"),
        "Invoices": F.col("invoices"),
    }
    return monthly.groupBy("customer_id_hash").agg(
        F.count("*").cast("int").alias("months"),
        table_agg(cells, ["sale_month"]).alias("table_md"),
    )
