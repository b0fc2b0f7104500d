"""Analysis of credits: the cancellations and returns excluded from the cleaned sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_difference, money_sum
from tallyhouse.operators.cleaning import (
    CANCELLATION_PREFIX,
    any_of,
    as_silver,
    broken_rules,
    keep_best_copy,
    pseudonymize,
)
from tallyhouse.session import materialize

PURCHASE_KEY = ("customer_id_hash", "stock_code")


def is_credit() -> Column:
    """Return a predicate matching lines that are on a cancelled invoice or have a negative quantity."""
    return F.col("invoice_no").startswith(CANCELLATION_PREFIX) | (F.col("quantity") < 0)


def sales_and_credits(typed_df: DataFrame, salt: str) -> DataFrame:
    """Clean sales and credits with the same rules in a single pass. Use `is_credit` to distinguish them."""
    rules = {
        **broken_rules(),
        "cancellation": F.lit(False),
        "bad_quantity": F.col("quantity") == 0,
    }
    return as_silver(
        pseudonymize(keep_best_copy(typed_df.filter(~any_of(rules.values()))), salt)
    )


def net_revenue(line_items: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the output of `sales_and_credits` into gross revenue, credits and net revenue per group."""
    amount = F.abs("revenue")
    totals = line_items.groupBy(*group_cols).agg(
        money_sum(F.when(is_credit(), 0.0).otherwise(amount)).alias("gross_revenue"),
        F.count_if(is_credit()).alias("credit_lines"),
        money_sum(F.when(is_credit(), amount).otherwise(0.0)).alias("credited"),
    )
    return totals.withColumn(
        "net_revenue", money_difference("gross_revenue", "credited")
    )


def product_return_rates(line_items: DataFrame) -> DataFrame:
    """Compute each product's `net_revenue` and return rate (credited amount divided by gross revenue)."""
    return net_revenue(line_items, "stock_code").withColumn(
        "return_rate", F.try_divide("credited", "gross_revenue")
    )


def match_credits(line_items: DataFrame) -> DataFrame:
    """As-of join each credit to the latest sale at or before it for the same customer and product.

    Timestamp ties are broken by highest invoice number, then highest quantity. Unmatched credits are kept.
    """
    credits = line_items.filter(is_credit())
    matched = credits.join(
        _latest_sales(line_items.filter(~is_credit()), credits),
        [*PURCHASE_KEY, "invoice_date"],
    )
    return matched.select(
        "customer_id_hash",
        "invoice_no",
        "stock_code",
        "invoice_date",
        "quantity",
        F.col("sale.invoice_no").alias("sale_invoice_no"),
        F.col("sale.invoice_date").alias("sold_at"),
        F.col("sale.quantity").alias("sold_quantity"),
        F.datediff("invoice_date", "sale.invoice_date").alias("days_after"),
    )


def _latest_sales(sales: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the latest `sale` as of each credit timestamp, per customer and product.

    This as-of lookup avoids a range join. It searches the same day first, then falls back to the last sale
    of any earlier day. Even for a heavily skewed key, a window partition holds at most one row per second
    of a day or one row per calendar day.
    """
    credit_keys = materialize(credits.select(*PURCHASE_KEY).distinct())
    sale_events = sales.join(credit_keys, list(PURCHASE_KEY), "left_semi").select(
        *PURCHASE_KEY,
        "invoice_date",
        F.struct("invoice_date", "invoice_no", "quantity").alias("sale")
    )
    credit_events = credits.select(
        *PURCHASE_KEY, "invoice_date", F.lit(True).alias("credited")
    )
    events = materialize(
        sale_events.unionByName(credit_events, allowMissingColumns=True)
        .groupBy("invoice_date", *PURCHASE_KEY)
        .agg(F.max("sale").alias("sale"), F.max("credited").alias("credited"))
        .withColumn("day", F.to_date("invoice_date"))
    )
    prior_days_window = (
        Window.partitionBy(*PURCHASE_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sales = (
        events.groupBy(*PURCHASE_KEY, "day")
        .agg(F.max("sale").alias("closing"))
        .select(
            *PURCHASE_KEY,
            "day",
            F.max("closing").over(prior_days_window).alias("before_today")
        )
    )
    intraday_window = Window.partitionBy(*PURCHASE_KEY, "day").orderBy("invoice_date")
    return (
        events.withColumn("today", F.max("sale").over(intraday_window))
        .filter("credited")
        .join(prior_sales, [*PURCHASE_KEY, "day"])
        .select(
            *PURCHASE_KEY,
            "invoice_date",
            F.coalesce("today", "before_today").alias("sale")
        )
    )
