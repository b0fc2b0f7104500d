"""Customer retention and reorder cadence. Each customer's window partition holds at most one row per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.months import month_start
from tallyhouse.operators.ranking import global_aggregate
from tallyhouse.operators.trends import monthly_series
from tallyhouse.session import materialize


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase-month cohort.

    `age` is the number of calendar months since the cohort month, starting at 0. Every age up to the
    last month in `sales` has a row, including months with no activity.
    """
    series = monthly_series(sales, "customer_id_hash")
    cohort, age = F.col("cohort"), F.col("age")
    activity = materialize(
        series.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id_hash"))
        )
        .groupBy("cohort", (F.col("month") - cohort).alias("age"))
        .agg(
            F.count("*").alias("active_accounts"),
            (F.sum("pence") / 100).alias("revenue"),
        )
    )
    cohort_spine = (
        activity.filter(age == 0)
        .select(
            "cohort",
            F.col("active_accounts").alias("accounts"),
            global_aggregate(activity, F.max(cohort + age)).alias("end"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("end") - cohort)))
    )
    filled = cohort_spine.join(activity, ["cohort", "age"], "left").fillna(0)
    retention = (F.col("active_accounts") / F.col("accounts")).alias("retained_share")
    return filled.select(
        month_start(cohort).alias("cohort"),
        "age",
        "accounts",
        "active_accounts",
        retention,
        "revenue",
    )


def reorder_cadence(sales: DataFrame, overdue_factor: float = 2.0) -> DataFrame:
    """Compute each customer's median gap between order dates and flag overdue reorders.

    A customer is overdue when the time since their last order, as of the latest date in `sales`, exceeds
    `overdue_factor` times the median gap. With only one order date, the gap and `overdue` are null.
    """
    order_dates = materialize(sales.select("customer_id_hash", "sale_date").distinct())
    gap = F.datediff(
        "sale_date",
        F.lag("sale_date").over(
            Window.partitionBy("customer_id_hash").orderBy("sale_date")
        ),
    )
    customers = (
        order_dates.withColumn("gap", gap)
        .groupBy("customer_id_hash")
        .agg(
            F.count("*").alias("order_days"),
            F.max("sale_date").alias("last_order_date"),
            F.median("gap").alias("median_gap_days"),
        )
    )
    recency = customers.withColumn(
        "silent_days",
        F.datediff(
            global_aggregate(order_dates, F.max("sale_date")), "last_order_date"
        ),
    )
    return recency.withColumn(
        "overdue", F.col("silent_days") > overdue_factor * F.col("median_gap_days")
    )
