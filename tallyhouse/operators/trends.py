"""Revenue trends. Windows run on monthly aggregates, so partition size is bounded by the number of months."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_sum, to_pence, percent_change, to_pounds
from tallyhouse.functions.months import (
    last_complete_month,
    month_number,
    truncate_to_month,
    month_start,
)
from tallyhouse.operators.ranking import global_aggregate, top_per_group
from tallyhouse.session import materialize

EPSILON = 1e-9
STEP_FACTOR = 5.0
BRIDGE_COMPONENTS = ("new", "returning", "lost", "growing", "shrinking")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return the revenue and last sale date for each month."""
    return sales.groupBy("sale_month").agg(
        money_sum("revenue").alias("revenue"),
        F.max("sale_date").alias("last_sale_date"),
    )


def monthly_series(sales: DataFrame, key: str) -> DataFrame:
    """Materialize `pence`, `units` and `last_sale_date` per `key` and `month` number, for months with sales."""
    return materialize(
        sales.groupBy(key, month_number("sale_date").alias("month")).agg(
            F.sum(to_pence("revenue")).alias("pence"),
            F.sum("quantity").alias("units"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )


def trailing_months(df: DataFrame, months: int = 6) -> DataFrame:
    """Filter to the latest sale_month and the `months` before it (seven months in total by default)."""
    return df.filter(
        F.col("sale_month")
        >= global_aggregate(
            df, truncate_to_month(F.add_months(F.max("sale_month"), -months))
        )
    )


def monthly_top_products(sales: DataFrame, k: int = 3) -> DataFrame:
    """Rank the top `k` products by revenue in each month, breaking ties by lowest stock code."""
    products = sales.groupBy("sale_month", "stock_code").agg(
        F.max("description").alias("description"), money_sum("revenue").alias("revenue")
    )
    return top_per_group(products, "sale_month", [F.desc("revenue"), "stock_code"], k)


def top_products_per_month(sales: DataFrame, k: int = 3, months: int = 6) -> DataFrame:
    """Return `monthly_top_products` for the `trailing_months`, newest first. Other silver partitions are pruned."""
    return monthly_top_products(trailing_months(sales, months), k).orderBy(
        F.desc("sale_month"), "rank"
    )


def leader_rotation(sales: DataFrame, k: int = 3) -> DataFrame:
    """Count each product's appearances in `monthly_top_products` and its longest streak of consecutive months."""
    # Gaps and islands: month number minus row number is constant within a run of consecutive months.
    streak_id = month_number("sale_month") - F.row_number().over(
        Window.partitionBy("stock_code").orderBy("sale_month")
    )
    top_products = monthly_top_products(sales, k).withColumn("streak", streak_id)
    streaks = top_products.withColumn(
        "length", F.count("*").over(Window.partitionBy("stock_code", "streak"))
    )
    return streaks.groupBy("stock_code").agg(
        F.count("*").cast("int").alias("months_leading"),
        F.count_if(F.col("rank") == 1).cast("int").alias("months_first"),
        F.max("length").cast("int").alias("longest_streak"),
        F.min("sale_month").alias("first_month"),
        F.max("sale_month").alias("last_month"),
    )


def country_monthly_revenue(sales: DataFrame, country: str) -> DataFrame:
    """Return monthly revenue for `country` (exact match)."""
    country_sales = sales.filter(F.col("country") == country)
    return country_sales.groupBy("sale_month").agg(
        money_sum("revenue").alias("monthly_revenue")
    )


def rolling_country_revenue(
    sales: DataFrame, country: str, periods: int = 3
) -> DataFrame:
    """Return a country's monthly revenue with a rolling average over the last `periods` months that had sales."""
    rolling_window = Window.orderBy("sale_month").rowsBetween(1 - periods, 0)
    rolling_avg = to_pounds(F.avg(to_pence("monthly_revenue")).over(rolling_window))
    monthly = country_monthly_revenue(sales, country)
    return monthly.withColumn(f"rolling_{periods}m_avg_revenue", rolling_avg).orderBy(
        "sale_month"
    )


def rolling_product_revenue(sales: DataFrame, periods: int = 3) -> DataFrame:
    """Return each product's monthly revenue and rolling average since its first sale, zero-filling missing months."""
    series = monthly_series(sales, "stock_code")
    product_window = Window.partitionBy("stock_code").orderBy("month")
    fill_until = F.coalesce(
        F.lead("month").over(product_window) - 1, F.col("last_month")
    )
    filled = (
        series.withColumn("last_month", global_aggregate(series, F.max("month")))
        .withColumn("idle_until", fill_until)
        .select(
            "stock_code",
            "pence",
            F.posexplode(F.sequence("month", "idle_until")).alias("idle", "month"),
        )
        .withColumn("pence", F.when(F.col("idle") == 0, F.col("pence")).otherwise(0.0))
    )
    rolling_avg = F.avg("pence").over(product_window.rowsBetween(1 - periods, 0))
    return filled.select(
        "stock_code",
        month_start(F.col("month")).alias("sale_month"),
        (F.col("pence") / 100).alias("monthly_revenue"),
        to_pounds(rolling_avg).alias(f"rolling_{periods}m_avg_revenue"),
    )


def flag_step_changes(monthly: DataFrame, factor: float = STEP_FACTOR) -> DataFrame:
    """Flag months whose `revenue` rose or fell from the previous row by a factor of at least `factor`."""
    month_window = Window.orderBy("sale_month")
    with_previous = monthly.withColumns(
        {
            "previous_month": F.lag("sale_month").over(month_window),
            "previous_revenue": F.lag("revenue").over(month_window),
        }
    )
    ratio = F.try_divide(to_pence("revenue"), to_pence("previous_revenue"))
    is_step_change = F.coalesce((ratio >= factor) | (ratio <= 1 / factor), F.lit(False))
    return with_previous.withColumns({"ratio": ratio, "step_change": is_step_change})


def month_over_month(sales: DataFrame, factor: float = STEP_FACTOR) -> DataFrame:
    """Compare each month with the previous month that had sales and flag step changes."""
    return flag_step_changes(monthly_revenue(sales).drop("last_sale_date"), factor)


def flag_partial_month(monthly: DataFrame) -> DataFrame:
    """Flag the final month as partial if its `last_sale_date` is before month end."""
    is_final = F.lead("sale_month").over(Window.orderBy("sale_month")).isNull()
    days_missing = F.when(
        is_final, F.datediff(F.last_day("last_sale_date"), "last_sale_date")
    ).otherwise(0)
    return monthly.withColumns(
        {"is_partial": days_missing > 0, "days_missing": days_missing}
    )


def partial_last_month(sales: DataFrame) -> DataFrame:
    """Return monthly revenue, flagging the final month if the data ends before month end."""
    return flag_partial_month(monthly_revenue(sales))


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each country's revenue change between consecutive calendar months into `BRIDGE_COMPONENTS`.

    Within a country, a customer is new in their first month, returning after a gap, and lost in the first inactive
    month after an active one. `top_account` has the largest absolute change; ties go to the lowest customer hash.
    """
    month, amount = F.col("month"), F.col("pence")
    activity = materialize(
        sales.groupBy(
            "country", "customer_id_hash", month_number("sale_date").alias("month")
        ).agg(F.sum(to_pence("revenue")).alias("pence"))
    )
    customer_window = Window.partitionBy("country", "customer_id_hash").orderBy("month")
    gap = month - F.lag("month").over(customer_window)
    prev_amount = F.when(gap == 1, F.lag("pence").over(customer_window)).otherwise(0.0)
    component = (
        F.when(gap.isNull(), "new")
        .when(gap > 1, "returning")
        .when(amount > prev_amount, "growing")
    )

    def make_change(*values: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("month", "before", "after", "cause"))
            )
        )

    is_retained = F.lead("month").over(customer_window).eqNullSafe(month + 1)
    churn = F.when(
        ~is_retained, make_change(month + 1, amount, F.lit(0.0), F.lit("lost"))
    )
    changes = activity.withColumn(
        "moves",
        F.array(
            make_change(month, prev_amount, amount, component.otherwise("shrinking")),
            churn,
        ),
    )
    changes = changes.select("country", "customer_id_hash", F.inline("moves"))
    delta = F.col("after") - F.col("before")
    largest_change = F.min(
        F.struct(-F.abs(delta), "customer_id_hash", delta.alias("difference"))
    )
    contributions = {
        name: F.sum(F.when(F.col("cause") == name, delta).otherwise(0.0))
        for name in BRIDGE_COMPONENTS
    }
    return (
        changes.filter(
            (month > global_aggregate(activity, F.min("month")))
            & (month <= global_aggregate(activity, F.max("month")))
        )
        .groupBy("country", month_start(month).alias("sale_month"))
        .agg(
            (F.sum("after") / 100).alias("revenue"),
            (F.sum("before") / 100).alias("previous_revenue"),
            *[
                (contribution / 100).alias(f"from_{name}")
                for name, contribution in contributions.items()
            ],
            largest_change["customer_id_hash"].alias("top_account"),
            (largest_change["difference"] / 100).alias("top_difference"),
        )
    )


def price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose the revenue change between consecutive calendar months into price, volume and assortment effects.

    For a product sold in both months, the volume effect is the change in units at the previous average price,
    rounded to the penny, and the price effect is the remainder. A product sold in only one of the months counts
    as added or dropped. The four components sum to the total change.
    """
    series = monthly_series(sales, "stock_code")
    month = F.col("month")
    prev_series = series.select(
        "stock_code",
        (month + 1).alias("month"),
        F.struct("pence", "units").alias("before"),
    )
    amount = F.col("pence")
    prev_amount = F.col("before.pence")
    volume_effect = F.round(
        (F.col("units") - F.col("before.units")) * prev_amount / F.col("before.units")
    )
    measures = {
        "revenue": amount,
        "previous_revenue": prev_amount,
        "from_price": amount - prev_amount - volume_effect,
        "from_volume": volume_effect,
        "from_added_products": F.when(prev_amount.isNull(), amount),
        "from_dropped_products": F.when(amount.isNull(), -prev_amount),
    }
    return (
        series.join(prev_series, ["stock_code", "month"], "full")
        .filter(
            (month > global_aggregate(series, F.min("month")))
            & (month <= global_aggregate(series, F.max("month")))
        )
        .groupBy(month_start(month).alias("sale_month"))
        .agg(
            *[
                (F.zeroifnull(F.sum(measure)) / 100).alias(name)
                for name, measure in measures.items()
            ]
        )
    )


def year_over_year(sales: DataFrame) -> DataFrame:
    """Compare each country's monthly revenue with the same month of the prior year.

    If the data ends mid-month, that month is compared with the same days of the prior year.
    """
    daily = materialize(
        sales.groupBy("country", "sale_date").agg(money_sum("revenue").alias("revenue"))
    )
    month = month_number("sale_date")
    last_day = F.col("last_day")
    is_past_prior_year_cutoff = (
        (month + 12 == month_number(last_day))
        & (last_day != F.last_day(last_day))
        & (F.day("sale_date") > F.day(last_day))
    )
    monthly = (
        daily.withColumn("last_day", global_aggregate(daily, F.max("sale_date")))
        .groupBy("country", month.alias("month"))
        .agg(
            money_sum("revenue").alias("revenue"),
            money_sum(F.when(~is_past_prior_year_cutoff, F.col("revenue"))).alias(
                "comparable"
            ),
        )
    )
    prior_year_window = (
        Window.partitionBy("country").orderBy("month").rangeBetween(-12, -12)
    )
    return monthly.select(
        "country",
        month_start(F.col("month")).alias("sale_month"),
        "revenue",
        F.max("comparable").over(prior_year_window).alias("prior_revenue"),
    ).withColumn("growth_pct", percent_change(F.col("prior_revenue"), F.col("revenue")))


def revenue_trend_fit(sales: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a least-squares linear trend to each product's monthly revenue, up to the last complete month.

    Months without sales count as 0. They are included in the sums in closed form, so no gap filling is needed.
    """
    series = monthly_series(sales, "stock_code")
    with_end_month = series.withColumn(
        "end", global_aggregate(series, last_complete_month(F.max("last_sale_date")))
    )
    product_stats = (
        with_end_month.filter(F.col("month") <= F.col("end"))
        .withColumn("age", F.col("end") - F.col("month"))
        .groupBy("stock_code")
        .agg(
            (F.max("age") + 1).alias("months"),
            F.count("*").alias("busy"),
            F.sum("pence").alias("total"),
            F.sum(F.col("age") * F.col("pence")).alias("aged_total"),
            F.var_pop("pence").alias("busy_variance"),
        )
        .filter(F.col("months") >= min_months)
    )
    n_months = F.col("months").cast("double")
    n_active = F.col("busy")
    total = F.col("total")
    x_mean = (n_months - 1) / 2
    ss_xx = n_months * (n_months * n_months - 1) / 12
    ss_xy = x_mean * total - F.col("aged_total")
    ss_yy = n_active * F.col("busy_variance") + total * total * (
        n_months - n_active
    ) / (n_active * n_months)
    slope = ss_xy / ss_xx / 100
    intercept = total / n_months / 100 - slope * x_mean

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)

    return product_stats.select(
        "stock_code",
        "months",
        snap_to_zero(slope).alias("slope"),
        snap_to_zero(intercept).alias("intercept"),
        snap_to_zero(F.try_divide(ss_xy * ss_xy, ss_xx * ss_yy)).alias("r_squared"),
        snap_to_zero(intercept + slope * n_months).alias("next_month_revenue"),
    )
