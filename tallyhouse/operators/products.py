"""Product catalogue analytics: rankings, concentration, ABC/XYZ classification and price outliers."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_pence
from tallyhouse.operators.kpis import bestseller_order, product_totals
from tallyhouse.operators.ranking import (
    count_smaller_values,
    global_aggregate,
    running_totals,
)
from tallyhouse.operators.trends import monthly_series
from tallyhouse.session import materialize


def volume_value_ranks(sales: DataFrame) -> DataFrame:
    """Rank every product by quantity and by revenue; ties share a rank.

    `high_volume_low_value` flags products in the top 10% by quantity but outside the top 20% by revenue.
    """
    products = materialize(product_totals(sales).drop("description"))
    measures = ("quantity", "revenue")
    rank_counts = count_smaller_values(
        products.select(*[(-F.col(f"total_{name}")).alias(name) for name in measures])
    )
    for name in measures:
        ranks = rank_counts.filter(F.col("measure") == name).select(
            (-F.col("value")).alias(f"total_{name}"),
            (F.col("ahead") + 1).alias(f"{name}_rank"),
            "population",
        )
        products = products.drop("population").join(ranks, f"total_{name}")
    is_high_volume = 10 * F.col("quantity_rank") <= F.col("population")
    is_low_value = 5 * F.col("revenue_rank") > F.col("population")
    return products.select(
        "stock_code",
        "total_quantity",
        "total_revenue",
        (F.col("total_revenue") / F.col("total_quantity")).alias("revenue_per_unit"),
        "quantity_rank",
        "revenue_rank",
        (is_high_volume & is_low_value).alias("high_volume_low_value"),
    )


def product_concentration(sales: DataFrame) -> DataFrame:
    """Return each product's bestseller position and the cumulative quantity and revenue shares up to it."""
    cumulative = running_totals(
        product_totals(sales).drop("description"),
        bestseller_order(),
        position=F.lit(1),
        units=F.col("total_quantity"),
        pence=to_pence("total_revenue"),
    )
    return cumulative.select(
        "stock_code",
        "position",
        "total_quantity",
        "total_revenue",
        F.least(F.col("units") / F.col("all_units"), F.lit(1.0)).alias(
            "cumulative_quantity_share"
        ),
        F.try_divide("pence", "all_pence").alias("cumulative_revenue_share"),
    )


def stock_classes(
    sales: DataFrame,
    abc_thresholds: tuple[int, int] = (80, 95),
    xyz_thresholds: tuple[float, float] = (0.5, 1.0),
) -> DataFrame:
    """Classify products for inventory planning: ABC by revenue and XYZ by demand variability.

    Products are ordered by revenue descending, then stock code. A product is A or B if the cumulative revenue
    percentage before it is below the first or second of `abc_thresholds` respectively, and C otherwise.

    `variation` is the coefficient of variation of monthly quantity, from the product's first month to the last
    month in `sales`, counting months without sales as 0. `xyz_thresholds` are its inclusive upper bounds
    for X and Y.
    """
    series = monthly_series(sales, "stock_code")
    product_stats = series.groupBy("stock_code").agg(
        F.sum("pence").alias("pence"),
        F.min("month").alias("first"),
        F.try_divide(F.sum(F.pow("units", 2)), F.pow(F.sum("units"), 2)).alias(
            "lumpiness"
        ),
    )
    month_count = global_aggregate(series, F.max("month")) - F.col("first") + 1
    variation = F.round(
        F.sqrt(
            F.greatest(F.round(month_count * F.col("lumpiness") - 1, 12), F.lit(0.0))
        ),
        6,
    )
    with_variation = product_stats.withColumn("variation", variation)
    ranked = running_totals(
        with_variation, [F.desc("pence"), "stock_code"], so_far=F.col("pence")
    )
    scaled_prior_revenue = 100 * (F.col("so_far") - F.col("pence"))
    abc_cases = [
        F.when(scaled_prior_revenue < pct * F.col("all_so_far"), name)
        for name, pct in zip("AB", abc_thresholds)
    ]
    xyz_cases = [
        F.when(F.col("variation") <= limit, name)
        for name, limit in zip("XY", xyz_thresholds)
    ]
    return ranked.select(
        "stock_code",
        (F.col("pence") / 100).alias("total_revenue"),
        F.coalesce(*abc_cases, F.lit("C")).alias("value_class"),
        "variation",
        F.coalesce(*xyz_cases, F.lit("Z")).alias("demand_class"),
    )


def price_outliers(
    sales: DataFrame, num_stddevs: float = 3.0, tolerance: float = 0.01
) -> DataFrame:
    """Return the lines whose unit price is an outlier for their product, using iterative sigma clipping.

    Each pass flags prices more than `num_stddevs` sample standard deviations plus `tolerance` from the mean
    of the remaining prices, so an extreme outlier cannot mask a smaller one. Passes run on line counts per
    product and price, and a product is excluded from later passes once a pass flags none of its prices.
    """
    price_counts = materialize(
        sales.groupBy("stock_code", "unit_price").agg(F.count("*").alias("lines"))
    )
    in_bounds = F.col("unit_price").between(F.col("low"), F.col("high"))
    inliers = price_counts.withColumns(
        {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    )
    bounds_per_pass = []
    for pass_number in count(1):
        bounds = materialize(_compute_price_bounds(inliers, num_stddevs, tolerance))
        bounds_per_pass.append(bounds.withColumn("pass", F.lit(pass_number)))
        unconverged = bounds.filter(~F.col("settled"))
        if unconverged.isEmpty():
            break
        inliers = price_counts.join(unconverged, "stock_code").filter(in_bounds)
    outliers = materialize(
        price_counts.join(reduce(DataFrame.union, bounds_per_pass), "stock_code")
        .groupBy("stock_code", "unit_price")
        .agg(
            F.min(F.when(~in_bounds, F.col("pass"))).alias("flagged_in"),
            F.max_by("mean", "pass").alias("usual_price"),
        )
        .filter(F.isnotnull("flagged_in"))
    )
    return sales.join(outliers, ["stock_code", "unit_price"]).select(
        "customer_id_hash",
        "invoice_no",
        "stock_code",
        "invoice_date",
        "quantity",
        "unit_price",
        "flagged_in",
        "usual_price",
    )


def _compute_price_bounds(
    inliers: DataFrame, num_stddevs: float, tolerance: float
) -> DataFrame:
    """Compute each product's `mean` price, `low` and `high` bounds, and whether all prices are in bounds (`settled`)."""
    price = F.col("unit_price")
    line_count = F.sum("lines")
    # Subtract the mean before squaring; squaring raw prices would lose a small variance to cancellation.
    means = inliers.groupBy("stock_code").agg(
        (F.sum(F.col("lines") * price) / line_count).alias("centre")
    )
    mean = F.max("centre")
    sum_of_squares = F.sum(F.col("lines") * F.pow(price - F.col("centre"), 2))
    margin = (
        num_stddevs * F.sqrt(F.zeroifnull(F.try_divide(sum_of_squares, line_count - 1)))
        + tolerance
    )
    low = F.greatest(F.max("low"), mean - margin)
    high = F.least(F.min("high"), mean + margin)
    has_converged = (F.min(price) >= low) & (F.max(price) <= high)
    return (
        inliers.join(means, "stock_code")
        .groupBy("stock_code")
        .agg(
            mean.alias("mean"),
            low.alias("low"),
            high.alias("high"),
            has_converged.alias("settled"),
        )
    )
