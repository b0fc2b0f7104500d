"""Detect regimes in a market's revenue, such as a ramp-up and a plateau, that should not be compared directly."""

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.months import last_complete_month, month_start
from tallyhouse.operators.kernels import segment_series
from tallyhouse.operators.ranking import global_aggregate
from tallyhouse.operators.trends import monthly_series


def revenue_regimes(
    sales: DataFrame, min_months: int = 3, min_gain: float = 0.05
) -> DataFrame:
    """Segment each country's monthly revenue at change points in the mean.

    Only complete months are used, and months without sales count as 0. A split requires at least `min_months`
    on each side and must reduce the squared error by more than `min_gain` times that of the whole series.
    """
    exact_gain = Fraction(str(min_gain))

    @F.pandas_udf("array<array<int>>")
    def find_segments(amounts: pd.Series) -> pd.Series:
        return amounts.map(
            lambda series: segment_series(
                [int(x) for x in series], min_months, exact_gain
            )
        )

    series = monthly_series(sales, "country")
    month_bounds = {
        "origin": global_aggregate(series, F.min("month")),
        "end": global_aggregate(series, last_complete_month(F.max("last_sale_date"))),
    }
    zero_filled = F.transform(
        F.sequence("origin", "end"),
        lambda month: F.coalesce(F.try_element_at("sold", month), F.lit(0.0)),
    )
    segments = (
        series.groupBy("country")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "pence"))).alias("sold")
        )
        .withColumns(month_bounds)
        .where(F.col("origin") <= F.col("end"))
        .select("country", "origin", zero_filled.alias("amounts"))
        .select(
            "*", F.posexplode_outer(find_segments("amounts")).alias("place", "span")
        )
    )
    start, stop = F.col("span")[0], F.col("span")[1]
    total_pence = F.aggregate(
        F.slice("amounts", start + 1, stop - start), F.lit(0.0), lambda acc, x: acc + x
    )
    return segments.select(
        "country",
        (F.col("place") + 1).alias("regime"),
        month_start(F.col("origin") + start).alias("first_month"),
        month_start(F.col("origin") + stop - 1).alias("last_month"),
        (stop - start).alias("months"),
        (total_pence / (stop - start) / 100).alias("mean_revenue"),
    )
