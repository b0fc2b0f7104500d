"""Monthly demand forecasts per product, for inventory planning.

A product's forecast is its exponentially weighted share of past units sold, multiplied by last month's
total units. Shares are much more stable than unit counts, so the forecast follows a shift in overall
volume immediately while smoothing out a single large order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.months import last_complete_month, month_start
from tallyhouse.models.outcome import Outcome, record_outcome
from tallyhouse.operators.trends import monthly_series
from tallyhouse.sources.layers import replace_layer

# Candidate monthly decay factors. A decay of 0 is the naive forecast, which repeats last month.
DECAYS = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95)


def forecast_demand(
    sales: DataFrame, place: str, decays: Sequence[float] = DECAYS
) -> Outcome:
    """Backtest the forecast on the last complete month, using only the months before it.

    Selects the decay with the lowest RMSE on the preceding month. Reports RMSE alongside two baselines:
    always forecasting 0, and repeating the previous month.
    """
    series = monthly_series(sales, "stock_code")
    target_month = _last_complete_month(series)
    rmse_by_decay = (
        _compute_forecasts(series, target_month - 1, decays)
        .groupBy("decay")
        .agg(_rmse("forecast_quantity").alias("rmse"))
    )
    best = rmse_by_decay.orderBy(F.round("rmse", 9), "decay").first()
    decay = best.decay if best else decays[0]
    forecasts = replace_layer(
        _compute_forecasts(series, target_month, [decay]).drop("decay"),
        f"{place}/forecasts",
    )
    metrics = forecasts.agg(
        _rmse("forecast_quantity").alias("rmse"),
        _rmse(F.lit(0)).alias("rmse_of_zero"),
        _rmse("previous_quantity").alias("rmse_of_previous_month"),
    )
    return record_outcome(forecasts, place, {"decay": decay}, metrics.first().asDict())


def forecast_next_month(sales: DataFrame, model: dict) -> DataFrame:
    """Apply a fitted model to the month after the last complete one."""
    series = monthly_series(sales, "stock_code")
    forecasts = _compute_forecasts(
        series, _last_complete_month(series) + 1, [model["decay"]]
    )
    return forecasts.select("stock_code", "target_month", "forecast_quantity")


def _last_complete_month(series: DataFrame) -> int:
    return series.agg(last_complete_month(F.max("last_sale_date"))).first()[0] or 0


def _rmse(forecast: Column | str) -> Column:
    error = F.try_subtract(forecast, "actual_quantity")
    return F.sqrt(F.avg(error * error))


def _compute_forecasts(
    series: DataFrame, target_month: int, decays: Sequence[float]
) -> DataFrame:
    """Forecast `target_month` for each decay and each product sold before that month."""
    months_ago = target_month - F.col("month")
    units = F.col("units")
    products = (
        series.filter(months_ago >= 0)
        .withColumn("decay", F.explode(F.lit(list(decays))))
        .groupBy("stock_code", "decay")
        .agg(
            F.sum(F.when(months_ago > 0, units * F.pow("decay", months_ago - 1))).alias(
                "level"
            ),
            F.sum(F.when(months_ago == 1, units).otherwise(0.0)).alias(
                "previous_quantity"
            ),
            F.sum(F.when(months_ago == 0, units).otherwise(0.0)).alias(
                "actual_quantity"
            ),
        )
        .filter(F.isnotnull("level"))
    )
    scale_per_decay = products.groupBy("decay").agg(
        F.zeroifnull(F.try_divide(F.sum("previous_quantity"), F.sum("level"))).alias(
            "scale"
        )
    )
    return products.join(F.broadcast(scale_per_decay), "decay").select(
        "decay",
        "stock_code",
        month_start(F.lit(target_month)).alias("target_month"),
        "previous_quantity",
        "actual_quantity",
        F.round(F.col("level") * F.col("scale"), 4).alias("forecast_quantity"),
    )
