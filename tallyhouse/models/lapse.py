"""Account churn prediction using logistic regression on order history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.outcome import Outcome, converged, record_outcome
from tallyhouse.operators.ranking import global_aggregate
from tallyhouse.session import materialize

FEATURES = ("recency_days", "frequency", "recent_frequency", "tenure_days")
RECENT_DAYS = 90


def predict_churn(
    sales: DataFrame, place: str, horizon_days: int = 90, max_passes: int = 200
) -> Outcome:
    """Score each account as of `horizon_days` before the last sale, alongside its actual churn label.

    To avoid label leakage, the training cutoff is one horizon earlier, so all training labels are known
    by the scoring date. Reports the area under the ROC curve.
    """
    orders = _build_orders(sales)
    training_orders = orders.filter(F.col("days_ago") >= horizon_days)
    model = _fit(_build_features(training_orders, 2 * horizon_days), max_passes)
    predictions = _build_features(orders, horizon_days).select(
        "customer_id_hash",
        "recency_days",
        "frequency",
        "lapsed",
        _churn_probability(model),
    )
    labelled = predictions.withColumn("label", F.col("lapsed").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    return record_outcome(predictions, place, model, {"area_under_roc": auc})


def score_churn_risk(sales: DataFrame, model: dict) -> DataFrame:
    """Apply a fitted model to every account as of the last sale."""
    return _build_features(_build_orders(sales), 0).select(
        "customer_id_hash", _churn_probability(model)
    )


def _build_orders(sales: DataFrame) -> DataFrame:
    orders = materialize(
        sales.select("customer_id_hash", "invoice_no", "sale_date").distinct()
    )
    return orders.withColumn(
        "days_ago",
        F.datediff(global_aggregate(orders, F.max("sale_date")), "sale_date"),
    )


def _churn_probability(model: dict) -> Column:
    log_odds = sum(
        (weight * F.log1p(name) for name, weight in model["weights"].items()),
        F.lit(model["intercept"]),
    )
    return (1 / (1 + F.exp(-log_odds))).alias("risk")


def _build_features(orders: DataFrame, cutoff_days_ago: int) -> DataFrame:
    """Compute `FEATURES` for each account known at the cutoff, labelled `lapsed` if it has no later order."""
    days_before_cutoff = F.when(
        F.col("days_ago") >= cutoff_days_ago, F.col("days_ago") - cutoff_days_ago
    )
    invoices = orders.groupBy("customer_id_hash", "invoice_no").agg(
        F.min(days_before_cutoff).alias("newest"),
        F.max(days_before_cutoff).alias("oldest"),
        F.bool_or(days_before_cutoff.isNull()).alias("later"),
    )
    accounts = invoices.groupBy("customer_id_hash").agg(
        F.min("newest").alias("recency_days"),
        F.count("newest").alias("frequency"),
        F.count_if(F.col("newest") < RECENT_DAYS).alias("recent_frequency"),
        F.max("oldest").alias("tenure_days"),
        (~F.bool_or("later")).alias("lapsed"),
    )
    return materialize(accounts.filter(F.col("frequency") > 0))


def _fit(accounts: DataFrame, max_passes: int) -> dict:
    """Fit on log-transformed features, rounding the coefficients so summation order does not affect them."""
    if accounts.select("lapsed").distinct().count() < 2:
        return {"intercept": 0.0, "weights": {}}
    training_data = accounts.select(
        array_to_vector(F.array(*map(F.log1p, FEATURES))).alias("features"),
        F.col("lapsed").cast("double").alias("label"),
    )
    lr_model = LogisticRegression(regParam=0.01, maxIter=max_passes, tol=1e-4).fit(
        training_data
    )
    converged("The lapse model", lr_model.summary.totalIterations, max_passes)
    weights = dict(zip(FEATURES, lr_model.coefficients.toArray().round(5).tolist()))
    return {"intercept": round(lr_model.intercept, 5), "weights": weights}
