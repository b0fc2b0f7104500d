"""Queries that train a model, save it to the shared scratch directory and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import forecast, lapse, recommend, routing, segments
from tallyhouse.queries.lines import clean_sales, reusable_sales
from tallyhouse.session import scratch_folder
from tallyhouse.sources.tables import read_table


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast and actual units for the last complete month."""
    return forecast.forecast_demand(
        clean_sales(spark, data_dir), scratch_folder(spark, "forecast")
    ).rows


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account a segment from 1 (highest spend) to 5."""
    return segments.segment_accounts(
        clean_sales(spark, data_dir), scratch_folder(spark, "segments")
    ).rows


def predict_account_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's risk of churn (no further orders) as of 90 days before the last sale in the data."""
    return lapse.predict_churn(
        clean_sales(spark, data_dir), scratch_folder(spark, "lapse")
    ).rows


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per account that it had not bought as of 90 days before the last sale in the data."""
    sales = reusable_sales(
        spark, data_dir, "customer_id_hash", "invoice_no", "stock_code", "sale_date"
    )
    return recommend.recommend_products(
        sales, scratch_folder(spark, "recommender")
    ).rows


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which metric or tool should answer each logged question."""
    question_log = read_table(spark, data_dir, "question_log")
    return routing.route_questions(question_log, scratch_folder(spark, "routing")).rows
