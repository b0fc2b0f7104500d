"""Business objects modelled as four related tables: customers, transactions, products and transaction lines.

They are sub-tables (`annex`) of a single layer and are published atomically, preserving referential integrity.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.silver import read_silver
from tallyhouse.schemas import BUSINESS_OBJECTS
from tallyhouse.sources.layers import Layer

# Invoice numbers are reused, so identifying a transaction requires this composite key.
TRANSACTION_KEY = ("invoice_no", "invoice_date", "customer_id_hash")


def _transaction_id() -> Column:
    natural_key = F.concat_ws(
        ":", "customer_id_hash", F.unix_micros("invoice_date"), "invoice_no"
    )
    return F.substring(F.sha2(natural_key, 256), 1, 32)


def build_business_objects(sales: DataFrame) -> dict[str, DataFrame]:
    """Normalize cleaned sales into the four business object tables.

    A customer's country comes from their latest line item, with ties going to the country that sorts first.
    A product's price is its most frequent unit price, with ties going to the highest. A transaction's ID is
    a deterministic hash of its natural key.
    """
    latest_first = F.struct(-F.unix_micros("last_sale"), "country")
    customer_countries = sales.groupBy("customer_id_hash", "country").agg(
        F.max("invoice_date").alias("last_sale")
    )
    price_counts = sales.groupBy("stock_code", "unit_price").agg(
        F.count("*").alias("lines"), F.max("description").alias("description")
    )
    tables = {
        "customers": customer_countries.groupBy("customer_id_hash").agg(
            F.min(latest_first)["country"].alias("customer_country")
        ),
        "transactions": sales.select(*TRANSACTION_KEY)
        .distinct()
        .withColumn("transaction_id", _transaction_id()),
        "products": price_counts.groupBy("stock_code").agg(
            F.max("description").alias("product_description"),
            F.max(F.struct("lines", "unit_price"))["unit_price"].alias("product_price"),
        ),
        "transaction_lines": sales.withColumn("transaction_id", _transaction_id()),
    }
    return {
        name: df.select(*BUSINESS_OBJECTS[name].names) for name, df in tables.items()
    }


def publish_business_objects(spark: SparkSession, silver: str, target: str) -> None:
    """Rebuild the four tables from the silver layer and atomically replace them at `target`."""
    layer = Layer.open(spark, target)
    part = layer.new_part()
    for name, df in build_business_objects(read_silver(spark, silver)).items():
        layer.write(df, part, annex=name)
    layer.publish([part])


def read_business_objects(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the four business object tables, keyed by name."""
    layer = Layer.open(spark, path, missing_ok=False)
    return {
        name: layer.read(schema, annex=name)
        for name, schema in BUSINESS_OBJECTS.items()
    }


def join_business_objects(tables: dict[str, DataFrame]) -> DataFrame:
    """Denormalize the tables by joining each transaction line to its transaction, customer and product."""
    transactions = tables["transactions"].join(tables["customers"], "customer_id_hash")
    products = tables["products"]
    # Join transactions last to avoid shuffling their columns with every line and to co-locate each transaction's lines.
    lines = (
        tables["transaction_lines"]
        .join(products, "stock_code")
        .join(transactions, "transaction_id")
    )
    line_columns = ["country", "quantity", "unit_price", "revenue"]
    return lines.select(
        "transaction_id",
        *TRANSACTION_KEY,
        "customer_country",
        *products.columns,
        *line_columns
    )
