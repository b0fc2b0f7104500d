"""Sales data normalized into related business objects."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import objects
from tallyhouse.plans.silver import write_silver
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.queries.lines import SAMPLE_SALT, WITH_SALES, clean_sales
from tallyhouse.session import scratch_folder


def publish_business_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers, transactions, products and transaction lines, and return them joined at line level."""
    warehouse = Warehouse(scratch_folder(spark, "warehouse"))
    write_silver(
        clean_sales(spark, data_dir, in_time_order=True),
        warehouse.silver,
        SAMPLE_SALT,
        in_time_order=True,
    )
    objects.publish_business_objects(spark, warehouse.silver, warehouse.objects)
    return objects.join_business_objects(
        objects.read_business_objects(spark, warehouse.objects)
    )


# Covers all columns except the transaction ID, which can be any stable string.
LINKED_LINES_SQL = f"""{WITH_SALES}
SELECT invoice_no, invoice_date, customer_id_hash,
       first(country) OVER (PARTITION BY customer_id_hash ORDER BY invoice_date DESC, country) AS customer_country,
       stock_code, max(description) OVER (PARTITION BY stock_code) AS product_description,
       first(unit_price) OVER (PARTITION BY stock_code ORDER BY uses DESC, unit_price DESC) AS product_price,
       country, quantity, unit_price, revenue
FROM (SELECT *, count(*) OVER (PARTITION BY stock_code, unit_price) AS uses FROM sales)"""
