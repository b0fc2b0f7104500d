"""Invoice lines at each cleaning stage, used as input to all sales queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cleaning
from tallyhouse.plans import bronze, silver
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import materialize, scratch_folder
from tallyhouse.sources.tables import read_table

# The built-in queries share a public salt so their results are comparable. Jobs take their own salt.
SAMPLE_SALT = "secret"
EXTRACT_NAME = "invoice_lines.csv"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def parse_line_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse invoice lines into typed columns; unparseable values become null."""
    return cleaning.parse_lines(raw_lines(spark, data_dir))


def clean_sales(
    spark: SparkSession, data_dir: str, in_time_order: bool = False
) -> DataFrame:
    """Return the cleaned lines, computed on the fly."""
    return cleaning.clean_lines(
        raw_lines(spark, data_dir), SAMPLE_SALT, in_time_order=in_time_order
    )


def reusable_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize `columns` of the cleaned lines for queries that read them more than once."""
    return materialize(
        clean_sales(spark, data_dir, in_time_order=True).select(*columns)
    )


def transform_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invoice lines to bronze, clean them into silver and return the stored silver rows."""
    warehouse = Warehouse(scratch_folder(spark, "warehouse"))
    bronze.store_bronze(raw_lines(spark, data_dir), warehouse.bronze, EXTRACT_NAME)
    silver.transform_silver(spark, warehouse.bronze, warehouse.silver, SAMPLE_SALT)
    return silver.read_silver(spark, warehouse.silver)


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each invoice line to silver or quarantine, and return the quarantined lines."""
    warehouse = Warehouse(scratch_folder(spark, "warehouse"))
    silver.clean_with_quarantine(
        raw_lines(spark, data_dir), warehouse.silver, warehouse.quarantine, SAMPLE_SALT
    )
    return silver.read_quarantine(spark, warehouse.quarantine).drop("original")


def whole_number_sql(field: str) -> str:
    return rf"try_cast(regexp_extract(trim({field}, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT)"


def finite_number_sql(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match({field}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({field} AS DOUBLE)) THEN try_cast({field} AS DOUBLE) END"""


def timestamp_sql(field: str) -> str:
    parsed = f"try_strptime(trim({field}, ' '), '%Y-%m-%d %H:%M:%S')"
    return f"""CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = trim({field}, ' ') AND year({parsed}) > 0
        THEN {parsed} END"""


def rounded_sql(expr: str) -> str:
    """Build SQL that rounds a double's shortest decimal representation to two decimal places."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(18, 2)"


def mean_money_sql(total: str, count: str) -> str:
    """Build SQL for the exact mean of monetary amounts, rounded half up to two decimal places."""
    return f"((({total}) * 200)::HUGEINT + ({count})) // (2 * ({count})) / 100"


def deduplicate_sql(table: str) -> str:
    """Build SQL that deduplicates `table`, selecting the silver columns and revenue as a decimal `amount`."""
    return f"""
    SELECT invoice_no, stock_code, description, quantity, invoice_date, invoice_date::DATE AS sale_date,
           date_trunc('month', invoice_date)::TIMESTAMP AS sale_month, unit_price,
           sha256(customer_id::VARCHAR || '{SAMPLE_SALT}') AS customer_id_hash, country,
           {rounded_sql("quantity * unit_price")} AS amount, amount::DOUBLE AS revenue
    FROM {table}
    QUALIFY row_number() OVER ({DEDUP_WINDOW_SQL}) = 1"""


DEDUP_WINDOW_SQL = """PARTITION BY customer_id, invoice_no, stock_code, invoice_date, quantity
        ORDER BY unit_price DESC, description NULLS LAST, country"""

# Defines the `typed`, `complete`, `valid` and `sales` CTEs for the statement that follows.
WITH_SALES = f"""
WITH RECURSIVE typed AS (
    SELECT trim(nullif(invoiceno, ''), ' ') AS invoice_no,
           {whole_number_sql("stockcode")}::VARCHAR AS stock_code,
           trim(nullif(description, ''), ' ') AS description,
           {finite_number_sql("quantity")} AS quantity,
           {timestamp_sql("invoicedate")} AS invoice_date,
           {finite_number_sql("unitprice")} AS unit_price,
           {whole_number_sql("customerid")} AS customer_id,
           trim(nullif(country, ''), ' ') AS country,
           {finite_number_sql("revenue")} AS revenue_source,
           export_date
    FROM invoice_lines
), complete AS (
    SELECT * FROM typed
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
      AND customer_id IS NOT NULL AND unit_price >= 0 AND lower(country) <> 'utopia'
), valid AS (
    SELECT * FROM complete WHERE NOT starts_with(invoice_no, 'C') AND quantity > 0
), sales AS ({deduplicate_sql("valid")}
)"""

TYPED_LINES_SQL = f"{WITH_SALES} SELECT * FROM typed"

CLEAN_LINES_SQL = f"{WITH_SALES} SELECT * EXCLUDE (amount) FROM sales"

VIOLATION_PREDICATES_SQL = {
    "cancellation": "starts_with(invoice_no, 'C')",
    "missing_invoice_no": "invoice_no IS NULL",
    "missing_stock_code": "stock_code IS NULL",
    "missing_quantity": "quantity IS NULL",
    "missing_invoice_date": "invoice_date IS NULL",
    "missing_unit_price": "unit_price IS NULL",
    "missing_customer_id": "customer_id IS NULL",
    "missing_country": "country IS NULL",
    "bad_quantity": "quantity <= 0",
    "negative_price": "unit_price < 0",
    "test_country": "lower(country) = 'utopia'",
}

_FIRST_VIOLATED_RULE = " ".join(
    f"WHEN {predicate} THEN '{rule}'"
    for rule, predicate in VIOLATION_PREDICATES_SQL.items()
)

REJECTED_LINES_SQL = f"""{WITH_SALES}, rejected AS (
    SELECT CASE {_FIRST_VIOLATED_RULE} END AS reason, * FROM typed WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'duplicate', * FROM valid QUALIFY row_number() OVER ({DEDUP_WINDOW_SQL}) > 1
)
SELECT reason, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       sha256(customer_id::VARCHAR || '{SAMPLE_SALT}') AS customer_id_hash, country
FROM rejected"""
