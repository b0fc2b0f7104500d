"""Schemas of the input and published tables. Column comments form the data dictionary."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EMBEDDING_SIZE = 1536

# The nine string columns of a sales extract, in their usual file order.
RAW_FIELDS = (
    "invoiceno",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "unitprice",
    "customerid",
    "country",
    "revenue",
)

EXTRACT = ", ".join(f"{name} string" for name in RAW_FIELDS)
BRONZE = f"{EXTRACT}, ingested_at timestamp, source_file string"
BRANCH_BRONZE = (
    f"{EXTRACT}, malformed boolean, source_file string, ingested_at timestamp"
)
DOCUMENTS = "source string, text string"

INPUT_TABLES = {
    "invoice_lines": f"{EXTRACT}, export_date date",
    "export_files": "file_name string, landed_at timestamp, content string",
    "report_docs": DOCUMENTS,
    "report_edits": "edit_id bigint, source string, edited_at timestamp, text string",
    "indexed_chunks": (
        "id bigint, chunk_id string, source string, section string, content string, "
        "embedding array<float>, created_at timestamp"
    ),
    "search_questions": "question_id bigint, question string, embedding array<float>",
    "question_log": "log_id bigint, asked_at timestamp, question string, route string",
}


def _table(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in columns
        ]
    )


SILVER_TABLE = "sales_clean"
SILVER = _table(
    ("invoice_no", StringType(), "invoice number as written; a number may be reused"),
    ("stock_code", StringType(), "product code, an integer without leading zeros"),
    ("description", StringType(), "product label; the only value that may be missing"),
    ("quantity", DoubleType(), "units sold, above zero"),
    ("invoice_date", TimestampType(), "time of the sale in UTC"),
    ("sale_date", DateType(), "day of the sale"),
    ("sale_month", TimestampType(), "first instant of the month of the sale"),
    ("unit_price", DoubleType(), "price of one unit in pounds; zero for free goods"),
    (
        "customer_id_hash",
        StringType(),
        "salted SHA-256 pseudonym of the account number",
    ),
    ("country", StringType(), "market of the sale, as written"),
    (
        "revenue",
        DoubleType(),
        "defined as quantity times unit price, rounded to the penny",
    ),
)

GOLD = {
    "total_revenue": _table(
        ("total_revenue", DoubleType(), "sum over all clean lines")
    ),
    "top_products": _table(
        (
            "stock_code",
            StringType(),
            "code of one of the ten products that sold most units",
        ),
        ("description", StringType(), "last of its labels in text order"),
        ("total_quantity", DoubleType(), "its units over the whole period"),
        ("total_revenue", DoubleType(), "its takings over the whole period"),
    ),
    "monthly_sales": _table(
        (
            "sale_month",
            TimestampType(),
            "first instant of a calendar period with sales",
        ),
        ("invoices_count", LongType(), "distinct invoice numbers in that period"),
        ("revenue", DoubleType(), "takings in that period"),
        ("items_sold", DoubleType(), "units in that period"),
    ),
    "monthly_stats": _table(
        ("avg_monthly_revenue", DoubleType(), "mean of the monthly takings"),
        ("median_monthly_revenue", DoubleType(), "median of the monthly takings"),
        ("peak_monthly_revenue", DoubleType(), "highest monthly takings"),
        ("lowest_monthly_revenue", DoubleType(), "lowest monthly takings"),
        (
            "standard_deviation_monthly_revenue",
            DoubleType(),
            "sample deviation of the monthly takings",
        ),
    ),
}

PUBLISHED = {SILVER_TABLE: SILVER, **GOLD}

_OBJECT_COLUMNS = _table(
    ("transaction_id", StringType(), "digest of the account, invoice number and time"),
    ("customer_country", StringType(), "market of the account's latest sale"),
    ("product_description", StringType(), "last of the product's labels in text order"),
    ("product_price", DoubleType(), "price on most of the product's lines"),
)


def _object_schema(*names: str) -> StructType:
    return StructType(
        [(SILVER if name in SILVER.names else _OBJECT_COLUMNS)[name] for name in names]
    )


BUSINESS_OBJECTS = {
    "customers": _object_schema("customer_id_hash", "customer_country"),
    "transactions": _object_schema(
        "transaction_id", "invoice_no", "invoice_date", "customer_id_hash"
    ),
    "products": _object_schema("stock_code", "product_description", "product_price"),
    "transaction_lines": _object_schema(
        "transaction_id", "stock_code", "country", "quantity", "unit_price", "revenue"
    ),
}
