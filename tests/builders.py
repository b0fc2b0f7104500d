"""Test data builders. All data is synthetic, including the deliberately invalid values."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tallyhouse.schemas import INPUT_TABLES

# Dummy salt for tests only.
SALT = "pepper"

VALID_LINE = {
    "invoiceno": "1001",
    "stockcode": "500",
    "description": "Mug",
    "quantity": "2",
    "invoicedate": "2024-01-05 10:00:00",
    "unitprice": "2.50",
    "customerid": "7",
    "country": "Australia",
    "revenue": "5.00",
    "export_date": date(2024, 1, 6),
}


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, INPUT_TABLES.get(schema, schema)))


def make_line(**overrides):
    """Build a raw invoice line from valid defaults and the given field overrides."""
    raw_values = {
        name: str(value) if isinstance(value, int | float) else value
        for name, value in overrides.items()
    }
    return {**VALID_LINE, **raw_values}


def make_raw_df(spark, lines):
    return table(spark, lines, "invoice_lines")


def make_dirty_lines(count, seed):
    """Generate low-cardinality invoice lines with frequent duplicates, ties, credits and invalid values."""
    rng = random.Random(seed)
    timestamps = [
        datetime(2023, 1, 31, 23, 59, 59) + timedelta(hours=rng.randrange(11_000))
        for _ in range(25)
    ]
    value_pools = {
        "invoiceno": (
            [str(n) for n in range(1, 40)] + ["C1", "C2", "c3"],
            [" 1 ", " C2", "  "],
        ),
        "stockcode": (
            ["9", "10", "11", "100", "-4", "20"],
            ["009", "10.0", "+11", "20.9", "9K", "1e1", "."],
        ),
        "description": (
            ["Mug", "mug", "Été", "😀", "ｚ"],
            [" ", "a|b", 'say "hi"', "\ttab"],
        ),
        "quantity": (
            ["1", "2", "0.25", "-1"],
            ["0", "2e0", "1,200", "NaN", "1e999", ".5", "3."],
        ),
        "invoicedate": (
            [str(ts) for ts in timestamps],
            ["2023-02-30 10:00:00", "2023-05-05", "soon"],
        ),
        "unitprice": (
            ["1.005", "2.50", "2.675", "0"],
            ["-1", "£2", "Infinity", "250", " 2.5 "],
        ),
        "customerid": (
            ["1", "2", "9007199254740993"],
            ["01", "2.0", "GUEST", "9223372036854775808"],
        ),
        "country": (
            ["Australia", "France", "Türkiye"],
            ["AUSTRALIA", " Utopia ", "uTOPIA", " "],
        ),
        "revenue": (["5.00", "1.005", "-2.5"], ["#ERR"]),
    }

    def sample_value(name):
        common_values, edge_cases = value_pools[name]
        return rng.choice(
            common_values if rng.random() < 0.9 else [*edge_cases, "", None]
        )

    lines = []
    for _ in range(count):
        fields = {name: sample_value(name) for name in value_pools}
        if lines and rng.random() < 0.3:
            mutated_field = rng.choice(
                ["description", "unitprice", "country", "revenue", "invoiceno"]
            )
            fields = {**rng.choice(lines), mutated_field: fields[mutated_field]}
        lines.append(
            {
                **fields,
                "export_date": rng.choice(timestamps).date()
                + timedelta(days=rng.choice([1, 7, 8])),
            }
        )
    return lines
