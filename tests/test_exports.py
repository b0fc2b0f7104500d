"""Tests for parsing branch export files, using Python's csv module as the reference."""

import csv
import re

import pytest

from tallyhouse.operators import exports
from tallyhouse.queries import exports as queries
from tallyhouse.schemas import RAW_FIELDS
from tests.builders import table
from tests.compare import assert_same_rows

FILES_SCHEMA = "file_name string, content string"

# Synthetic, deliberately malformed CSV files.
EDGE_CASE_FILES = [
    ("empty.csv", ""),
    ("blank.csv", " \r\n\n"),
    ("header.csv", "InvoiceNo,Country"),
    (
        "marked.csv",
        '\N{BYTE ORDER MARK}"COUNTRY",Extra,invoiceno,Country\r\n Peru ,x,1,Chad\r\r"a,""b""",,"",\n  \n',
    ),
    (
        "ragged.csv",
        "\nInvoiceNo,Description\n1\n1\n2,back\\,slash\n3,\t \n4,  \n,\nEND",
    ),
    ("long.csv", 'Description\n"' + 'x,""' * 20_000 + '"'),
]


def reference_records(files):
    for file_name, content in files:
        lines = [
            line
            for line in re.split("[\r\n]", content.removeprefix("\N{BYTE ORDER MARK}"))
            if line.strip(" ")
        ]
        header, *records = [next(csv.reader([line])) for line in lines] or [[]]
        for record in records:
            fields = dict(reversed(list(zip(map(str.lower, header), record))))
            values = [
                fields[field].strip(" ") if fields.get(field) else None
                for field in RAW_FIELDS
            ]
            yield (*values, len(record) != len(header), file_name)


@pytest.mark.parametrize("large_file_bytes", [exports.LARGE_FILE_BYTES, 40])
def test_parses_edge_case_files_using_per_file_headers(spark, large_file_bytes):
    records_df = exports.parse_export_records(
        table(spark, EDGE_CASE_FILES, FILES_SCHEMA), large_file_bytes
    )
    assert_same_rows(
        records_df.drop("ingested_at").collect(),
        list(reference_records(EDGE_CASE_FILES)),
    )


def test_bronze_contains_all_sample_file_records(spark, small_dir):
    files = (
        queries.branch_files(spark, small_dir).select("file_name", "content").collect()
    )
    bronze_df = queries.ingest_export_files(spark, small_dir)
    assert_same_rows(
        bronze_df.drop("ingested_at").collect(), list(reference_records(files))
    )
    assert bronze_df.select("ingested_at").dropna().distinct().count() == 1


def test_infers_narrowest_types_and_flags_schema_drift(spark):
    files = [
        ("a", "Quantity,InvoiceDate,Country\n+1,2024-01-05 10:00:00,\n-2,,\nmalformed"),
        (
            "b",
            "Quantity,InvoiceDate,Country\n1,2024-01-05 10:00:00,1\n9223372036854775808,,NaN",
        ),
        ("c", "Quantity,InvoiceDate,Country\n , 2024-02-30 10:00:00,1e3"),
        ("d", "Quantity,InvoiceDate\nonly malformed"),
    ]
    inferred = exports.infer_types(
        exports.parse_export_records(table(spark, files, FILES_SCHEMA))
    ).collect()
    assert len(inferred) == 3 * len(RAW_FIELDS)
    assert sorted(row for row in inferred if row.filled) == [
        ("a", "invoicedate", 1, "timestamp", "timestamp", False),
        ("a", "quantity", 2, "bigint", "bigint", False),
        ("b", "country", 2, "string", "string", False),
        ("b", "invoicedate", 1, "timestamp", "timestamp", False),
        ("b", "quantity", 2, "double", "bigint", True),
        ("c", "country", 1, "double", "string", True),
        ("c", "invoicedate", 1, "string", "timestamp", True),
        ("c", "quantity", 1, "string", "bigint", True),
    ]
