"""Tests for type casting, filtering, deduplication and KPIs, using hand-computed expected values."""

import hashlib
import itertools
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tests.builders import make_line, table

# Synthetic, deliberately malformed field values and the expected parse result for each.
PARSER_CASES = {
    parsing.trimmed_text: {"": None, "  ": "", " a b ": "a b", "\ta\xa0": "\ta\xa0"},
    parsing.whole_number: {
        "500.0": 500,
        " 007 ": 7,
        "12.7": 12,
        "-3.": -3,
        "+9007199254740993": 9007199254740993,
        **dict.fromkeys(
            ["811K", "1e3", ".5", "9223372036854775808", "٣", "5\n", "\t5", ""]
        ),
    },
    parsing.finite_number: {
        "1.2e1": 12.0,
        "-.5": -0.5,
        " 6. ": 6.0,
        **dict.fromkeys(
            ["NaN", "Infinity", "1,200", "£2", "1e999", "1d", "0x10", "2\n", "e5", ""]
        ),
    },
    parsing.exact_timestamp: {
        " 2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            [
                "2023-02-29 10:00:00",
                "2024-01-05",
                "2024-01-05T10:00:00",
                "2024-1-5 10:00:00",
            ]
        ),
        **dict.fromkeys(
            ["2024-01-05 24:00:00", "2024-01-05 10:00:60", "0000-01-05 10:00:00", "now"]
        ),
    },
}

KEPT_LINES = [
    make_line(stockcode="500.0", description="  Mug ", customerid="7.0", revenue="999"),
    make_line(stockcode=501, description="", quantity=1, unitprice="1.005"),
    make_line(
        invoiceno=1002,
        quantity=3,
        invoicedate="2024-03-31 23:59:59",
        unitprice=0,
        customerid=8,
    ),
    make_line(
        invoiceno="c3",
        stockcode="007",
        quantity=4,
        invoicedate="2024-07-01 00:00:00",
        unitprice=1.25,
        country="Peru",
    ),
]
DROPPED_LINES = [
    make_line(unitprice="2.40"),
    make_line(invoiceno="C1004"),
    make_line(invoiceno=" C1004"),
    make_line(stockcode="85123A"),
    make_line(quantity=0),
    make_line(invoiceno=1007, unitprice=-1),
    make_line(invoiceno=1008, country=" UTOPIA "),
    make_line(invoicedate="02/07/2024"),
    make_line(customerid=""),
    make_line(invoiceno=None),
    make_line(invoiceno=1009, country=""),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", PARSER_CASES)
def test_unparseable_values_become_null(spark, read, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    raw_df = table(session, [(text,) for text in PARSER_CASES[read]], "field string")
    assert (
        dict(raw_df.select("field", read(F.col("field"))).collect())
        == PARSER_CASES[read]
    )
