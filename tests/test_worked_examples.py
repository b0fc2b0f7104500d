"""Tests for the built-in queries, using small synthetic inputs and hand-calculated expected results."""

import hashlib
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.queries import accounts, kpis, products, quality, trends
from tallyhouse.queries.lines import SAMPLE_SALT
from tallyhouse.schemas import INPUT_TABLES
from tests.builders import arrow_table, make_line
from tests.compare import assert_same_rows

JAN, FEB, MAR, APR, MAY = (datetime(2024, month, 1) for month in range(1, 6))


def make_sale(sale_date, price, **overrides):
    """Build a single-unit sale line. `sale_date` is 'YYYY-MM-DD', or 'MM-DD' for a date in 2024."""
    sale_date = sale_date if len(sale_date) > 5 else f"2024-{sale_date}"
    return make_line(
        **{
            "invoicedate": f"{sale_date} 10:00:00",
            "quantity": 1,
            "unitprice": price,
            **overrides,
        }
    )


def make_timestamp(month, day):
    return datetime(2024, month, day, 10)


def hash_customer_id(customer_id):
    return hashlib.sha256(f"{customer_id}{SAMPLE_SALT}".encode()).hexdigest()


DIRTY_LINES = [
    make_sale("01-05", 4, revenue=4),
    make_sale("01-05", 6, revenue=6.5),
    make_sale(
        "02-07",
        1.005,
        invoiceno="C2",
        quantity=-1,
        revenue=-1.01,
        customerid=8,
        stockcode="0500",
    ),
    make_sale(
        "02-30",
        -2,
        invoiceno="c3",
        revenue=None,
        customerid="GUEST",
        country="UTOPIA",
        stockcode=9,
    ),
]
EXPECTED_VIOLATIONS = {
    "cancellation": 1,
    "missing_invoice_date": 1,
    "missing_customer_id": 1,
    "bad_quantity": 1,
}
EXPECTED_VIOLATIONS |= {"negative_price": 1, "test_country": 1, "duplicate": 1}
EXPECTED_VIOLATIONS |= {
    f"missing_{name}": 0
    for name in ("invoice_no", "stock_code", "quantity", "unit_price", "country")
}

RETURN_LINES = [
    make_sale("01-05", 10, invoiceno=1, quantity=2),
    make_sale("01-05", 10, invoiceno=2),
    make_sale("03-01", 0, invoiceno=3, stockcode=6),
    make_sale("02-04", 10, invoiceno="C4"),
    make_sale("02-04", 10, invoiceno="C4"),
    make_sale("02-04", 2.5, invoiceno=5, quantity=-2, stockcode=6),
]

# Maps each query to (input lines, expected rows, expected rows for empty input).
EXAMPLES = {
    kpis.market_mix: (
        [
            make_sale("01-05", 6),
            make_sale("01-06", 0, invoiceno=2),
            make_sale("01-07", 2, country="AUSTRALIA"),
        ],
        [
            ("Australia", 6.0, 2, 1, 2, 0.75, 0.0),
            ("AUSTRALIA", 2.0, 1, 1, 1, 0.25, 2 / 3),
        ],
        [],
    ),
    kpis.best_months: (
        [
            make_sale("01-05", 1),
            make_sale("03-05", 5),
            make_sale("02-05", 2),
            make_sale("02-06", 3, invoiceno=2),
        ],
        [(1, FEB, 2, 5.0, 2.0), (2, MAR, 1, 5.0, 1.0), (3, JAN, 1, 1.0, 1.0)],
        [],
    ),
    trends.leader_rotation: (
        [make_sale("01-05", 1, stockcode=code) for code in (10, 11, 12, 9)]
        + [make_sale(day, 1, stockcode=11) for day in ("02-05", "04-05")],
        [
            ("10", 1, 1, 1, JAN, JAN),
            ("11", 3, 2, 2, JAN, APR),
            ("12", 1, 0, 1, JAN, JAN),
        ],
        [],
    ),
    trends.rolling_product_revenue: (
        [make_sale("01-05", 6.01), make_sale("04-05", 1, stockcode=6)],
        [
            ("500", JAN, 6.01, 6.01),
            ("500", FEB, 0.0, 3.01),
            ("500", MAR, 0.0, 2.0),
            ("500", APR, 0.0, 0.0),
        ]
        + [("6", APR, 1.0, 1.0)],
        [],
    ),
    trends.revenue_trend_fit: (
        [
            make_sale("01-05", 6),
            make_sale("04-29", 99),
            make_sale("02-05", 1, stockcode=7),
        ]
        + [make_sale(f"0{month}-05", 2, stockcode=6) for month in (1, 2, 3)],
        [("500", 3, -3.0, 5.0, 0.75, -4.0), ("6", 3, 0.0, 2.0, None, 2.0)],
        [],
    ),
    trends.month_over_month: (
        [
            make_sale("01-05", 0),
            make_sale("02-05", 0.7),
            make_sale("04-05", 3.5),
            make_sale("05-05", 0.71),
        ],
        [(JAN, 0.0, None, None, None, False), (FEB, 0.7, JAN, 0.0, None, False)]
        + [(APR, 3.5, FEB, 0.7, 5.0, True), (MAY, 0.71, APR, 3.5, 0.71 / 3.5, False)],
        [],
    ),
    trends.partial_last_month: (
        [
            make_sale("01-05", 1),
            make_sale("02-28", 2),
            make_sale("02-29", 9, quantity=0),
        ],
        [
            (JAN, 1.0, date(2024, 1, 5), False, 0),
            (FEB, 2.0, date(2024, 2, 28), True, 1),
        ],
        [],
    ),
    trends.year_over_year: (
        [
            make_sale("01-31", 0),
            make_sale("02-10", 4),
            make_sale("02-11", 50),
            make_sale("2025-01-02", 3),
            make_sale("2025-02-10", 5),
        ],
        [("Australia", JAN, 0.0, None, None), ("Australia", FEB, 54.0, None, None)]
        + [
            ("Australia", datetime(2025, 1, 1), 3.0, 0.0, None),
            ("Australia", datetime(2025, 2, 1), 5.0, 4.0, 25.0),
        ],
        [],
    ),
    trends.revenue_bridge: (
        [make_sale("01-05", 5, customerid=customer_id) for customer_id in (1, 2, 3)]
        + [
            make_sale("02-05", price, customerid=customer_id)
            for customer_id, price in ((1, 7), (2, 1), (4, 0))
        ]
        + [make_sale("04-05", 2, customerid=3), make_sale("04-05", 3, customerid=5)],
        [
            (
                "Australia",
                FEB,
                8.0,
                15.0,
                0.0,
                0.0,
                -5.0,
                2.0,
                -4.0,
                hash_customer_id(3),
                -5.0,
            ),
            (
                "Australia",
                MAR,
                0.0,
                8.0,
                0.0,
                0.0,
                -8.0,
                0.0,
                0.0,
                hash_customer_id(1),
                -7.0,
            ),
            (
                "Australia",
                APR,
                5.0,
                0.0,
                3.0,
                2.0,
                0.0,
                0.0,
                0.0,
                hash_customer_id(5),
                3.0,
            ),
        ],
        [],
    ),
    trends.price_volume_bridge: (
        [make_sale("01-05", 2, quantity=3), make_sale("02-05", 2.5, quantity=4)]
        + [make_sale("01-05", 7, stockcode=6), make_sale("02-05", 1, stockcode=7)],
        [(FEB, 11.0, 13.0, 2.0, 2.0, 1.0, -7.0)],
        [],
    ),
    products.stock_classes: (
        [
            make_sale("01-05", 20),
            make_sale("02-05", 20, quantity=3),
            make_sale("01-05", 15, stockcode=6),
        ]
        + [make_sale("2023-10-05", 5, stockcode=7)],
        [
            ("500", 80.0, "A", 0.5, "X"),
            ("6", 15.0, "B", 1.0, "Y"),
            ("7", 5.0, "C", 2.0, "Z"),
        ],
        [],
    ),
    accounts.cohort_retention: (
        [
            make_sale("01-05", 1),
            make_sale("01-06", 2, customerid=8),
            make_sale("03-05", 4),
            make_sale("03-05", 8, customerid=9),
        ],
        [
            (JAN, 0, 2, 2, 1.0, 3.0),
            (JAN, 1, 2, 0, 0.0, 0.0),
            (JAN, 2, 2, 1, 0.5, 4.0),
            (MAR, 0, 1, 1, 1.0, 8.0),
        ],
        [],
    ),
    accounts.reorder_rhythm: (
        [
            make_sale(day, 1, stockcode=code)
            for day in ("01-01", "01-03", "01-06")
            for code in (1, 2)
        ]
        + [make_sale(day, 1, customerid=8) for day in ("01-03", "01-06")]
        + [make_sale("01-12", 1, customerid=9)],
        [
            (hash_customer_id(7), 3, date(2024, 1, 6), 2.5, 6, True),
            (hash_customer_id(8), 2, date(2024, 1, 6), 3.0, 6, False),
        ]
        + [(hash_customer_id(9), 1, date(2024, 1, 12), None, 0, None)],
        [],
    ),
    products.volume_value_ranks: (
        [make_sale("01-05", 0.1, quantity=5)]
        + [make_sale("01-05", 2, stockcode=code) for code in range(9)],
        [("500", 5.0, 0.5, 0.1, 1, 10, True)]
        + [(str(code), 1.0, 2.0, 2.0, 2, 1, False) for code in range(9)],
        [],
    ),
    products.product_concentration: (
        [
            make_sale("01-05", 0, quantity=2),
            make_sale("01-05", 3, stockcode=9),
            make_sale("01-05", 3, stockcode=10),
        ],
        [
            ("500", 1, 2.0, 0.0, 0.5, 0.0),
            ("10", 2, 1.0, 3.0, 0.75, 0.5),
            ("9", 3, 1.0, 3.0, 1.0, 1.0),
        ],
        [],
    ),
    accounts.invoice_order_sizes: (
        [
            make_sale("01-05", 4, stockcode=9),
            make_sale("01-06", 1, stockcode=10, quantity=3),
            make_sale("02-01", 1, stockcode=10),
        ],
        [("1001", 3, 2, 5.0, 8.0, make_timestamp(1, 5), "10")],
        [],
    ),
    accounts.customer_rfm: (
        [make_sale("01-01", 9, customerid=1), make_sale("01-11", 1, customerid=2)]
        + [
            make_sale("01-11", 1, customerid=3),
            make_sale("01-02", 1, customerid=3, invoiceno=2),
        ],
        [
            (hash_customer_id(1), 10, 1, 9.0, 1, 1, 4),
            (hash_customer_id(2), 0, 1, 1.0, 2, 1, 1),
            (hash_customer_id(3), 0, 2, 2.0, 2, 4, 2),
        ],
        [],
    ),
    accounts.account_statement_tables: (
        [
            make_sale("03-05", 1234),
            make_sale("03-06", 0.5, invoiceno=2),
            make_sale("01-05", 0),
        ],
        [
            (
                hash_customer_id(7),
                2,
                "| Month | Revenue | Invoices |\n| --- | --- | --- |\n"
                "| 2024-01 | £0.00 | 1 |\n| 2024-03 | £1,234.50 | 2 |",
            )
        ],
        [],
    ),
    accounts.net_revenue_after_returns: (
        RETURN_LINES,
        [
            (JAN, "Australia", 30.0, 0, 0.0, 30.0),
            (FEB, "Australia", 0.0, 2, 15.0, -15.0),
        ]
        + [(MAR, "Australia", 0.0, 0, 0.0, 0.0)],
        [],
    ),
    accounts.product_return_rates: (
        RETURN_LINES,
        [("500", 30.0, 1, 10.0, 20.0, 1 / 3), ("6", 0.0, 1, 5.0, -5.0, None)],
        [],
    ),
    accounts.match_cancellations: (
        RETURN_LINES,
        [
            (
                hash_customer_id(7),
                "C4",
                "500",
                make_timestamp(2, 4),
                1.0,
                "2",
                make_timestamp(1, 5),
                1.0,
                30,
            )
        ]
        + [
            (
                hash_customer_id(7),
                "5",
                "6",
                make_timestamp(2, 4),
                -2.0,
                None,
                None,
                None,
                None,
            )
        ],
        [],
    ),
    quality.raw_profile: (
        DIRTY_LINES,
        [(4, date(2024, 1, 5), date(2024, 2, 7), 2, 2, 2, 2, 9.49)],
        [(0, None, None, 0, 0, 0, 0, None)],
    ),
    quality.rule_violations: (
        DIRTY_LINES,
        [(rule, count, count / 4) for rule, count in EXPECTED_VIOLATIONS.items()],
        [(rule, 0, None) for rule in EXPECTED_VIOLATIONS],
    ),
    quality.cleaning_impact: (
        DIRTY_LINES,
        [("lines", 4.0, 1.0, -75.0), ("revenue", 9.49, 6.0, -349 / 9.49)],
        [("lines", 0.0, 0.0, None), ("revenue", 0.0, 0.0, None)],
    ),
    quality.source_revenue_mismatch: (
        [*DIRTY_LINES, make_sale("02-08", 1, revenue="#ERR")],
        [(JAN, 2, 0, 1, 0.5), (FEB, 2, 1, 0, 0.0)],
        [],
    ),
    quality.duplicate_conflicts: (
        [
            *DIRTY_LINES,
            make_sale("01-05", 4, stockcode="500.0", country="Peru"),
            *[make_sale("03-01", 1)] * 2,
        ],
        [
            (
                hash_customer_id(7),
                "1001",
                "500",
                make_timestamp(1, 5),
                1.0,
                3,
                4.0,
                6.0,
                2,
                2.0,
            )
        ],
        [],
    ),
    quality.invoice_number_reuse: (
        [
            make_sale("01-05", 1),
            make_sale("01-05", 2, customerid=8),
            make_sale("01-06", 4, invoiceno=2),
        ],
        [("1001", 1, 2, 1, 2, date(2024, 1, 5), date(2024, 1, 5), 3.0)],
        [],
    ),
    quality.delivery_lag: (
        [
            make_sale("01-05", 1),
            make_sale("01-05", 2, export_date=date(2024, 3, 1)),
            make_sale("01-05", 1, invoiceno=2),
        ]
        + [make_sale("01-01", 1), make_sale("01-02", 1, quantity=0)],
        [(1, 2, 2 / 3), (5, 1, 1.0)],
        [],
    ),
    quality.fingerprint_history: (
        [
            make_sale("01-01", price, export_date=date(2024, 1, day))
            for day, price in ((2, -1), (3, 4), (4, 3), (6, 5))
        ],
        [(date(2024, 1, 2), 0, 0.0, True), (date(2024, 1, 3), 1, 4.0, True)]
        + [(date(2024, 1, 4), 1, 4.0, False), (date(2024, 1, 6), 1, 5.0, True)],
        [],
    ),
}


def run_query_on_rows(spark, input_dir, query, rows, table="invoice_lines"):
    input_dir.mkdir()
    pq.write_table(
        arrow_table(rows, INPUT_TABLES[table]), input_dir / f"{table}.parquet"
    )
    return query(spark, str(input_dir)).collect()


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_worked_example_and_empty_input(spark, tmp_path, query):
    lines, expected, expected_for_empty_input = EXAMPLES[query]
    assert_same_rows(
        run_query_on_rows(spark, tmp_path / "some", query, lines), expected
    )
    assert_same_rows(
        run_query_on_rows(spark, tmp_path / "none", query, []), expected_for_empty_input
    )


def test_revenue_shares_are_null_when_total_is_zero(spark, tmp_path):
    zero_price_lines = [make_sale("01-05", 0)]
    assert run_query_on_rows(
        spark, tmp_path / "markets", kpis.market_mix, zero_price_lines
    )[0][-2:] == (None, None)
    assert run_query_on_rows(
        spark, tmp_path / "products", products.product_concentration, zero_price_lines
    )[0][-2:] == (1, None)
