"""Tests that approximate aggregates stay within their documented error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest

from tallyhouse.queries import estimates
from tallyhouse.queries.lines import WITH_SALES
from tests.compare import run_sql


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query, data_dir):
    return run_sql(f"{WITH_SALES} {query}", data_dir)[1]


def test_distinct_counts_are_within_tolerance_at_every_grouping_level(spark, data_dir):
    exact_counts = run_exact_query(
        """SELECT sale_month, country, count(*), count(DISTINCT invoice_no), count(DISTINCT customer_id_hash),
                  count(DISTINCT stock_code) FROM sales GROUP BY CUBE (sale_month, country)""",
        data_dir,
    )
    approx_counts = {
        row[1:3]: row
        for row in estimates.approx_distinct_counts(spark, data_dir).collect()
    }
    assert len(approx_counts) == len(exact_counts)
    for month, country, line_count, *distinct_counts in exact_counts:
        row = approx_counts[month, country]
        dimensions = [
            name
            for name, value in (("month", month), ("country", country))
            if value is not None
        ]
        assert (row.level, row.lines) == ("_".join(dimensions) or "all", line_count)
        assert min(row[4:]) >= 1
        assert list(row[4:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    values = defaultdict(list)
    orders_query = "SELECT country, list(unit_price), sum(amount)::DOUBLE FROM sales GROUP BY country, invoice_no"
    for country, prices, value in run_exact_query(orders_query, data_dir):
        values[country, "unit_price"] += prices
        values[country, "order_value"].append(value)
        values[country, "order_lines"].append(len(prices))
    rows = estimates.approx_order_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(values)
    for country, measure, percentile, n, value in rows:
        group = values[country, measure]
        assert n == len(group) and value in group
        assert 100 * sum(other < value for other in group) <= (percentile + 1) * n
        assert 100 * sum(other <= value for other in group) >= (percentile - 1) * n


def test_bestsellers_include_all_heavy_hitters_and_exclude_low_volume_products(
    spark, data_dir
):
    units, monthly_totals = Counter(), Counter()
    for month, code, quantity in run_exact_query(
        "SELECT sale_month, stock_code, quantity FROM sales", data_dir
    ):
        units[month, code] += quantity
        monthly_totals[month] += quantity
    bestsellers = {
        row[:2]: row for row in estimates.approx_bestsellers(spark, data_dir).collect()
    }
    assert {
        key
        for key, units_sold in units.items()
        if units_sold >= 0.005 * monthly_totals[key[0]]
    } <= set(bestsellers)
    for (month, code), row in bestsellers.items():
        assert units[month, code] >= 0.004 * monthly_totals[month]
        assert row.month_quantity == monthly_totals[month]
        assert row.estimated_quantity == pytest.approx(
            units[month, code], abs=0.001 * monthly_totals[month]
        )
