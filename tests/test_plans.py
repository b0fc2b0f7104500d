"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from tallyhouse.plans import silver
from tallyhouse.queries import accounts, estimates, kpis, quality
from tallyhouse.queries.trends import top_products_per_month


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def test_revenue_prunes_columns_pushes_down_filters_and_avoids_sorts(
    spark, tiny_dir, plan
):
    plan_text = plan(kpis.total_revenue(spark, tiny_dir))
    assert not re.search(r"ReadSchema.*(description|revenue|export_date)", plan_text)
    assert re.search(
        r"PushedFilters.*IsNotNull\(stockcode\).*StringStartsWith\(invoiceno,C\)",
        plan_text,
    )
    assert (
        count_plan_nodes(plan_text, "Sort"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (0, 2)


def test_fields_are_parsed_once_without_python_udfs(spark, tiny_dir, plan):
    plan_text = plan(kpis.monthly_sales(spark, tiny_dir))
    assert plan_text.count("try_cast(trim(invoicedate") == 1
    assert "Python" not in plan_text


def test_rankings_apply_limit_before_shuffle(spark, tiny_dir, plan):
    assert (
        count_plan_nodes(
            plan(kpis.top_products(spark, tiny_dir)), "TakeOrderedAndProject"
        )
        == 1
    )
    assert (
        count_plan_nodes(
            plan(accounts.most_active_accounts(spark, tiny_dir)), "WindowGroupLimit"
        )
        == 2
    )


def test_all_fields_are_profiled_in_one_scan(spark, tiny_dir, plan):
    assert (
        count_plan_nodes(plan(quality.null_profile(spark, tiny_dir)), "Scan parquet")
        == 1
    )


def test_monthly_top_products_filter_by_date_before_parsing_and_deduplication(
    spark, tiny_dir, plan
):
    plan_text = plan(top_products_per_month(spark, tiny_dir))
    assert count_plan_nodes(plan_text, "Scan parquet") == 1
    assert re.search(
        r"\(2\) Filter\n.*\n.*trim\(invoicedate\S*, None\) >= \d{4}-\d\d", plan_text
    )


def test_bestsellers_use_no_python_udfs(spark, tiny_dir, plan, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.estimates.materialize", lambda df: df)
    assert not re.search(
        "Python|Arrow|Pandas", plan(estimates.approx_bestsellers(spark, tiny_dir))
    )


def test_shuffle_count_is_independent_of_table_size(spark, tiny_dir, small_dir, plan):
    assert [
        count_plan_nodes(plan(kpis.total_revenue(spark, data_dir)), "Exchange")
        for data_dir in (tiny_dir, small_dir)
    ] == [2, 2]
