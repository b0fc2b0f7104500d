"""Tests that evaluate the trained models on held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import recommend, segments
from tallyhouse.queries.lines import clean_sales
from tallyhouse.session import materialize
from tallyhouse.sources.tables import read_table
from tests.builders import table


@pytest.fixture(scope="module")
def sales(spark, small_dir):
    return materialize(clean_sales(spark, small_dir))


@pytest.fixture(scope="module")
def cutoff(sales):
    return sales.agg(F.max("sale_date")).first()[0] - timedelta(days=90)


def overwrite_after_date(sales, cutoff_date, column, value):
    """Set `column` to `value` for sales after `cutoff_date`, leaving other rows unchanged."""
    return sales.withColumn(
        column, F.when(F.col("sale_date") > cutoff_date, value).otherwise(F.col(column))
    )


def test_segments_are_compact_ordered_by_spend_and_deterministic(sales, folder):
    segments_pdf = (
        segments.segment_accounts(sales, folder)
        .rows.orderBy("customer_id_hash")
        .toPandas()
    )
    log_rfm = np.log1p(segments_pdf[list(segments.RFM_COLUMNS)].to_numpy())
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = segments_pdf.segment.to_numpy() - 1
    distances = np.array(
        [
            ((features - features[labels == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.95
    assert distances[labels, np.arange(len(labels))].sum() <= 0.4 * (features**2).sum()
    assert segments_pdf.groupby("segment").monetary.mean().is_monotonic_decreasing
    refit_df = segments.segment_accounts(sales.repartition(3), folder).rows
    assert refit_df.orderBy("customer_id_hash").toPandas().equals(segments_pdf)


def test_recommendations_exclude_past_purchases_and_meet_popularity_baseline(
    sales, cutoff, folder
):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for account, code, sale_date in sales.select(
        "customer_id_hash", "stock_code", "sale_date"
    ).collect():
        (train_items if sale_date <= cutoff else holdout_items)[account].add(code)
    buyer_counts = Counter(code for codes in train_items.values() for code in codes)
    popular_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    result = recommend.recommend_products(sales, folder)
    recommendations = defaultdict(list)
    for row in sorted(result.rows.collect()):
        recommendations[row.customer_id_hash].append(row)

    hits = baseline_hits = 0
    assert set(recommendations) == set(train_items)
    for account, rows in recommendations.items():
        codes = {row.stock_code for row in rows}
        assert len(rows) == len(codes - train_items[account]) == 10
        assert all(
            previous.score >= current.score for previous, current in zip(rows, rows[1:])
        )
        hits += len(codes & holdout_items[account])
        baseline_hits += len(
            holdout_items[account]
            & set(
                [code for code in popular_codes if code not in train_items[account]][
                    :10
                ]
            )
        )
    assert result.quality == {"hits": hits, "baseline_hits": baseline_hits}
    assert hits >= baseline_hits


def test_reports_non_convergence_at_max_passes(sales, folder, caplog):
    assert not segments.segment_accounts(sales, folder, max_passes=1).quality[
        "converged"
    ]
    assert "had not settled" in caplog.text
