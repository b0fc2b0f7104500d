"""Tests that the distributed algorithms match brute-force, single-machine reference implementations."""

import itertools
import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import baskets, components, ranking
from tests.builders import table
from tests.compare import assert_same_rows


@pytest.fixture
def scattered(spark):
    """Return a session that splits even tiny inputs across many tasks and Arrow batches to simulate a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    return session


def test_running_totals_accumulate_across_range_partitions(scattered):
    rng = random.Random(1)
    rows = [(key, rng.randrange(4)) for key in range(300)]
    totals_df = ranking.running_totals(
        table(scattered, rows, "key int, n int"), [F.desc("n"), "key"], sum=F.col("n")
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_sums = list(itertools.accumulate(n for _, n in sorted_rows))
    expected = [
        (key, running_sum, running_sums[-1])
        for (key, _), running_sum in zip(sorted_rows, running_sums)
    ]
    assert_same_rows(totals_df.select("key", "sum", "all_sum").collect(), expected)


def test_count_smaller_values_gives_ties_the_same_rank(scattered):
    rng = random.Random(2)
    rows = [
        {"b": rng.choice([0, 0, 0, 1, 5]), "a": rng.randrange(60)} for _ in range(200)
    ]
    expected = {
        (column, row[column], sum(other[column] < row[column] for other in rows), 200)
        for row in rows
        for column in row
    }
    assert_same_rows(
        ranking.count_smaller_values(table(scattered, rows, "b int, a int")).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("min_shared", "min_fraction", "slice_size", "baskets_per_salt"),
    [(5, 0.0, 1024, 1000), (4, 0.0, 8, 12), (3, 0.25, 5, 1000), (1, 0.0, 8, 1000)],
)
def test_cooccurrence_counts_are_exact_with_slicing_salting_and_deferral(
    scattered, min_shared, min_fraction, slice_size, baskets_per_salt
):
    rng = random.Random(3)
    product_ids = [-(2**63), 2**63 - 1, *range(1, 120)]
    sizes = [121, 90, 60, 60, 40, 30, *[rng.randrange(1, 12) for _ in range(80)]]
    basket_items = [sorted({0, *rng.sample(product_ids, size)}) for size in sizes]
    support = Counter(itertools.chain(*basket_items))
    pair_counts = Counter(
        pair for basket in basket_items for pair in itertools.combinations(basket, 2)
    )
    expected = [
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count
        >= max(min_shared, min_fraction * support[a], min_fraction * support[b])
    ]
    rows = [
        (str(basket_id), product)
        for basket_id, basket in enumerate(basket_items)
        for product in basket
    ]
    items_df = table(scattered, rows, "basket string, product bigint")
    actual = baskets.count_cooccurrences(
        items_df, min_shared, min_fraction, slice_size, baskets_per_salt
    ).collect()
    assert_same_rows(
        [(a, b, n, x, y) if a < b else (b, a, n, y, x) for a, b, n, x, y in actual],
        expected,
    )


@pytest.mark.parametrize("edges_per_task", [8, 1000])
def test_connected_components_handle_long_chains_and_large_stars(
    scattered, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_STRETCH", edges_per_task)
    rng = random.Random(4)
    nodes = [str(node_id) for node_id in rng.sample(range(1000), 130)]
    chain = nodes[:64]
    star = nodes[64:128]
    pair = nodes[128:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        tuple(pair),
        tuple(pair[::-1]),
    ]
    roots_df = components.find_connected_components(
        table(scattered, edges, "a string, b string"), "a", "b"
    )
    expected = [
        (node, min(group))
        for group in (chain, star, pair)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(roots_df.collect(), expected)


def reference_price_outliers(prices):
    """Return a mapping of each outlier price to the iteration that flagged it, and the mean of the inliers."""
    outliers = {}
    for iteration in itertools.count(1):
        inliers = [price for price in prices if price not in outliers]
        mean = statistics.fmean(inliers)
        threshold = (
            3 * statistics.stdev(inliers) + 0.01 if len(inliers) > 1 else float("inf")
        )
        new_outliers = {
            price: iteration for price in inliers if abs(price - mean) > threshold
        }
        if not new_outliers:
            return outliers, mean
        outliers.update(new_outliers)


def reference_regimes(series, total_sse=None):
    def compute_sse(values):
        return sum(
            (value - Fraction(sum(values), len(values))) ** 2 for value in values
        )

    total_sse = compute_sse(series) if total_sse is None else total_sse
    candidates = [
        (compute_sse(series[:split]) + compute_sse(series[split:]), split)
        for split in range(3, len(series) - 2)
    ]
    if not candidates or compute_sse(series) - min(candidates)[0] <= total_sse / 20:
        return [series]
    split = min(candidates)[1]
    return reference_regimes(series[:split], total_sse) + reference_regimes(
        series[split:], total_sse
    )
