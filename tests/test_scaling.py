"""Tests that shuffles and task sizes stay small as tables grow. All test data is synthetic."""

import re
import tracemalloc
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse import session
from tallyhouse.operators import baskets, kernels, sieve
from tallyhouse.plans import gold, objects, silver
from tallyhouse.queries import kpis
from tallyhouse.queries.lines import reusable_sales
from tallyhouse.sources.layers import Layer
from tallyhouse.streaming.batches import run_available_now, table_stream
from tallyhouse.streaming.sales import (
    maintain_daily_revenue,
    maintain_silver,
    maintain_top_products,
)
from tests.builders import SALT, make_line, make_raw_df, table


@pytest.fixture
def written(monkeypatch, capsys):
    """Capture the output path and physical plan of each Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **options):
        capsys.readouterr()
        writer._df.explain("formatted")
        plans.append((path, capsys.readouterr().out))
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def find_shuffles(write_plans, path_filter=""):
    """Return the columns and partitioning of each shuffle in writes whose path contains `path_filter`."""
    pattern = r"(?m)^\(\d+\) Exchange\n(.*\n.*)"
    return [
        shuffle
        for path, plan in write_plans
        if path_filter in path
        for shuffle in re.findall(pattern, plan)
    ]


def test_nearest_centroid_search_does_not_copy_entire_batch():
    values = np.tile(np.eye(2, 256, dtype=np.float32), (10_000, 1))
    vectors = pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, 256, dtype=np.int32), values.ravel()
    )
    centroids = pa.table(
        {"cluster": pa.array([0, 1], pa.int32()), "centre": np.eye(2, 256).tolist()}
    )
    kernels.find_nearest_centroids(vectors[:2], centroids, 1)
    tracemalloc.start()
    nearest = kernels.find_nearest_centroids(vectors, centroids, 1)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert nearest.field("clusters").to_pylist() == [[0], [1]] * 10_000
    assert peak_bytes < values.nbytes / 2


def test_arrow_batch_size_is_bounded_for_embeddings(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch([[batch.nbytes]], ["size"])

    vectors_df = spark.range(0, 4000, 1, 1).select(
        F.array_repeat(F.col("id").cast("float"), 1536).alias("embedding")
    )
    assert (
        max(
            row.size
            for row in vectors_df.mapInArrow(get_batch_sizes, "size bigint").collect()
        )
        < 5_000_000
    )


@pytest.fixture
def landed(spark, folder):
    make_raw_df(spark, [make_line(), make_line(stockcode=501)]).write.parquet(
        f"{folder}/landed"
    )
    return table_stream(spark, f"{folder}/landed", "invoice_lines")


def test_streaming_silver_write_does_not_reshuffle(landed, folder, written):
    run_available_now(
        maintain_silver(landed, f"{folder}/silver", SALT, f"{folder}/checkpoint")
    )
    assert silver.read_silver(landed.sparkSession, f"{folder}/silver").count() == 2
    assert find_shuffles(written, f"{folder}/silver") == []


def test_skew_join_threshold_matches_typical_partition_size(spark):
    assert (
        session.configure(spark).conf.get(
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
        )
        == "64m"
    )


def test_streaming_top_products_does_not_shuffle_customer_hashes_for_new_invoices(
    landed, folder, written
):
    run_available_now(
        maintain_top_products(
            landed, f"{folder}/silver", folder, SALT, f"{folder}/checkpoint"
        )
    )
    assert find_shuffles(written) and not any(
        "customer_id_hash" in shuffle for shuffle in find_shuffles(written, folder)
    )


def test_publish_gold_builds_silver_with_one_shuffle(spark, odd_dir, written):
    kpis.publish_gold(spark, odd_dir)
    assert [
        "rangepartitioning(invoice_date" in shuffle
        for shuffle in find_shuffles(written, "/silver/")
    ] == [True]


def test_on_time_write_reuses_deduplication_partitioning(landed, folder, written):
    run_available_now(
        maintain_daily_revenue(landed, folder, SALT, f"{folder}/checkpoint")
    )
    assert any(
        "rangepartitioning(invoice_date" in shuffle
        for shuffle in find_shuffles(written)
    )
    assert find_shuffles(written, f"{folder}/on_time") == []


def test_cooccurrence_partitions_scale_with_item_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(baskets, "ITEMS_PER_TASK", 1, raising=False)
    items_df = table(
        spark,
        [(str(n), product) for n in range(6) for product in (1, 2)],
        "basket string, product bigint",
    )
    pairs_df = baskets.count_cooccurrences(items_df, 5)
    pairs_df.explain()
    assert re.search(
        r"hashpartitioning\(product#\d+L, salt#\d+L, 12\)", capsys.readouterr().out
    )
    assert [pair.shared for pair in pairs_df.collect()] == [6]


def test_scan_partitions_scale_with_input_size_regardless_of_core_count(
    spark, folder, setting
):
    setting("spark.sql.files.minPartitionNum", "1")
    pq.write_table(
        pa.table({"value": np.random.default_rng(1).random(5_000_000)}),
        f"{folder}/values.parquet",
    )
    assert session.configure(spark).read.parquet(folder).rdd.getNumPartitions() == 3


def test_reusable_sales_colocates_invoice_lines(spark, odd_dir, written):
    reusable_sales(spark, odd_dir, "invoice_no", "stock_code")
    assert [
        "rangepartitioning(invoice_date" in shuffle
        for shuffle in find_shuffles(written)
    ] == [True]


def test_bloom_filter_has_bounded_size_and_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 64)
    df = spark.range(10_000)
    key_hash = F.xxhash64("id")
    bloom_filter = sieve.build_bloom_filter(df.filter("id < 250"), key_hash)
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in sieve.split_by_bloom_filter(df, key_hash, bloom_filter)
    )
    assert bloom_filter.count() <= 64
    assert set(range(250)) <= set(candidate_ids) and len(candidate_ids) < 400
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
