"""Tests that streaming jobs match the batch results, even after a mid-batch crash."""

from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyhouse.plans.silver import read_silver
from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.streaming import exports, index, quality, sales
from tallyhouse.streaming.batches import run_available_now, table_stream
from tests.builders import SALT, arrow_table, make_line, make_dirty_lines, table

LINES = make_dirty_lines(200, seed=4)


@pytest.fixture
def play(spark, tmp_path, monkeypatch):
    """Run a job on two batches, crashing the second right after `step_name` in `module` and then resuming."""

    def run(job, table_name, batches, module, step_name):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        original_step = getattr(module, step_name)

        def crash_after_step(*args):
            original_step(*args)
            raise OSError("made-up crash")

        def process_available_files():
            run_available_now(
                job(
                    table_stream(
                        spark, str(landing_dir), table_name, files_per_batch=1
                    ),
                    checkpoint=f"{tmp_path}/progress",
                )
            )

        pq.write_table(
            arrow_table(batches[0], INPUT_TABLES[table_name]),
            landing_dir / "first.parquet",
        )
        process_available_files()
        pq.write_table(
            arrow_table(batches[1], INPUT_TABLES[table_name]),
            landing_dir / "second.parquet",
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(module, step_name, crash_after_step)
            process_available_files()
        process_available_files()

    return run


def test_top_products_excludes_superseded_lines_and_retains_earlier_sales(
    spark, play, folder
):
    first_batch = [
        make_line(stockcode=code, quantity=code, description="Zzz")
        for code in (1, 2, 3)
    ]
    second_batch = [
        make_line(stockcode=1, quantity=4, invoicedate="2024-02-01 00:00:00"),
        make_line(stockcode=3, quantity=3, unitprice=9),
    ]
    job = partial(
        sales.maintain_top_products,
        silver=f"{folder}/silver",
        place=folder,
        salt=SALT,
        k=2,
    )
    play(job, "invoice_lines", [first_batch, second_batch], sales, "merge_delivery")
    assert sales.read_top_products(spark, folder).collect() == [
        (1, "1", "Zzz", 5, 12.5),
        (2, "3", "Mug", 3, 27),
    ]


def test_top_products_handles_first_batch_with_no_valid_lines(spark, play, folder):
    job = partial(
        sales.maintain_top_products, silver=f"{folder}/silver", place=folder, salt=SALT
    )
    play(
        job,
        "invoice_lines",
        [[make_line(quantity=0)], [make_line()]],
        sales,
        "update_product_totals",
    )
    assert sales.read_top_products(spark, folder).collect() == [(1, "500", "Mug", 2, 5)]


def test_daily_revenue_quarantines_late_lines_and_applies_country_updates(
    spark, play, folder
):
    cutoff_date = date(2024, 1, 12)
    late_date = date(2024, 1, 13)
    first_batch = [
        make_line(),
        make_line(invoiceno=2, country="Chad", export_date=late_date),
    ]
    second_batch = [make_line(unitprice=3, country="Peru", export_date=cutoff_date)]
    second_batch += [make_line(unitprice=99, country="Peru", export_date=late_date)] * 2
    job = partial(sales.maintain_daily_revenue, place=folder, salt=SALT)
    play(job, "invoice_lines", [first_batch, second_batch], sales, "merge_lines")
    daily_revenue = sorted(sales.read_daily_revenue(spark, folder).collect())
    assert daily_revenue == [
        (date(2024, 1, 5), "Chad", 0, 0, 1),
        (date(2024, 1, 5), "Peru", 1, 6, 2),
    ]
    assert spark.read.parquet(f"{folder}/late").count() == 3


def test_quality_counts_accumulate_across_batches_and_alert_above_20_percent(
    spark, play, folder
):
    alert_date = date(2024, 1, 7)
    first_batch = [
        make_line(invoiceno="C1", quantity=-1),
        make_line(customerid=None, country="utopia", export_date=alert_date),
    ]
    job = partial(quality.monitor_quality, table=f"{folder}/quality")
    play(
        job, "invoice_lines", [first_batch, [make_line()] * 4], quality, "replace_layer"
    )
    assert sorted(quality.read_quality(spark, f"{folder}/quality").collect()) == [
        (date(2024, 1, 6), 5, 1, 0, 1, 0, 1, False),
        (alert_date, 1, 0, 1, 0, 1, 1, True),
    ]


def test_each_file_is_loaded_exactly_once(spark, play, folder):
    landed_at = datetime(2024, 1, 1)
    content = "InvoiceNo,Country\n1,Peru\n1,Chad\n2"
    first_batch = [("a.csv", landed_at, content), ("empty.csv", landed_at, "")]
    second_batch = [("resent.csv", landed_at, content), first_batch[0]]
    job = partial(
        exports.load_export_files, bronze=f"{folder}/bronze", ledger=f"{folder}/ledger"
    )
    play(job, "export_files", [first_batch, second_batch], exports, "append_once")
    ledger = sorted(exports.read_ledger(spark, f"{folder}/ledger").collect())
    assert ledger == [
        ("a.csv", landed_at, 3, 1, 2),
        ("empty.csv", landed_at, 0, 0, 0),
        ("resent.csv", landed_at, 3, 1, 2),
    ]
    assert spark.read.parquet(f"{folder}/bronze").count() == 6


@pytest.mark.parametrize("indexed", [True, False])
def test_each_question_is_answered_exactly_once(spark, play, folder, indexed):
    chunks = [
        (1, "far", "a.md", [0.0, 1.0]),
        (2, "near", "b.md", [2.0, 0.0]),
        (3, "between", "b.md", [1.0, 1.0]),
    ]
    schema = "id bigint, chunk_id string, source string, embedding array<float>"
    index_df = table(spark, chunks if indexed else [], schema)
    job = partial(
        index.serve_questions, index=index_df, answers=f"{folder}/answers", size=2
    )
    play(
        job,
        "search_questions",
        [[(1, None, [0.0, 0.0])], [(2, None, [1.0, 0.0])]],
        index,
        "append_once",
    )
    expected_answer = (
        (2, "ok", ["near", "between", "far"], ["a.md", "b.md"], 1)
        if indexed
        else (2, "index_empty", [], [], None)
    )
    assert sorted(index.read_answers(spark, f"{folder}/answers").collect()) == [
        (1, "bad_vector", [], [], None),
        expected_answer,
    ]
