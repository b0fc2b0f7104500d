"""Tests that writes round-trip unchanged and leave unrelated files intact."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from tallyhouse.schemas import DOCUMENTS
from tallyhouse.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    shared_folder,
    short_lived_steps,
)
from tallyhouse.sources import files, layers, markdown
from tests.builders import table
from tests.compare import assert_same_rows


def test_markdown_folder_round_trip(spark, folder):
    output_dir = f"{folder}/board pack"
    expected_docs = [
        ("a b%20.md", "\N{BYTE ORDER MARK} x\r\ny\rz\n\n"),
        ("twin.md", "same"),
        ("twin [2].md", "same"),
    ]
    expected_docs.append(("Q1: 5% more é.md", "colon"))
    ignored_docs = [
        ("empty.md", ""),
        ("upper.MD", "x"),
        ("old.md.bak", "x"),
        ("../escape.md", "x"),
        ("", "x"),
    ]
    markdown.write_markdown_folder(
        table(spark, expected_docs + ignored_docs, DOCUMENTS), output_dir
    )
    markdown.write_markdown_folder(
        table(spark, expected_docs, DOCUMENTS), f"{output_dir}/year=2024"
    )
    assert_same_rows(
        markdown.read_markdown_folder(spark, output_dir).collect(), expected_docs
    )
    assert files.list_names(spark, folder) == ["board pack"]


def test_replace_layer_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        layers.replace_layer(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_replace_layer_is_atomic(spark, folder):
    schema = "shelf int, n int"
    layers.replace_layer(table(spark, [(1, 1), (2, 2)], schema), folder, "shelf")
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "1 AS shelf", "if(id < 7, 0, raise_error('made-up failure')) AS n"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        layers.replace_layer(failing_df, folder)
    assert sorted(layers.read_layer(spark, folder, schema).collect()) == [
        (1, 1),
        (2, 2),
    ]
    layers.replace_layer(
        layers.read_layer(spark, folder, schema).filter("n = 2"), folder, "shelf"
    )
    assert layers.read_layer(spark, folder, schema).collect() == [(2, 2)]
    layers.replace_layer(table(spark, [], schema), folder, "shelf")
    assert layers.read_layer(spark, folder, schema).isEmpty()
    layer = layers.Layer.open(spark, folder)
    layer.write(spark.range(1), layer.new_part())
    assert len(layer.superseded_folders()) == 3


def test_stale_writer_cannot_publish(spark, folder):
    stale_layer = layers.Layer.open(spark, folder)
    layers.replace_layer(spark.range(1), folder)
    with pytest.raises(OSError):
        stale_layer.publish([])
    assert layers.read_layer(spark, folder, "id long").count() == 1


def test_latest_record_returns_last_committed_journal_entry(spark, folder):
    assert files.latest_record(spark, f"{folder}/journal") is None
    for number in range(11):
        files.append_record(spark, f"{folder}/journal", {"number": number})
    Path(folder, "journal", "_draft-of-a-crashed-writer").write_text("{")
    assert files.latest_record(spark, f"{folder}/journal")["number"] == 10


def test_materialize_uses_shared_folder_and_cleans_up_only_temporary_results(spark):
    shared_dir = shared_folder(spark)
    assert shared_dir == spark.conf.get(SHARED_FOLDER_SETTING, shared_dir).rstrip("/")
    retained_df = materialize(spark.range(3))
    with short_lived_steps():
        temp_dir_name = Path(materialize(spark.range(3)).inputFiles()[0]).parent.name
        assert files.exists(spark, f"{shared_dir}/{temp_dir_name}")
    assert not files.exists(spark, f"{shared_dir}/{temp_dir_name}")
    assert retained_df.count() == 3
