"""Per-stage and end-to-end tests for the corpus pipeline. The added documents are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.pieces import decode_ids
from tests.llm.samples import make_df, random_text, read_rows, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = random_text(60, 1)
TEXTS = [
    None,
    "",
    random_text(50, 2),
    random_text(50, 2),
    f"{random_text(30, 3)}:{PASSAGE}",
    f"{PASSAGE};{random_text(30, 4)}",
]
TEXTS.append(random_text(50_000, 5))
ROWS = [
    (doc_id, text, None, None, text and len(text) or None)
    for doc_id, text in enumerate(TEXTS)
]
EDGE_CASE_ROWS = [*ROWS, ROWS[2], (None, "no id", "en", "web", 5)]


@pytest.fixture(scope="module")
def docs(spark):
    column_names = "row", "score", "kept", "spans", "rate", "copies", "ids"
    return with_clashing_columns(make_df(spark, EDGE_CASE_ROWS, SCHEMA), *column_names)


def apply_stage(name, docs, data_dir):
    result_df = STAGES[name](docs.sparkSession, docs, data_dir)
    assert result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    assert all(set(row[5:]) <= {"extra"} for row in rows)
    return sorted((row[:5] for row in rows), key=str)


def test_drops_toxic_documents_and_leaves_others_unchanged(spark, docs, small_dir):
    toxic_df = queries.read_corpus_table(spark, small_dir, "labels").filter("toxic = 1")
    toxic_df = queries.read_corpus_table(spark, small_dir, "documents").join(
        toxic_df, "doc_id", "left_semi"
    )
    toxic_df = with_clashing_columns(
        toxic_df.withColumn("doc_id", F.lit(-1).cast("long")), *docs.columns[5:-1]
    )
    retained_rows = apply_stage("toxicity", docs.union(toxic_df), small_dir)
    assert [row for row in retained_rows if row[0] != -1] == sorted(
        EDGE_CASE_ROWS, key=str
    )
    assert len(retained_rows) - len(EDGE_CASE_ROWS) <= 0.2 * toxic_df.count()


def test_near_dedup_keeps_one_document_per_group(docs, tiny_dir):
    assert [row[0] for row in apply_stage("simhash_near_dedup", docs, tiny_dir)] == [
        0,
        2,
        4,
        5,
        6,
        None,
    ]


def test_removes_duplicate_passages_and_updates_n_chars(docs, tiny_dir):
    trimmed_rows = [(4, f"{random_text(30, 3)}:"), (5, f";{random_text(30, 4)}")]
    trimmed_rows = [
        (doc_id, text, None, None, len(text)) for doc_id, text in trimmed_rows
    ]
    expected = [*ROWS[:2], *trimmed_rows, ROWS[6], EDGE_CASE_ROWS[-1]]
    assert apply_stage("suffix_array_dedup", docs, tiny_dir) == expected


def test_mixing_samples_rows_unchanged(docs, tiny_dir):
    sampled_rows = apply_stage("source_mixing", docs, tiny_dir)
    assert sampled_rows and set(sampled_rows) <= set(EDGE_CASE_ROWS)


def test_mixing_warns_on_infeasible_targets(spark, tiny_dir):
    rows = read_rows(tiny_dir, "documents", "doc_id", "text", "lang", "n_chars")
    # With one source per language, the equal source targets conflict with the unequal language targets.
    longest_by_lang = {
        lang: (doc_id, text, lang, lang, n_chars)
        for doc_id, text, lang, n_chars in sorted(rows, key=lambda r: r[3])
    }
    with pytest.warns(RuntimeWarning, match=r"misses its targets: en gets \d+ tokens"):
        assert STAGES["source_mixing"](
            spark, make_df(spark, longest_by_lang.values(), SCHEMA), tiny_dir
        ).count()


def test_every_row_is_encoded(spark, docs, tiny_dir):
    decoded_rows = decode_ids(STAGES["sentencepiece"](spark, docs, tiny_dir)).collect()
    assert [(row.doc_id, row.decoded) for row in decoded_rows] == [
        (row[0], row[1] or "") for row in EDGE_CASE_ROWS
    ]


@pytest.mark.parametrize("name", STAGES)
def test_empty_table(spark, tiny_dir, name):
    assert STAGES[name](spark, make_df(spark, [], SCHEMA), tiny_dir).collect() == []


def test_end_to_end_deduplicates_passages_and_leaves_only_output_on_disk(
    session, tiny_dir, tmp_path
):
    rows = decode_ids(corpus_pipeline.run(session, tiny_dir)).collect()
    assert len(list(tmp_path.iterdir())) == 1
    texts = {row.doc_id: row.decoded.encode() for row in rows}
    windows = [
        text[start : start + 200]
        for text in texts.values()
        for start in range(len(text) - 199)
    ]
    assert len(windows) == len(set(windows))
    assert all(row.n_tokens == len(row.ids) and row.lossless for row in rows)
    assert len(read_rows(tiny_dir, "documents", "doc_id")) / 2 < len(texts) < len(rows)
