"""Tests for RNN gradients and toxicity scoring on held-out texts. The texts and toxic words are synthetic."""

import random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.recurrent import compute_gradients, logits, init_weights
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import make_df, random_text, read_rows, with_clashing_columns

LABELS_SCHEMA = "doc_id long, toxic int"


def sample_text(seed, is_toxic):
    rng = random.Random(seed)
    words = random_text(rng.randint(5, 200), seed).split()
    if is_toxic:
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["zrok", f"vexh{random_text(1, seed)}"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = [(doc_id, sample_text(doc_id, doc_id % 4 == 0)) for doc_id in range(300)] + [
        (300, None),
        (None, "zrok"),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (300, 0),
        (0, 1),
        (None, 0),
        (1, None),
    ]
    return with_clashing_columns(make_df(spark, docs), "toxic", "draw"), make_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def scores(spark, model, texts):
    docs = with_clashing_columns(make_df(spark, enumerate(texts)), "score")
    return [
        row.score for row in score_toxicity(docs, model).orderBy("doc_id").collect()
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([1, 0, 1, 0])
    mask = np.arange(5)[:, None] < [5, 3, 1, 0]
    weight_grads, input_grads = compute_gradients(weights, inputs, mask, labels)
    for values, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            losses, original = [], values[index]
            for delta in (1e-6, -1e-6):
                values[index] = original + delta
                losses.append(
                    np.logaddexp(
                        0, (1 - 2 * labels) * logits(weights, inputs, mask)
                    ).mean()
                )
            values[index] = original
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_classifies_unseen_texts_and_stem_variants(spark, model):
    labels = [i % 2 == 0 for i in range(100)]
    actual = scores(
        spark,
        model,
        [sample_text(1000 + i, is_toxic) for i, is_toxic in enumerate(labels)],
    )
    assert [score >= 0.5 for score in actual] == labels
    assert (
        min(
            scores(
                spark, model, ["ka lo VEXHISSIMO! mi ra te", "ka lo (Zrok) mi ra te"]
            )
        )
        >= 0.5
    )


def test_learns_stem_from_few_texts_with_multiple_variants(spark):
    variants = [
        "zrokan zrokel zrokut",
        "zroki zrokes zrokom",
        "zrokat zroku zrokir",
        "zrokab zroky zrokod",
    ]
    texts = [
        f"{random_text(8, seed)} {words}" for seed, words in enumerate(variants)
    ] + [random_text(60, seed) for seed in range(20)]
    labels = [(doc_id, int(doc_id < len(variants))) for doc_id in range(len(texts))]
    trained_model = fit_toxicity(
        make_df(spark, enumerate(texts)), make_df(spark, labels, LABELS_SCHEMA)
    )
    toxic_score, clean_score = scores(
        spark,
        trained_model,
        [
            f"{random_text(50, 90)} zrokus zrokev zrokip {random_text(50, 91)}",
            random_text(100, 92),
        ],
    )
    assert clean_score < 0.5 <= toxic_score


def test_detects_single_toxic_word_anywhere_in_long_text(spark, model):
    filler = random_text(250_000, 1)
    actual = scores(
        spark,
        model,
        [
            f"{filler} {filler}",
            f"zrok {filler}",
            f"{filler} zrok {filler}",
            f"{filler} {filler} zrok",
        ],
    )
    assert actual[0] < 0.5 <= min(actual[1:])


def test_texts_without_words_are_non_toxic_and_duplicates_score_equally(spark, model):
    actual = scores(spark, model, [None, "", " ?! ", "ka zrok lo", "ka zrok lo"])
    assert (
        0 <= actual[0] < 0.5
        and actual[1:3] == pytest.approx([actual[0]] * 2)
        and actual[3] == pytest.approx(actual[4])
    )


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained_model = fit_toxicity(*(df.repartition(3) for df in labelled))
    assert all(
        np.array_equal(values, model.weights[name])
        for name, values in retrained_model.weights.items()
    )


def test_empty_tables(spark):
    untrained_model = fit_toxicity(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA), passes=1
    )
    assert score_toxicity(make_df(spark, []), untrained_model).collect() == []
    assert max(scores(spark, untrained_model, ["", "zrok", random_text(100, 1)])) < 0.5


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    labels = dict(read_rows(small_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, small_dir).collect()
    assert len(rows) == len(read_rows(small_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean(
            [predicted == is_toxic for predicted, is_toxic in predictions_and_labels]
        )
        >= 0.94
    )
    assert (
        np.mean(
            [predicted for predicted, is_toxic in predictions_and_labels if is_toxic]
        )
        >= 0.6
    )
