"""Tests that fitted sampling rates meet their targets. Both languages and all texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing, queries
from tests.llm.samples import make_df, random_text, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"
FOREIGN_SYLLABLES = "thw skr yx vj zh qu".split()


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (random_text(2000, 1), "south"),
        (random_text(2000, 2, FOREIGN_SYLLABLES), "north"),
    ]
    rows += [(None, "east"), ("text", None), ("text", "west")]
    return mixing.fit_domain_classifier(
        make_df(spark, rows, "text string, domain string"), ["south", "north", "east"]
    )


@pytest.fixture(scope="module")
def docs(spark):
    texts = [random_text(20 + seed % 50, seed) for seed in range(600)] + [
        random_text(40, seed, FOREIGN_SYLLABLES) for seed in range(250)
    ]
    texts += [
        f"{random_text(2, seed)} {random_text(2, seed, FOREIGN_SYLLABLES)}"
        for seed in range(60)
    ] + [None, "", "k", "ka " * 9000]
    rows = [
        (doc_id, text, ["big", "big", "big", "small", None][doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    return with_clashing_columns(
        make_df(spark, [*rows, rows[0]], SCHEMA), "rate", "copies", "row", "n_tokens"
    )


def test_expected_tokens_meet_domain_and_source_targets(docs, classifier):
    assert classifier.domains == ("south", "north")
    mixture = mixing.fit_mixture(
        docs,
        classifier,
        {"south": 1, "north": 1, "east": 7},
        {"big": 2, "small": 1, None: 1},
    )
    rates_pdf = mixing.with_sampling_rates(docs, mixture).toPandas()
    token_share = rates_pdf.rate * rates_pdf.n_tokens / rates_pdf.n_tokens.sum()
    posteriors = np.stack(rates_pdf.posteriors)
    assert mixture.converged and rates_pdf.rate.between(0, 4).all()
    assert token_share @ posteriors == pytest.approx([0.5, 0.5], abs=1e-3)
    assert token_share.groupby(rates_pdf.source).sum().tolist() == pytest.approx(
        [0.5, 0.25], abs=1e-3
    )
    assert (posteriors[rates_pdf.doc_id < 600, 0] > 0.99).all() and (
        abs(posteriors[:, 0] - 0.5) < 0.4
    ).sum() > 5
    assert (posteriors[rates_pdf.n_tokens == 0] == 0.5).all()
    assert (abs(rates_pdf.copies - rates_pdf.rate) < 1).all()
    assert rates_pdf.copies.sum() == pytest.approx(rates_pdf.rate.sum(), rel=0.05)

    sampled_df = mixing.sample_mixture(docs.repartition(3), mixture)
    assert sampled_df.columns == docs.columns and sampled_df.first().rate == "extra"
    assert sorted(row.doc_id for row in sampled_df.collect()) == sorted(
        rates_pdf.doc_id.repeat(rates_pdf.copies)
    )


def test_rates_stay_within_bounds_when_target_is_zero(docs, classifier):
    mixture = mixing.fit_mixture(
        docs, classifier, {"south": 0, "north": 1}, volume=0.2, tolerance=1e-3
    )
    rates_pdf = mixing.with_sampling_rates(docs, mixture).toPandas()
    assert (
        rates_pdf.rate.min() >= 0
        and rates_pdf.rate[rates_pdf.doc_id < 600].max() < 0.01
    )
    assert (rates_pdf.rate * rates_pdf.n_tokens).sum() == pytest.approx(
        0.2 * rates_pdf.n_tokens.sum(), rel=0.01
    )


def test_reports_non_convergence_when_target_exceeds_max_rate(docs, classifier):
    mixture = mixing.fit_mixture(
        docs, classifier, {"south": 1, "north": 9}, max_rate=2, max_steps=8
    )
    assert not mixture.converged and mixture.expected[1] < mixture.targets[1]
    assert mixing.with_sampling_rates(docs, mixture).agg(F.max("rate")).first()[0] == 2


def test_upsamples_rare_domain_to_target(spark, classifier):
    texts = [random_text(40, seed) for seed in range(98)] + [
        random_text(40, seed, FOREIGN_SYLLABLES) for seed in range(2)
    ]
    docs = make_df(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)], SCHEMA
    )
    mixture = mixing.fit_mixture(docs, classifier, {"south": 1, "north": 1})
    rates_pdf = mixing.with_sampling_rates(docs, mixture).toPandas()
    assert rates_pdf.rate[rates_pdf.doc_id >= 98].tolist() == pytest.approx(
        [25, 25], rel=1e-3
    )
    assert mixture.converged


def test_infeasible_target_does_not_inflate_token_count(spark, classifier):
    texts = [random_text(400, seed) for seed in range(20)] + ["k"] * 10
    docs = make_df(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)], SCHEMA
    )
    mixture = mixing.fit_mixture(docs, classifier, {"south": 1, "north": 9})
    rates_pdf = mixing.with_sampling_rates(docs, mixture).toPandas()
    assert not mixture.converged and mixture.expected[1] == pytest.approx(
        0.5 * rates_pdf.n_tokens.sum(), rel=0.01
    )
    assert (rates_pdf.rate * rates_pdf.n_tokens).sum() == pytest.approx(
        rates_pdf.n_tokens.sum()
    )


def test_small_and_null_sources_get_separate_weights(spark):
    docs = make_df(spark, zip(["a"] * 9 + ["b"] * 4 + ["c", None]), "source string")
    assert dict(mixing.tempered_source_weights(docs).collect()) == {
        "a": 3.0,
        "b": 2.0,
        "c": 1.0,
        None: 1.0,
    }


def test_hundreds_of_equal_sources_get_equal_shares(spark, classifier):
    texts = (
        random_text(30, 1),
        random_text(30, 2),
        random_text(30, 3, FOREIGN_SYLLABLES),
    )
    docs = make_df(
        spark,
        [(doc_id, texts[doc_id % 3], f"site{doc_id // 3:03}") for doc_id in range(900)],
        SCHEMA,
    )
    mixture = mixing.fit_mixture(
        docs, classifier, {"south": 1, "north": 1}, mixing.tempered_source_weights(docs)
    )
    mean_rates = (
        mixing.with_sampling_rates(docs, mixture)
        .toPandas()
        .groupby("source")
        .rate.mean()
    )
    assert (mean_rates.min(), mean_rates.max()) == pytest.approx((1, 1), abs=1e-3)
    assert mixture.converged and len(mean_rates) == 300


def test_sources_below_tolerance_are_tempered_without_broadcast_join(
    spark, classifier, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    sizes = np.tile([1, 4], 1000)
    text = random_text(30, 1)
    sources = [
        f"site{i:04}" if i else None
        for i, size in enumerate(sizes)
        for _ in range(size)
    ]
    docs = make_df(
        spark, [(doc_id, text, source) for doc_id, source in enumerate(sources)], SCHEMA
    )
    mixture = mixing.fit_mixture(
        docs,
        classifier,
        {"south": 1},
        mixing.tempered_source_weights(docs),
        tolerance=1e-3,
    )
    rate_sums = (
        mixing.with_sampling_rates(docs, mixture)
        .toPandas()
        .fillna({"source": ""})
        .groupby("source")
        .rate.sum()
    )
    assert mixture.converged
    assert rate_sums.to_numpy() / len(sources) == pytest.approx(
        sizes**0.5 / (sizes**0.5).sum(), rel=2e-3
    )


def test_unlisted_sources_share_one_weight(docs, classifier):
    mixture = mixing.fit_mixture(
        docs, classifier, {"south": 3, "north": 1}, {"small": 1, None: 3}
    )
    rates_pdf = mixing.with_sampling_rates(docs, mixture).toPandas()
    token_share = rates_pdf.rate * rates_pdf.n_tokens / rates_pdf.n_tokens.sum()
    assert token_share.groupby(
        rates_pdf.source == "small"
    ).sum().tolist() == pytest.approx([0.75, 0.25], abs=1e-3)


def test_empty_tables(spark, docs):
    untrained_classifier = mixing.fit_domain_classifier(
        make_df(spark, [], "text string, domain string"), ["south"]
    )
    empty_df = make_df(spark, [], SCHEMA)
    assert (
        mixing.sample_mixture(
            empty_df, mixing.fit_mixture(empty_df, untrained_classifier, {"south": 1})
        ).collect()
        == []
    )
    assert (
        mixing.sample_mixture(
            docs, mixing.fit_mixture(docs, untrained_classifier, {"south": 1})
        ).count()
        == docs.count()
    )


def test_sample_corpus_meets_language_targets(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir, "documents")
    rates = queries.mixing_rates(spark, small_dir).join(docs, "doc_id")
    rates = rates.select("lang", "n_tokens", "rate", "targets_met").toPandas()
    language_shares = (rates.rate * rates.n_tokens).groupby(
        rates.lang
    ).sum() / rates.n_tokens.sum()
    assert rates.targets_met.all() and language_shares.to_dict() == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.02
    )
