"""Tests for suffix sorting and substring deduplication against brute-force window counts. All texts are synthetic."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.repeats import remove_duplicate_substrings
from tallyhouse.llm.suffix_sort import HASH_BASES, build_suffix_array
from tests.llm.samples import make_df, random_text, read_rows, with_clashing_columns


def reference_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        duplicate_mask = np.zeros(len(text), bool)
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            duplicate_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~duplicate_mask].tobytes()


def assert_removal_matches_reference(spark, rows, length, **options):
    actual = remove_duplicate_substrings(
        make_df(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(rows, length))


@pytest.mark.parametrize(
    "bases", [HASH_BASES, (1, *HASH_BASES)], ids=["good base", "colliding base first"]
)
def test_suffix_array_sorts_each_group_and_returns_lcp_lengths(bases):
    rng, depth = np.random.default_rng(0), 12
    data = rng.integers(0, 2, 3000).astype(np.uint8)
    group_sizes = np.array([1, 2, 3, 17, 64, 1, 1500, 333])
    suffixes = rng.permutation(len(data) - depth)[: group_sizes.sum()]
    suffix_array, lcp = build_suffix_array(data, suffixes, group_sizes, depth, bases)
    for input_group, sorted_group, group_lcp in zip(
        *(
            np.split(values, group_sizes.cumsum()[:-1])
            for values in (suffixes, suffix_array, lcp)
        )
    ):
        windows = [bytes(data[start : start + depth]) for start in sorted_group]
        assert sorted(input_group) == sorted(sorted_group) and windows == sorted(
            windows
        )
        expected_lcp = [
            max(n for n in range(depth + 1) if a[:n] == b[:n])
            for a, b in zip(windows, windows[1:])
        ]
        assert group_lcp.tolist() == [0, *expected_lcp]


def test_hash_collision_raises_instead_of_matching():
    with pytest.raises(ArithmeticError):
        build_suffix_array(
            np.frombuffer(b"abba", np.uint8),
            np.array([0, 2]),
            np.array([2]),
            2,
            bases=[1],
        )


def test_edge_case_rows_with_200_byte_window(spark):
    passage = random_text(80, 1)
    boundary_text = random_text(60, 2)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "xy" * 5000,
        "\0" * 450,
    ]
    texts += [
        f"{random_text(50, 3)} {passage} {random_text(50, 4)}",
        f"{passage}|{random_text(90, 5)}|{passage}",
    ]
    texts.append(random_text(40_000, 6) + passage)
    texts += [
        f"<{boundary_text[:199]}>",
        f"[{boundary_text[:199]}]",
        f"<{boundary_text[5:205]}>",
        f"[{boundary_text[5:205]}]",
    ]
    texts += [random_text(70, 7)[:150], random_text(70, 7)[150:], random_text(70, 7)]
    duplicate_or_null_id_rows = [(50, random_text(60, 8))] * 2 + [
        (51, random_text(60, 9)),
        (51, random_text(60, 10)),
        (None, random_text(60, 11) + passage),
    ]
    assert_removal_matches_reference(
        spark, [*enumerate(texts), *duplicate_or_null_id_rows], 200
    )


@pytest.mark.parametrize("length", [1, 9, 25])
def test_splitting_oversized_shards_preserves_matches(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aab", k=rng.randint(0, 300))) for _ in range(60)]
    texts += [
        f"{random_text(6, seed)} a line that a third of all documents share {random_text(6, -seed)}"
        for seed in range(30)
    ]
    assert_removal_matches_reference(
        spark, list(enumerate(texts)), length, shard_size=3
    )


def test_drops_partial_utf8_characters_from_text_and_preserves_other_columns(spark):
    docs = make_df(spark, [(1, "one é0123456789ü two"), (2, "six ĩ0123456789ä ten")])
    deduped_df = remove_duplicate_substrings(
        with_clashing_columns(docs, "id", "bytes", "runs", "kept", "anchor"), 10
    ).orderBy("doc_id")
    assert [row.kept_text for row in deduped_df.collect()] == ["one  two", "six  ten"]
    assert (
        deduped_df.first().kept == b"one \xc3\xbc two"
        and deduped_df.first()["runs"] == deduped_df.first()["odd.name"] == "extra"
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).collect() == []


def test_sample_corpus(spark, tiny_dir):
    rows = read_rows(tiny_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, reference_remove_repeats(rows, 200)
        )
    ]
    assert sorted(
        map(tuple, queries.duplicate_passages(spark, tiny_dir).collect())
    ) == sorted(expected)
