"""Tests that encoding and decoding match the sentencepiece library. All texts are synthetic."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.pieces import (
    PieceCodec,
    decode_ids,
    encode_texts,
    merge_symbols,
    read_model,
)
from tests.llm.samples import make_df, random_text, read_rows, with_clashing_columns


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_model(), add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(read_model())


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"ab": 1, "cd": 3, "abc": 2, "abcd": 9}) == ["abcd"]
    assert merge_symbols("", {}) == []


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \t\r\n▁the.;)é<s>/0"), max_size=4))
def test_batch_encode_and_decode_match_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        library.decode(library.encode(text)) for text in texts
    ]


def test_decoding_random_ids_matches_sentencepiece(codec, library):
    rng = random.Random(0)
    id_pool = [
        0,
        1,
        2,
        28705,
        259,
        272,
        35,
        198,
        172,
        229,
        133,
        175,
        243,
        *range(3, 32000, 4001),
    ]
    sequences = [rng.choices(id_pool, k=rng.randint(1, 7)) for _ in range(3000)]
    assert codec.decode(pa.array(sequences)).to_pylist() == library.decode(sequences)


def test_encode_raises_on_incorrect_merge():
    broken_codec = PieceCodec(read_model())
    del broken_codec.cost["▁the"]
    with pytest.raises(ValueError, match="disagrees"):
        broken_codec.encode(pa.array(["fine", "not the first text"]))


def test_edge_case_rows_round_trip(spark, library):
    texts = [None, "", " ", " " * 77, "  two  spaces ", "<s></s><unk>", "🙂\0梦\r\n"]
    texts += ["a" * 30_000, random_text(100_000, 1)]
    rows = [*enumerate(texts), (1, "")]
    encoded_df = encode_texts(
        with_clashing_columns(make_df(spark, rows), "ids", "decoded")
    )
    actual = decode_ids(encoded_df).collect()
    assert sorted(row.doc_id for row in actual) == sorted(doc_id for doc_id, _ in rows)
    for row in actual:
        assert (row.ids, row.decoded, row["odd.name"]) == (
            library.encode(row.text or ""),
            row.text or "",
            "extra",
        )


def test_decodes_null_and_out_of_vocabulary_ids(spark, library):
    ids_df = make_df(spark, [(None,), ([],), ([None, -5, 32000],)], "ids array<int>")
    assert [row.decoded for row in decode_ids(ids_df).collect()] == [
        "",
        "",
        library.decode([0, 0, 0]),
    ]


def test_empty_table(spark):
    assert decode_ids(encode_texts(make_df(spark, []))).collect() == []


def test_sample_corpus(spark, small_dir, library):
    expected = []
    for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text"):
        ids = library.encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        map(tuple, queries.tokenizer_round_trips(spark, small_dir).collect())
    ) == sorted(expected)
