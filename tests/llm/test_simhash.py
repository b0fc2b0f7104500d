"""Tests that SimHash groups match a brute-force pairwise comparison. All texts are synthetic."""

import re

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from tests.llm.samples import (
    make_df,
    connected_component_ids,
    random_text,
    read_rows,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(bool(words), len(words) - 2))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    return sorted(
        zip(
            ids,
            fingerprints.tolist(),
            connected_component_ids(
                ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
            ),
        )
    )


def test_edge_case_rows_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "one\x0btwo",
        "É é\xa0x\x1cy z",
        "a b c " * 9,
        random_text(70_000, 1),
    ]
    texts += [f"{random_text(900, 2)} {random_text(2, seed)}" for seed in range(20)]
    rows = [*enumerate(texts), (3, "One")]
    docs = with_clashing_columns(
        make_df(spark, rows), "node", "least", "fingerprint", "text_hash"
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in simhash_groups(docs).collect()
    ]
    assert sorted(actual) == reference_groups(rows)


@pytest.mark.parametrize(
    ("distance", "block_size"), [(0, 1024), (3, 1024), (3, 4), (6, 16)]
)
def test_linked_components_match_pairwise_hamming_distance(spark, distance, block_size):
    rng = np.random.default_rng(distance)
    fingerprints = rng.integers(0, 2**64, 20, np.uint64).tolist()
    for _ in range(600):
        flipped_bits = rng.choice(
            64, rng.integers(max(1, distance), distance + 3), replace=False
        ).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64))
    node_index = {
        node: i for i, node in enumerate(fingerprints.view(np.int64).tolist())
    }
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for node, neighbor in link_fingerprints(
        make_df(spark, zip(node_index), "node long"), distance, block_size
    ).collect():
        adjacency[node_index[node], node_index[neighbor]] = adjacency[
            node_index[neighbor], node_index[node]
        ] = True
    within_distance = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    assert connected_component_ids(
        range(len(fingerprints)), adjacency
    ) == connected_component_ids(range(len(fingerprints)), within_distance)


def test_keeps_one_complete_row_per_group(spark):
    rows = [
        (4, "a b"),
        (4, "a b"),
        (7, "A B"),
        (None, "a b"),
        (None, "c d"),
        (9, "e f"),
        (9, "g h"),
    ]
    rows += [(2, None), (3, "")]
    docs = with_clashing_columns(make_df(spark, rows), "kept", "component_id")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(2, None), (4, "a b"), (9, "e f"), (9, "g h"), (None, "c d")]
    assert (
        sorted(((row.doc_id, row.text) for row in deduped_df.collect()), key=str)
        == expected
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []


def test_sample_corpus(spark, tiny_dir):
    expected = reference_groups(read_rows(tiny_dir, "documents", "doc_id", "text"))
    actual = sorted(
        tuple(row)[:3]
        for row in queries.near_duplicate_groups(spark, tiny_dir).collect()
    )
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
