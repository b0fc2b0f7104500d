"""Near-duplicate detection by 64-bit SimHash, with a byte-position inverted index and count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps each
(position, byte) to a posting list of fingerprints. A pair's match count is the number of lists containing both,
and Hamming distance is computed only for pairs with a count of at least 8 - d.

A single global index would generate a fixed fraction of all pairs as candidates, so the index is sharded. A
qualifying pair has at least half of the required matching bytes in one half of the fingerprint, and those bytes
form the shard key. For d = 3, each fingerprint is assigned to 8 of 134 million shards. Identical fingerprints
are indexed once, oversized shards are split into tiles, and tasks emit a spanning forest instead of all pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    assign_group_ids,
    union_sets,
    concat_ranges,
    slice_by_weight,
    rebatch_by_group,
)
from tallyhouse.llm.frames import (
    stored_job,
    assign_tiles,
    temp_column_name,
    sanitize_text,
    propagate_component_min,
    with_arrow_columns,
)
from tallyhouse.session import materialize

SHINGLE_SEED = 42
FINGERPRINT_BYTES = 8
VOTE_BATCH_SIZE = 1 << 16
POSTING_BATCH_SIZE = 8192
MATCH_COUNT_BATCH_SIZE = 1 << 20
TILE_KEY = ["shard", "low", "high"]


@stored_job
def simhash_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, block_size: int = 1024
) -> DataFrame:
    """Find connected components of documents, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row with `doc_id`, `text_hash`, `fingerprint` (signed), `component_id` (the
    component's minimum id) and `kept` (true for the component's representative). Texts without words have
    fingerprint 0 and are linked like any other. A null id represents a component only if the component has no
    non-null id, and ties on id are broken by the lowest `text_hash`. Duplicate input rows produce duplicate
    output rows. `block_size` limits the tile size and does not affect the result.
    """
    if shingle < 1 or not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError("shingle must be positive and max_distance between 0 and 7")
    fingerprints = with_arrow_columns(
        docs,
        partial(_fingerprint_batches, shingle=shingle),
        "node long",
        sanitize_text().cast("binary"),
    )
    fingerprints = materialize(
        fingerprints.select("doc_id", F.xxhash64("text").alias("text_hash"), "node")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("least"))
    )
    components = propagate_component_min(
        nodes, link_fingerprints(nodes.select("node"), max_distance, block_size)
    )
    return fingerprints.join(components, "node").select(
        "doc_id",
        "text_hash",
        F.col("node").alias("fingerprint"),
        F.col("least.doc_id").alias("component_id"),
        sort_key.eqNullSafe(F.col("least")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return exactly one full row of `docs` per `simhash_groups` component, even if that row has duplicates."""
    join_keys = [temp_column_name(), temp_column_name()]
    row_num_col = temp_column_name()
    representatives = simhash_groups(docs, shingle, max_distance).filter("kept")
    representatives = representatives.select(F.xxhash64("doc_id"), "text_hash").toDF(
        *join_keys
    )
    matched = docs.withColumns(
        {join_keys[0]: F.xxhash64("doc_id"), join_keys[1]: F.xxhash64("text")}
    ).join(representatives, join_keys, "left_semi")
    ranked = matched.withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
    )
    return ranked.filter(F.col(row_num_col) == 1).drop(*join_keys, row_num_col)


def link_fingerprints(
    nodes: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges (`node`, `partner`) between the distinct fingerprints in `node`.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    num_key_bytes = (FINGERPRINT_BYTES - max_distance + 1) // 2
    halves = range(FINGERPRINT_BYTES // 2), range(
        FINGERPRINT_BYTES // 2, FINGERPRINT_BYTES
    )
    masks = [
        sum(0xFF << 8 * pos for pos in positions)
        for half in halves
        for positions in combinations(half, num_key_bytes)
    ]
    signed_masks = F.lit(np.array(masks, np.uint64).view(np.int64).tolist())
    postings = nodes.withColumn("mask", F.explode(signed_masks))
    postings = postings.withColumn(
        "shard", F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    )
    link_fn = partial(_link_tiles, max_distance=max_distance)
    return assign_tiles(postings, "shard", "node", block_size).mapInArrow(
        link_fn, "node long, partner long"
    )


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute the signed 64-bit SimHash: each bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(8 * FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, len(bit_counts)).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _fingerprint_batches(
    batches: Iterable[pa.Array], shingle: int
) -> Iterator[pa.Array]:
    for texts in batches:
        fingerprints = pa.array(
            [fingerprint(text, shingle) for text in texts.to_pylist()], pa.int64()
        )
        yield pa.StructArray.from_arrays([fingerprints], ["node"])


def _count_matching_positions(
    tile_ids: np.ndarray, values: np.ndarray, is_indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row pairs within each tile, with the number of indexed positions at which their `values` match."""
    row, position = np.nonzero(is_indexed)
    keys = (tile_ids[row] * FINGERPRINT_BYTES + position) * 256 + values[row, position]
    order = np.argsort(keys, kind="stable")
    postings, rank = row[order], np.argsort(order)
    num_following = np.searchsorted(keys[order], keys, "right") - rank - 1
    for row_slice in slice_by_weight(
        np.bincount(row, num_following).astype(np.int64), MATCH_COUNT_BATCH_SIZE
    ):
        chunk = slice(*np.searchsorted(row, [row_slice.start, row_slice.stop]))
        pairs = (
            np.repeat(row[chunk], num_following[chunk]) << 32
            | postings[concat_ranges(rank[chunk] + 1, num_following[chunk])]
        )
        pairs, match_counts = np.unique(pairs, return_counts=True)
        yield pairs >> 32, pairs & 0xFFFFFFFF, match_counts


def _link_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_group(batches, TILE_KEY, POSTING_BATCH_SIZE):
        fingerprints = block["node"].to_numpy()
        in_shard_key = (
            block["mask"].to_numpy().view(np.uint8).reshape(-1, FINGERPRINT_BYTES) > 0
        )
        min_matches = FINGERPRINT_BYTES - max_distance - in_shard_key.sum(axis=1)
        byte_values = fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
        roots = np.arange(len(fingerprints))
        for left, right, match_counts in _count_matching_positions(
            assign_group_ids(block, TILE_KEY), byte_values, ~in_shard_key
        ):
            is_candidate = match_counts >= min_matches[left]
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            union_sets(roots, left[is_match], right[is_match])
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "node": fingerprints[is_non_root],
                "partner": fingerprints[roots[is_non_root]],
            }
        )
