"""Near-duplicate detection on embeddings within spherical k-means cells (based on SemDeDup, Abbas et al., 2023).

Identical vectors are deduplicated first. Centroids are fitted on all distinct vectors, and each vector is
assigned to several nearest cells so that similar pairs are not missed at cell boundaries. Within a cell, cosine
similarities are computed by multiplying blocks of bounded size. A pair is counted only in its lowest-numbered
shared cell. Tasks emit link counts and a spanning forest instead of all pairs. Cells are processed in waves to
limit how many replicas of the vectors are on disk at once.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    as_list_array,
    as_matrix,
    assign_group_ids,
    union_sets,
    counts_to_offsets,
    rebatch_by_group,
)
from tallyhouse.llm.frames import (
    stored_job,
    sum_batch_arrays,
    assign_tiles,
    propagate_component_min,
)
from tallyhouse.llm.vectors import (
    most_common_dimension,
    normalize_embeddings,
    top_k_indices,
    l2_normalize,
    is_valid_embedding,
)
from tallyhouse.session import materialize

DOT_PRODUCT_BATCH_SIZE = 1 << 20
MAX_CENTROID_BYTES = 64 << 20
REPLICAS_PER_WAVE = 2
# Stop k-means when an iteration improves the mean cosine similarity to the centroids by less than this fraction.
MIN_GAIN = 0.02
TILE_KEY = ["cell", "low", "high"]


@stored_job
def embedding_groups(
    vectors: DataFrame, threshold: float = 0.95, probes: int = 8, block_size: int = 2048
) -> DataFrame:
    """Find connected components of `vectors` (`vec_id`, `embedding`) linked by cosine similarity >= `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (number of other rows linked directly), `component_id`
    (the component's minimum id) and `kept` (whether that is the row's own id). There are no false positives. A
    pair is missed only if the two vectors share none of their `probes` nearest cells; increase `probes` when
    using a much lower threshold.

    Vectors that are null, zero or contain null or non-finite values are never linked. Centroids are fitted for
    the most common dimension; every other dimension gets a single cell. Duplicate rows are linked to each other.
    A null id represents a component only if the component has no non-null id.
    """
    nodes = _build_cell_nodes(vectors, probes)
    matches = _compare_cells(
        nodes, threshold, block_size, math.ceil(probes / REPLICAS_PER_WAVE)
    )
    components = propagate_component_min(
        nodes.select("node", "digest", "copies", "least"),
        matches.filter("node != partner"),
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    linked = materialize(
        components.join(link_counts, "node", "left")
        .select("digest", n_links, "least")
        .filter("n_links > 0")
    )
    joined = vectors.select("vec_id", _vector_digest()).join(linked, "digest", "left")
    component_id = F.coalesce("least", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _vector_digest() -> Column:
    """Hash the embedding into a 128-bit join key, so results can be joined back without reshuffling the vectors."""
    vector = F.col("embedding")
    dim = F.size("embedding")
    return F.struct(F.xxhash64(dim, vector), F.xxhash64(F.reverse(vector), dim)).alias(
        "digest"
    )


@stored_job
def _build_cell_nodes(vectors: DataFrame, probes: int) -> DataFrame:
    """Build one `node` per distinct valid vector, with its `copies`, minimum id (`least`), `digest` and `cells`.

    `cells` holds the `probes` nearest cells, or the negated dimension if that is not the most common one.
    """
    nodes = vectors.filter(is_valid_embedding()).groupBy("embedding")
    nodes = nodes.agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    nodes = materialize(
        nodes.select(
            "*", _vector_digest(), F.monotonically_increasing_id().alias("node")
        )
    )
    dim = F.size("embedding")
    has_common_dim = dim == most_common_dimension(nodes)
    assign_fn = partial(
        _assign_cells,
        centres=fit_centroids(nodes.filter(has_common_dim).select("embedding")),
        probes=probes,
    )
    assigned = nodes.filter(has_common_dim).mapInArrow(
        assign_fn, f"{nodes.schema.toDDL()}, cells array<int>"
    )
    return assigned.union(
        nodes.filter(~has_common_dim).withColumn("cells", F.array(-dim))
    )


def _compare_cells(
    nodes: DataFrame, threshold: float, block_size: int, num_waves: int
) -> DataFrame:
    """Return the link count (`links`) and a `partner` for each linked `node` in each tile.

    Each wave's shuffle files are cleaned up before the next wave starts.
    """
    members = nodes.select(
        "node", "copies", "embedding", "cells", F.explode("cells").alias("cell")
    )
    compare_fn = partial(_compare_tiles, threshold=threshold)
    results = []
    for wave in range(num_waves):
        tiled = assign_tiles(
            members.filter(F.pmod("cell", F.lit(num_waves)) == wave),
            "cell",
            "node",
            block_size,
        )
        results.append(
            materialize(
                tiled.mapInArrow(compare_fn, "node long, partner long, links long")
            )
        )
    return reduce(DataFrame.union, results)


def fit_centroids(vectors: DataFrame) -> np.ndarray:
    """Run spherical k-means on all `vectors`, which must be valid, until the improvement falls below `MIN_GAIN`.

    Uses sqrt(n) cells for n vectors to balance assignment cost against comparison cost, capped so that the
    centroids fit in `MAX_CENTROID_BYTES`. Beyond that cap, cells grow and are split into more tiles.
    """
    count, dim = vectors.agg(F.count("*"), F.first(F.size("embedding"))).first()
    if not count:
        return np.zeros((0, 0))
    num_cells = min(math.isqrt(count), MAX_CENTROID_BYTES // (8 * dim))
    centres = normalize_embeddings(
        vectors.orderBy(F.xxhash64("embedding")).limit(num_cells).toArrow()
    )
    objective, prev_objective = 0.0, -1.0
    while objective > prev_objective * (1 + MIN_GAIN):
        sums = sum_batch_arrays(
            vectors, partial(_cell_sums, centres=centres), centres.shape
        )
        is_nonzero = sums.any(axis=1)
        centres[is_nonzero] = l2_normalize(sums[is_nonzero])
        objective, prev_objective = np.linalg.norm(sums, axis=1).sum(), objective
    return centres


def _batch_slices(num_rows: int, num_cols: int) -> list[slice]:
    step = max(1, DOT_PRODUCT_BATCH_SIZE // max(1, num_cols))
    return [
        slice(start, min(num_rows, start + step)) for start in range(0, num_rows, step)
    ]


def _find_nearest_cells(
    unit_vectors: np.ndarray, centres: np.ndarray, k: int
) -> np.ndarray:
    return np.concatenate(
        [
            top_k_indices(unit_vectors[chunk] @ centres.T, k)
            for chunk in _batch_slices(len(unit_vectors), len(centres))
        ]
    )


def _cell_sums(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    unit_vectors = normalize_embeddings(batch)
    sums = np.zeros_like(centres)
    np.add.at(sums, _find_nearest_cells(unit_vectors, centres, 1)[:, 0], unit_vectors)
    return sums


def _assign_cells(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray, probes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = _find_nearest_cells(normalize_embeddings(batch), centres, probes)
        yield batch.append_column("cells", as_list_array(cells.astype(np.int32)))


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_group(batches, TILE_KEY, 4096):
        offsets = counts_to_offsets(
            np.bincount(assign_group_ids(block, TILE_KEY))
        ).tolist()
        for start, stop in zip(offsets, offsets[1:]):
            yield _compare_tile(block[start:stop], threshold)


def _share_earlier_cell(
    left_cells: np.ndarray, right_cells: np.ndarray, cell: int
) -> np.ndarray:
    """Return a mask of the (left, right) vector pairs that share a cell with an id lower than `cell`."""
    earlier_cells = np.intersect1d(left_cells[left_cells < cell], right_cells)

    def encode_multi_hot(cells: np.ndarray) -> np.ndarray:
        matrix, (row, col) = np.zeros(
            (len(cells), len(earlier_cells)), np.float32
        ), np.nonzero(np.isin(cells, earlier_cells))
        matrix[row, np.searchsorted(earlier_cells, cells[row, col])] = 1
        return matrix

    return encode_multi_hot(left_cells) @ encode_multi_hot(right_cells).T > 0


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return the number of linked rows and the union-find root within the tile for each linked vector."""
    cell, low, high = (tile[name][0].as_py() for name in TILE_KEY)
    unit_vectors = normalize_embeddings(tile)
    cells = as_matrix(tile["cells"])
    copies = tile["copies"].to_numpy()
    low_block_size = int((tile["block"].to_numpy() == low).sum())
    link_counts = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    for chunk in _batch_slices(low_block_size, len(unit_vectors)):
        right_start = chunk.start if low == high else low_block_size
        left = np.arange(chunk.start, chunk.stop)
        right = np.arange(right_start, len(unit_vectors))
        is_match = (unit_vectors[chunk] @ unit_vectors[right_start:].T >= threshold) & (
            left[:, None] < right
        )
        row_mask = is_match.any(axis=1)
        col_mask = is_match.any(axis=0)
        if not row_mask.any():
            continue
        left = left[row_mask]
        right = right[col_mask]
        is_match = is_match[row_mask].compress(col_mask, axis=1)
        is_match &= ~_share_earlier_cell(cells[left], cells[right], cell)
        adjacency = is_match.astype(np.float64)
        link_counts[left] += (adjacency @ copies[right]).astype(np.int64)
        link_counts[right] += (copies[left] @ adjacency).astype(np.int64)
        # Union one edge per vector first; this connects a dense component without enumerating all its pairs.
        has_match = is_match.any(axis=0)
        union_sets(roots, left[is_match.argmax(axis=0)[has_match]], right[has_match])
        row, col = np.nonzero(is_match & (roots[left, None] != roots[right]))
        union_sets(roots, left[row], right[col])
    nodes = tile["node"].to_numpy()
    is_linked = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "partner": nodes[roots[is_linked]],
            "links": link_counts[is_linked],
        }
    )
