"""The few routines that run as Python inside tasks, each on a bounded piece of data.

The module is shipped with the tasks, so executors do not need the package installed.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Similarities that agree to 9 places tie, so that floating-point noise cannot decide a rank.
TIE_SCALE = 1e9
SCORE_BATCH_SIZE = 1024
EDGES_PER_STRETCH = 1_000_000
HITS_SCHEMA = pa.schema(
    [("question_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]
)
CELL_SUMS_SCHEMA = pa.schema(
    [
        ("region", pa.int32()),
        ("cell", pa.int32()),
        ("embedding", pa.list_(pa.float64())),
    ]
)
NEAREST_CENTROIDS_TYPE = pa.struct(
    [("clusters", pa.list_(pa.int32())), ("similarity", pa.float64())]
)


def segment_series(
    values: Sequence[int], min_length: int, min_gain: Fraction
) -> list[tuple[int, int]]:
    """Binary segmentation in exact arithmetic: the half-open spans of a series' level stretches.

    A span is cut where the squared error falls most, if that is over `min_gain` of the series' error.
    """
    sums = [0, *accumulate(values)]

    def explained(start: int, stop: int) -> Fraction:
        return Fraction((sums[stop] - sums[start]) ** 2, stop - start)

    needed = min_gain * (
        sum(value * value for value in values) - explained(0, len(values))
    )
    spans, pending = [], [(0, len(values))]
    while pending:
        start, stop = pending.pop()
        cuts = range(start + min_length, stop - min_length + 1)
        fits = {cut: explained(start, cut) + explained(cut, stop) for cut in cuts}
        best = max(fits, key=fits.get, default=None)
        if best is not None and fits[best] - explained(start, stop) > needed:
            pending += [(best, stop), (start, best)]
        else:
            spans.append((start, stop))
    return spans


def count_partners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each of `partners` is listed for each `product`, in rows that come sorted by product.

    Counts below a product's `floor` are dropped. The first and last product of a batch may go on in
    the next one, so all of their counts are passed on.
    """
    for batch in batches:
        products, first_row, owner = np.unique(
            batch["product"].to_numpy(), return_index=True, return_inverse=True
        )
        floors = batch["floor"].to_numpy()[first_row]
        floors[[0, -1]] = 1
        partners = batch["partners"].flatten().dictionary_encode()
        listed_for = owner[batch["partners"].value_parent_indices().to_numpy()]
        pairs, counts = np.unique(
            listed_for << 32 | partners.indices.to_numpy(), return_counts=True
        )
        kept = counts >= floors[pairs >> 32]
        columns = [
            products[pairs[kept] >> 32],
            partners.dictionary.take(pairs[kept] & 0xFFFFFFFF),
            counts[kept],
        ]
        yield pa.record_batch(columns, ["product", "partner", "shared"])


def _iter_contiguous_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    stretch, rows = [], 0
    for batch in batches:
        stretch.append(batch)
        rows += batch.num_rows
        if rows >= EDGES_PER_STRETCH:
            yield pa.Table.from_batches(stretch)
            stretch, rows = [], 0
    if stretch:
        yield pa.Table.from_batches(stretch)


def collapse_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each stretch of edges by stars that connect the same nodes, centred on the least of them."""
    for stretch in _iter_contiguous_groups(batches):
        ends = pa.concat_arrays(stretch["high"].chunks + stretch["low"].chunks)
        nodes = ends.unique().sort()
        edges = pc.index_in(ends, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[edges[0]] != root[edges[1]]).any():
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(root[leaves])], ["high", "low"]
        )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of usable vectors as a matrix whose rows have length 1."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def ranked_top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row, the columns of its `k` highest scores, best first; the earlier column wins a tie."""
    remaining = np.rint(scores * TIE_SCALE)
    rows = np.arange(len(scores))
    best = np.empty((len(scores), min(k, scores.shape[1])), dtype=np.int32)
    for place in range(best.shape[1]):
        best[:, place] = remaining.argmax(axis=1)
        remaining[rows, best[:, place]] = -np.inf
    return best


def find_nearest_centroids(
    vectors: pa.Array, centres: pa.Table, count: int
) -> pa.Array:
    """For each vector, the clusters of its `count` closest centres and its cosine to the closest; null for null."""
    if len(vectors) > SCORE_BATCH_SIZE:
        slices = (
            vectors.slice(start, SCORE_BATCH_SIZE)
            for start in range(0, len(vectors), SCORE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [find_nearest_centroids(some, centres, count) for some in slices]
        )
    present = vectors.is_valid().to_numpy(zero_copy_only=False)
    if not centres.num_rows or not present.any():
        return pa.nulls(len(vectors), NEAREST_CENTROIDS_TYPE)
    scores = to_unit_matrix(vectors.drop_null()) @ to_unit_matrix(centres["centre"]).T
    clusters = pa.array(
        list(centres["cluster"].to_numpy()[ranked_top_k_indices(scores, count)])
    )
    nearest = pa.StructArray.from_arrays(
        [clusters, scores.max(axis=1)], fields=list(NEAREST_CENTROIDS_TYPE)
    )
    return nearest.take(pa.array(present.cumsum() - 1, mask=~present))


def _find_nearest_cell(unit: np.ndarray, centres: pa.Table) -> np.ndarray:
    centres = centres.sort_by("cell")
    sums = (
        pc.list_flatten(centres["embedding"])
        .to_numpy()
        .reshape(centres.num_rows, -1)
        .astype(np.float64)
    )
    lengths = np.linalg.norm(sums, axis=1)
    return centres["cell"].to_numpy()[
        ranked_top_k_indices(unit @ sums.T / np.where(lengths > 0, lengths, 1), 1)[:, 0]
    ]


def assign_cells(vectors: pa.Table, centres: pa.Table) -> pa.Table:
    """Give a block of one region's vectors the `cell` of their closest centre."""
    cells = (
        _find_nearest_cell(to_unit_matrix(vectors["embedding"]), centres)
        if vectors.num_rows
        else []
    )
    return vectors.select(["id", "embedding", "region"]).append_column(
        "cell", pa.array(cells, pa.int32())
    )


def sum_by_cell(vectors: pa.Table, centres: pa.Table) -> pa.Table:
    """Add up the directions of a block of one region's vectors by their closest centre."""
    if not vectors.num_rows:
        return CELL_SUMS_SCHEMA.empty_table()
    unit = to_unit_matrix(vectors["embedding"])
    cells, own = np.unique(_find_nearest_cell(unit, centres), return_inverse=True)
    sums = (own == np.arange(len(cells))[:, None]) @ unit
    return pa.table(
        [vectors["region"][: len(cells)], cells, list(sums)], schema=CELL_SUMS_SCHEMA
    )


def top_k_hits(
    question_ids: np.ndarray, questions: np.ndarray, chunks: pa.Table, k: int
) -> pa.Table:
    """Each question's `k` closest chunks in every slice of `chunks`; the lower id wins a tie."""
    hits = []
    for batch in chunks.sort_by("id").to_batches(SCORE_BATCH_SIZE):
        scores = np.clip(questions @ to_unit_matrix(batch["embedding"]).T, -1.0, 1.0)
        best = ranked_top_k_indices(scores, k)
        columns = [
            np.repeat(question_ids, best.shape[1]),
            batch["id"].to_numpy()[best].ravel(),
            np.take_along_axis(scores, best, axis=1).ravel(),
        ]
        hits.append(pa.record_batch(columns, schema=HITS_SCHEMA))
    return pa.Table.from_batches(hits, HITS_SCHEMA)


def scan_for_hits(
    questions: pa.Table, batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Score a stream of chunks, each against the questions that list its cell."""
    question_ids = questions["question_id"].to_numpy()
    matrix = to_unit_matrix(questions["embedding"])
    probes = questions["cells"].combine_chunks()
    asker = probes.value_parent_indices().to_numpy()
    probed = probes.flatten().to_numpy()
    for batch in batches:
        cells = batch["cell"].to_numpy()
        for cell in np.intersect1d(cells, probed):
            rows = asker[probed == cell]
            chunks = pa.table(batch.filter(cells == cell))
            yield from top_k_hits(
                question_ids[rows], matrix[rows], chunks, k
            ).to_batches()


def score_tile(questions: pa.Table, chunks: pa.Table, k: int) -> pa.Table:
    """Score one block of questions against one block of chunks."""
    if not questions.num_rows or not chunks.num_rows:
        return HITS_SCHEMA.empty_table()
    return top_k_hits(
        questions["question_id"].to_numpy(),
        to_unit_matrix(questions["embedding"]),
        chunks,
        k,
    )


def to_sparse_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each `id` with the `places` and `values` of its `embedding` that are not zero."""
    for batch in batches:
        matrix = batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1)
        rows, places = np.nonzero(matrix)
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        entries = places.astype(np.int32), matrix[rows, places].astype(np.float64)
        lists = [pa.ListArray.from_arrays(offsets, entry) for entry in entries]
        yield pa.record_batch(
            [batch["id"].cast(pa.int64()), *lists], ["id", "places", "values"]
        )


def _normalize_sparse_entries(
    vectors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and value of every entry of vectors `without_zeros`, each scaled to length 1."""
    places = vectors["places"].combine_chunks()
    rows = places.value_parent_indices().to_numpy()
    values = pc.list_flatten(vectors["values"]).to_numpy()
    return (
        rows,
        places.flatten().to_numpy(),
        values / np.sqrt(np.bincount(rows, values * values))[rows],
    )


def score_sparse_tile(questions: pa.Table, chunks: pa.Table, k: int) -> pa.Table:
    """`tile_hits` for vectors `without_zeros`: a question visits only the entries in its own places."""
    if not questions.num_rows or not chunks.num_rows or k < 1:
        return HITS_SCHEMA.empty_table()
    chunks, k = chunks.sort_by("id"), min(k, chunks.num_rows)
    rows, places, values = _normalize_sparse_entries(chunks)
    by_place = np.argsort(places, kind="stable")
    rows = rows[by_place]
    places = places[by_place]
    values = values[by_place]
    asker, wanted, weights = _normalize_sparse_entries(questions)
    starts = np.searchsorted(places, wanted)
    stops = np.searchsorted(places, wanted, "right")
    bounds = np.searchsorted(asker, np.arange(questions.num_rows + 1))
    stretches = np.arange(k) * chunks.num_rows // k
    best = np.empty((questions.num_rows, k), np.int64)
    best_scores = np.empty((questions.num_rows, k))
    for question in range(questions.num_rows):
        scores = np.zeros(chunks.num_rows)
        for entry in range(bounds[question], bounds[question + 1]):
            shared = slice(starts[entry], stops[entry])
            np.add.at(scores, rows[shared], values[shared] * weights[entry])
        # Each of k stretches holds a score as high as the least of their maxima, so no lower one is needed.
        near = np.flatnonzero(
            scores >= np.maximum.reduceat(scores, stretches).min() - 2 / TIE_SCALE
        )
        best[question] = near[
            np.argsort(-np.rint(scores[near] * TIE_SCALE), kind="stable")[:k]
        ]
        best_scores[question] = scores[best[question]]
    ids = (
        np.repeat(questions["id"].to_numpy(), k),
        chunks["id"].to_numpy()[best.ravel()],
    )
    return pa.table([*ids, np.clip(best_scores.ravel(), -1.0, 1.0)], schema=HITS_SCHEMA)
