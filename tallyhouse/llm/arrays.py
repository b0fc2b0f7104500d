"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_BASE = 0x9E3779B97F4A7C15


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def repeat_indices(counts: np.ndarray) -> np.ndarray:
    """Repeat each index i `counts[i]` times."""
    return np.repeat(np.arange(len(counts)), counts)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of `to_byte_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning all words and the source text index of each."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        word_lists.value_parent_indices().to_numpy()[is_nonempty],
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of `as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def assign_group_ids(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Assign consecutive zero-based group ids to the rows of a batch sorted by `keys`."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return counts_to_offsets(key_changed)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `keys` into batches of about `size` rows without splitting any group."""
    pending = None
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            chunk = batch.slice(start, size)
            pending = chunk if pending is None else pa.concat_batches([pending, chunk])
            group_ids = assign_group_ids(pending, keys)
            if last_group_start := int(np.searchsorted(group_ids, group_ids[-1])):
                yield pending.slice(0, last_group_start)
                pending = pending.slice(last_group_start)
    if pending is not None:
        yield pending


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union-find: merge each `left`/`right` pair in place so `roots` maps every item to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


class PrefixHashes:
    """Polynomial prefix hashes (modulo 2^64) of a byte array, for hashing any substring in O(1)."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        terms = np.full(len(data), base, np.uint64).cumprod()
        terms *= data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        terms.cumsum(out=self.sums[1:])
        self.scale = np.full(len(data) + 1, pow(base, -1, 2**64), np.uint64).cumprod()

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self.sums[stops] - self.sums[starts]) * self.scale[starts]

    def grams(self, size: int) -> np.ndarray:
        """Return the rolling hash of every byte n-gram of length `size`."""
        return (self.sums[size:] - self.sums[:-size]) * self.scale[:-size]
