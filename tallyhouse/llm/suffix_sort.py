"""Hash-based suffix sorting for a byte block of bounded size.

Two suffixes are compared by finding their longest common prefix (LCP) with a binary search over prefix hashes,
then comparing the next byte. A bottom-up merge sort vectorizes these comparisons. The result is verified against
the raw bytes, and the sort is retried with a different base after a hash collision.
"""

from collections.abc import Callable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import (
    HASH_BASE,
    PrefixHashes,
    counts_to_offsets,
    repeat_indices,
    concat_ranges,
)

HASH_BASES = (HASH_BASE, 0xC2B2AE3D27D4EB4D, 0x165667B19E3779FB, 0xD6E8FEB86659FD93)
LANE_SIZE = 16
VERIFY_BATCH_SIZE = 4096

Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SuffixComparator:
    """Compares suffixes of `data` by their first `depth` bytes, in about log2(depth) steps."""

    def __init__(self, data: np.ndarray, depth: int, base: int):
        self.data = data
        self.depth = depth
        self.hashes = PrefixHashes(data, base)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sums, scale = self.hashes.sums, self.hashes.scale
        left_sum = sums[left]
        right_sum = sums[right]
        left_scale = scale[left]
        right_scale = scale[right]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self.depth)
            is_match = (sums[left + candidate] - left_sum) * left_scale == (
                sums[right + candidate] - right_sum
            ) * right_scale
            lcp = np.where(is_match, candidate, lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        offset = np.minimum(self.common_extension(left, right), self.depth - 1)
        return self.data[left + offset] < self.data[right + offset]


def _merge_runs(
    items: np.ndarray, bounds: np.ndarray, width: int, precedes: Comparator
) -> np.ndarray:
    """Merge adjacent sorted runs of `width` items within each group.

    Each merge is partitioned into small output lanes processed in lockstep (Odeh et al., Merge Path, 2012).
    """
    lane_size = min(2 * width, LANE_SIZE)
    group_sizes = np.diff(bounds)
    lane_counts = np.where(group_sizes > width, -(-group_sizes // lane_size), 0)
    group_idx = repeat_indices(lane_counts)
    lane_offset = concat_ranges(0, lane_counts) * lane_size
    diagonal = lane_offset % (2 * width)
    start = bounds[group_idx] + lane_offset - diagonal
    stop = np.minimum(start + 2 * width, bounds[group_idx + 1])
    middle = np.minimum(start + width, stop)

    low = np.maximum(0, diagonal - (stop - middle))
    high = np.minimum(diagonal, middle - start)
    while len(active := np.flatnonzero(low < high)):
        pivot = (low[active] + high[active]) // 2
        search_lower = precedes(
            items[middle[active] + diagonal[active] - pivot - 1],
            items[start[active] + pivot],
        )
        high[active[search_lower]], low[active[~search_lower]] = (
            pivot[search_lower],
            pivot[~search_lower] + 1,
        )

    merged = items.copy()
    left = start + low
    right = middle + diagonal - low
    for step in range(lane_size):
        take_right = left >= middle
        compare_idx = np.flatnonzero(~take_right & (right < stop))
        take_right[compare_idx] = precedes(
            items[right[compare_idx]], items[left[compare_idx]]
        )
        target = start + diagonal + step
        in_bounds = target < stop
        merged[target[in_bounds]] = items[np.where(take_right, right, left)[in_bounds]]
        left = left + ~take_right
        right = right + take_right
    return merged


def merge_sort(
    items: np.ndarray, bounds: np.ndarray, precedes: Comparator
) -> np.ndarray:
    """Sort each of the groups `items[bounds[i]:bounds[i + 1]]`."""
    width = 1
    max_group_size = np.diff(bounds).max(initial=0)
    while width < max_group_size:
        items = _merge_runs(items, bounds, width, precedes)
        width *= 2
    return items


def _verify_suffix_order(
    data: np.ndarray, depth: int, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check against the raw bytes that each suffix pair is in order and its hash-derived `lcp` is correct."""
    windows = sliding_window_view(data, depth)
    for start in range(0, len(left), VERIFY_BATCH_SIZE):
        chunk = slice(start, start + VERIFY_BATCH_SIZE)
        first_mismatch = (windows[left[chunk]] != windows[right[chunk]]).argmax(axis=1)
        left_byte = data[left[chunk] + first_mismatch]
        right_byte = data[right[chunk] + first_mismatch]
        if (left_byte > right_byte).any() or (
            np.where(left_byte == right_byte, depth, first_mismatch) != lcp[chunk]
        ).any():
            return False
    return True


def build_suffix_array(
    data: np.ndarray,
    suffixes: np.ndarray,
    group_sizes: np.ndarray,
    depth: int,
    bases: Sequence[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group of `suffixes` by the first `depth` bytes and return the suffix array and LCP array.

    Every suffix must be at least `depth` bytes long. Each LCP is relative to the previous suffix, and is 0 for
    the first suffix in a group.
    """
    bounds = counts_to_offsets(group_sizes)
    non_first_idx = concat_ranges(bounds[:-1] + 1, group_sizes - 1)
    for base in bases:
        comparator = SuffixComparator(data, depth, base)
        suffix_array = merge_sort(suffixes, bounds, comparator.precedes)
        lcp = np.zeros(len(suffix_array), np.int64)
        lcp[non_first_idx] = comparator.common_extension(
            suffix_array[non_first_idx - 1], suffix_array[non_first_idx]
        )
        is_permutation = np.array_equal(np.sort(suffix_array), np.sort(suffixes))
        if is_permutation and _verify_suffix_order(
            data,
            depth,
            suffix_array[non_first_idx - 1],
            suffix_array[non_first_idx],
            lcp[non_first_idx],
        ):
            return suffix_array, lcp
    raise ArithmeticError("Suffix hashes collide under every base")
