"""Subword segmentation lattices and the forward-backward algorithm in log space."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    to_byte_buffer,
    counts_to_offsets,
    repeat_indices,
    concat_ranges,
    slice_by_weight,
)
from tallyhouse.llm.pieces import (
    SPACE_SYMBOL,
    build_byte_adjacency,
    find_segment_offsets,
)

MAX_LATTICE_BYTES = 1 << 17
# Zipf-Mandelbrot offset: the piece of rank r gets a probability proportional to 1 / (r + RANK_OFFSET).
RANK_OFFSET = 2.7


def read_vocabulary(model: bytes) -> tuple[list[bytes], np.ndarray]:
    """Return a SentencePiece model's pieces, including all single bytes, and their natural log probabilities.

    Unigram scores are already log probabilities. BPE scores only rank the pieces, so their probabilities
    are derived from rank. Bytes missing from the vocabulary get the probability of the rarest piece.
    """
    processor = SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    piece_ids = [
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    ]
    piece_scores = {
        processor.id_to_piece(i)
        .replace(SPACE_SYMBOL, " ")
        .encode(): processor.get_score(i)
        for i in piece_ids
    }
    piece_scores = (
        dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(piece_scores.values())
        )
        | piece_scores
    )
    scores = np.array(list(piece_scores.values()))
    if (scores == np.rint(scores)).all():
        scores = -np.log(np.searchsorted(np.sort(-scores), -scores) + RANK_OFFSET)
    return list(piece_scores), scores - np.logaddexp.reduce(scores)


class PieceTrie:
    """Vectorized trie that matches pieces at every position of a byte buffer, one trie level at a time."""

    def __init__(self, pieces: list[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        prefixes.sort(key=len)
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        # In level order, the n-th transition leads to node n, so a bitset and its rank index replace a lookup table.
        has_transition = np.zeros(256 * len(prefixes), bool)
        has_transition[
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        ] = True
        self.steps = np.packbits(has_transition, bitorder="little").view("<u8")
        self.steps_before = counts_to_offsets(np.bitwise_count(self.steps))
        self.joinable = build_byte_adjacency(pieces)
        self.piece = np.full(len(prefixes), -1)
        self.piece[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (start, stop, piece id) arrays for each match length. No match extends past `limits[start]`."""
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        length = 0
        while len(start):
            transition = node << 8 | data[start + length]
            length = length + 1
            prefix_bits = self.steps[transition >> 6] << (63 - (transition & 63)).view(
                np.uint64
            )
            matched = np.flatnonzero(prefix_bits.view(np.int64) < 0)
            start = start[matched]
            node = self.steps_before[transition[matched] >> 6] + np.bitwise_count(
                prefix_bits[matched]
            )
            terminal = np.flatnonzero(self.piece[node] >= 0)
            yield start[terminal], start[terminal] + length, self.piece[node[terminal]]
            can_extend = start + length < limits[start]
            start, node = start[can_extend], node[can_extend]


class Lattice:
    """Lattice of all segmentations of a batch of byte segments. Nodes are byte boundaries and edges are pieces."""

    def __init__(
        self, data: np.ndarray, lengths: np.ndarray, trie: PieceTrie, scores: np.ndarray
    ):
        segment_idx = repeat_indices(lengths)
        offsets = counts_to_offsets(lengths)
        node_offsets = counts_to_offsets(lengths + 1)
        start, stop, self.piece = map(
            np.concatenate, zip(*trie.matches(data, offsets[segment_idx + 1]))
        )
        self.stretch = segment_idx[start]
        self.source, self.target, self.weight = (
            start + self.stretch,
            stop + self.stretch,
            scores[self.piece],
        )
        self.first = node_offsets[:-1]
        self.last = node_offsets[1:] - 1
        self.depth = concat_ranges(0, lengths + 1).astype(
            np.min_scalar_type(lengths.max())
        )

    def _sum_paths(
        self,
        origins: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total probability of all paths from `origins` to each node."""
        order = np.argsort(depth[source], kind="stable")
        source = source[order]
        target = target[order]
        weight = self.weight[order]
        log_probs = np.full(len(depth), -np.inf)
        log_probs[origins] = 0.0
        level_offsets = counts_to_offsets(np.bincount(depth[source])).tolist()
        for level in map(slice, level_offsets, level_offsets[1:]):
            log_probs[target[level]] = np.logaddexp(
                log_probs[target[level]], log_probs[source[level]] + weight[level]
            )
        return log_probs

    def forward(self) -> np.ndarray:
        return self._sum_paths(self.first, self.source, self.target, self.depth)

    def edge_shares(self) -> np.ndarray:
        """Return the posterior probability of each edge within its segment."""
        log_alpha = self.forward()
        log_beta = self._sum_paths(
            self.last, self.target, self.source, self.depth.max() - self.depth
        )
        return np.exp(
            log_alpha[self.source]
            + self.weight
            + log_beta[self.target]
            - log_alpha[self.last[self.stretch]]
        )


def _build_lattices(
    words: pa.Array, trie: PieceTrie, scores: np.ndarray
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield (word index per segment, bounded-size lattice) pairs. Words are split at boundaries no piece spans."""
    data, offsets = to_byte_buffer(pc.binary_replace_slice(words, 0, 0, " "))
    boundaries = find_segment_offsets(data, offsets, trie.joinable)
    lengths = np.diff(boundaries)
    word_idx = repeat_indices(np.diff(np.searchsorted(boundaries, offsets)))
    for chunk in slice_by_weight(lengths, MAX_LATTICE_BYTES):
        yield word_idx[chunk], Lattice(
            data[boundaries[chunk.start] : boundaries[chunk.stop]],
            lengths[chunk],
            trie,
            scores,
        )


def word_log_probabilities(
    words: pa.Array, trie: PieceTrie, scores: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each space-prefixed word, marginalized over all segmentations."""
    log_probs = np.zeros(len(words))
    for word_idx, lattice in _build_lattices(words, trie, scores):
        log_probs += np.bincount(word_idx, lattice.forward()[lattice.last], len(words))
    return log_probs


def expected_piece_counts(
    words: pa.Array, counts: np.ndarray, trie: PieceTrie, scores: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece, given `words` and their occurrence `counts`."""
    expected = np.zeros(len(scores))
    for word_idx, lattice in _build_lattices(words, trie, scores):
        expected += np.bincount(
            lattice.piece,
            lattice.edge_shares() * counts[word_idx[lattice.stretch]],
            len(scores),
        )
    return expected
