"""Learned space partitions (Dong et al., 2020): balanced k-NN graph partitioning followed by classification.

All functions operate on a sample of bounded size.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import counts_to_offsets, softmax
from tallyhouse.llm.recurrent import Adam
from tallyhouse.llm.vectors import l2_normalize

MIN_PARTITION_SIZE = 32
SMOOTHING_STEPS = 30
EPOCHS = 25
LEAST_STEPS = 200
ROWS_PER_STEP = 2048
LEARNING_RATE = 0.1


def partition_graph(
    neighbours: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph into 2^`levels` partitions, balanced to within one node, by recursive spectral bisection.

    Repeatedly averaging random values along each partition's internal edges approximates its Fiedler vector.
    Splitting at that vector's median gives a small edge cut.
    """
    num_nodes = len(neighbours)
    edges = np.repeat(np.arange(num_nodes), neighbours.shape[1]), neighbours.ravel()
    source = np.concatenate(edges)
    target = np.concatenate(edges[::-1])
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        is_internal = partition_ids[source] == partition_ids[target]
        source = source[is_internal]
        target = target[is_internal]
        counts = np.bincount(partition_ids)
        degree = np.bincount(source, minlength=num_nodes) + 1
        fiedler = rng.normal(size=num_nodes)
        for _ in range(SMOOTHING_STEPS):
            fiedler = (
                fiedler + np.bincount(source, fiedler[target], num_nodes)
            ) / degree
            fiedler -= (
                np.bincount(partition_ids, fiedler * degree)
                / np.bincount(partition_ids, degree)
            )[partition_ids]
        rank = (
            np.argsort(np.lexsort((fiedler, partition_ids)))
            - counts_to_offsets(counts)[partition_ids]
        )
        partition_ids = 2 * partition_ids + (2 * rank >= counts[partition_ids])
    return partition_ids


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain a vector's neighbours from its direction."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.bias)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalize(vectors) @ self.weights + self.bias


def single_partition_router(size: int) -> Router:
    """Return a router that assigns all vectors of dimension `size` to a single partition."""
    return Router(np.zeros((size, 1)), np.zeros(1))


def fit_router(
    sample: np.ndarray, neighbours: np.ndarray, max_partitions: int, seed: int
) -> Router:
    """Learn up to `max_partitions` partitions from `sample` and the row indices of each vector's `neighbours`.

    The partition count is a power of two, chosen so that each has at least `MIN_PARTITION_SIZE` sample vectors.
    """
    levels = min(max_partitions, len(sample) // MIN_PARTITION_SIZE).bit_length() - 1
    rng = np.random.default_rng(seed)
    partition_ids = partition_graph(neighbours, levels, rng)
    # Soft labels: each vector's own partition and those of its neighbours.
    labels = np.column_stack([partition_ids, partition_ids[neighbours]])
    unit_vectors = l2_normalize(sample)
    mean = unit_vectors.mean(axis=0)
    std = max((unit_vectors - mean).std(), 1e-6)
    inputs = ((unit_vectors - mean) / std).astype(np.float32)

    weights = np.zeros((sample.shape[1], 1 << levels), np.float32)
    bias = np.zeros(1 << levels, np.float32)
    optimizer = Adam({"weights": weights, "bias": bias}, floor=1e-4)
    num_steps = max(LEAST_STEPS, EPOCHS * len(sample) // ROWS_PER_STEP)
    for step in range(num_steps):
        batch_idx = rng.integers(len(sample), size=ROWS_PER_STEP)
        grad_logits = softmax(inputs[batch_idx] @ weights + bias)
        np.subtract.at(
            grad_logits,
            (np.arange(len(batch_idx))[:, None], labels[batch_idx]),
            np.float32(1 / labels.shape[1]),
        )
        gradients = {
            "weights": inputs[batch_idx].T @ grad_logits / len(batch_idx),
            "bias": grad_logits.mean(axis=0),
        }
        optimizer.step(gradients, LEARNING_RATE * (1 - step / num_steps))
    return Router(weights / std, bias - mean @ weights / std)
