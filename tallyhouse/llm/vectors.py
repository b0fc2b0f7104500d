"""Validation, normalization and top-k selection for embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import as_matrix


def is_valid_embedding() -> Column:
    """Check that `embedding` is non-null, non-zero and contains only finite values."""
    vector = F.col("embedding")
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common dimension of the given valid vectors (smallest on ties), or 0 if empty."""
    dimension_counts = vectors.groupBy(F.size("embedding").alias("size")).count()
    return (dimension_counts.orderBy(F.desc("count"), "size").first() or [0])[0]


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def normalize_embeddings(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return l2_normalize(as_matrix(batch["embedding"]))


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` highest scores, in ascending index order."""
    k = min(k, scores.shape[1])
    return np.sort(np.argpartition(scores, -k, axis=1)[:, -k:], axis=1)
