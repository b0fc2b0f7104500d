"""Approximate nearest neighbour search by inner product, using learned partitions.

Each row is assigned to its most probable partition (see `partitions`). A query probes several of its most
probable partitions, and their rows are reranked exactly. The number of probes needed depends on the data, so the
index calibrates it: a brute-force search for a bounded sample of rows shows which partitions hold their true
neighbours.

Partitions and their queries are split into blocks, so the work per task stays bounded even under heavy skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import as_matrix, counts_to_offsets, concat_ranges
from tallyhouse.llm.frames import passing_steps, with_arrow_columns
from tallyhouse.llm.partitions import (
    MIN_PARTITION_SIZE,
    Router,
    fit_router,
    single_partition_router,
)
from tallyhouse.llm.vectors import most_common_dimension, is_valid_embedding
from tallyhouse.session import materialize

HITS_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("vec_id", pa.int64()),
        ("score", pa.float64()),
        ("part", pa.int32()),
    ]
)
HITS_DDL = "query_id long, vec_id long, score double, part int"
QUERY_BATCH_SIZE = 128
GRAPH_DEGREE, GRAPH_BLOCK = 10, 4096
FEWEST_PARTITIONS, SAMPLED_PER_PARTITION = 64, 128


@dataclass(frozen=True)
class NeighbourIndex:
    """All valid `rows` with their partition, and the number of `probes` at which `recall` was measured."""

    rows: DataFrame
    router: Router
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    max_sample_size: int = 1 << 17,
    num_tuning_queries: int = 256,
    seed: int = 0,
) -> NeighbourIndex:
    """Build an index over `vectors` (`vec_id`, `embedding`), tuned to reach `target_recall` at `k`.

    The partition count and the training sample both grow with the square root of the row count; the sample is
    capped at `max_sample_size` rows. The number of probes is tuned on `num_tuning_queries` rows. Recall is
    measured on a holdout set of the same size (at most a quarter of the table) that is used for neither training
    nor tuning, so it may fall short of the target. All samples are selected by hash.

    Rows are dropped if their id is null, or if their vector is null, zero or contains null or non-finite values.
    Duplicate ids keep the lexicographically smallest vector. Partitions are learned for the most common dimension.
    All other vectors go to one extra partition, where they are compared exactly with those of the same dimension.
    """
    with passing_steps(vectors.sparkSession) as materialize_result:
        rows = materialize(_deduplicate_by_id(vectors, "vec_id"))
        dimension = most_common_dimension(rows)
        num_partitions = max(FEWEST_PARTITIONS, math.isqrt(rows.count()) // 4)
        sample_size = min(max_sample_size, SAMPLED_PER_PARTITION * num_partitions)
        routable_rows = rows.filter(F.size("embedding") == dimension)
        sampled_rows = (
            routable_rows.orderBy(F.xxhash64("vec_id", F.lit(seed)))
            .limit(sample_size + 2 * num_tuning_queries)
            .toArrow()
        )
        split = sampled_rows.num_rows - min(
            num_tuning_queries, sampled_rows.num_rows // 4
        )
        train_rows = sampled_rows[:split]
        holdout_rows = sampled_rows[split:]
        sample, router = train_rows["embedding"][:sample_size], single_partition_router(
            dimension
        )
        if len(sample) >= 2 * MIN_PARTITION_SIZE:
            router = fit_router(
                as_matrix(sample),
                build_neighbour_graph(vectors.sparkSession, sample),
                num_partitions,
                seed,
            )
        rows = materialize_result(
            _route_to_partitions(rows, router, 1).select(
                "vec_id", "embedding", F.col("parts")[0].alias("part")
            )
        )
    if not sampled_rows.num_rows:
        return NeighbourIndex(rows, router, 1, 1.0)

    queries = (
        sampled_rows[max(0, split - num_tuning_queries) :]
        .rename_columns({"vec_id": "query_id"})
        .sort_by("query_id")
    )
    ground_truth = _top_k_hits(
        rows.mapInArrow(partial(_scan_batches, queries=queries, k=k), HITS_DDL), k
    ).toArrow()
    partition_ranks = np.argsort(
        np.argsort(-router.logits(as_matrix(queries["embedding"])), axis=1), axis=1
    )
    query_idx = np.searchsorted(
        queries["query_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    required_probes = partition_ranks[query_idx, ground_truth["part"].to_numpy()] + 1
    is_holdout = np.isin(
        ground_truth["query_id"].to_numpy(), holdout_rows["vec_id"].to_numpy()
    )
    # A table too small for a holdout set fits in a single partition, where search is exact.
    if not is_holdout.any():
        return NeighbourIndex(rows, router, 1, 1.0)
    probes = int(
        np.quantile(required_probes[~is_holdout], target_recall, method="higher")
    )
    return NeighbourIndex(
        rows, router, probes, float((required_probes[is_holdout] <= probes).mean())
    )


def search(
    index: NeighbourIndex, queries: DataFrame, k: int = 20, block_size: int = 8192
) -> DataFrame:
    """Find `k` approximate nearest rows for each of `queries` (`query_id`, `embedding`), or all if there are fewer.

    Returns `query_id`, `rank`, `vec_id` and `score`, the inner product in double precision. Ties go to the
    smaller id, and self-matches by id are excluded. Queries are filtered and deduplicated like indexed rows.
    A query probes additional partitions until they contain enough candidates.
    """
    row_counts = _count_partition_rows(index.rows.select("part"), index.router)
    query_df = _deduplicate_by_id(queries, "query_id")
    query_df = materialize(
        _route_to_partitions(query_df, index.router, index.probes, row_counts, k + 1)
    )
    query_df = query_df.select(
        "query_id", "embedding", F.explode("parts").alias("part")
    )
    partition_sizes = row_counts, _count_partition_rows(
        query_df.select("part"), index.router
    )
    return _search_partitions(
        index.rows, query_df, partition_sizes, k, block_size
    ).select("query_id", "rank", "vec_id", "score")


def build_neighbour_graph(
    spark: SparkSession, sample: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the row indices of each vector's `GRAPH_DEGREE` nearest neighbours, computed exactly with Spark."""
    sample_table = pa.table({"vec_id": np.arange(len(sample)), "embedding": sample})
    rows = materialize(spark.createDataFrame(sample_table).withColumn("part", F.lit(0)))
    queries = rows.toDF("query_id", "embedding", "part")
    partition_sizes = ([len(sample)], [len(sample)])
    edges = _search_partitions(
        rows, queries, partition_sizes, GRAPH_DEGREE, GRAPH_BLOCK
    ).toArrow()
    sorted_edges = edges.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    return sorted_edges["vec_id"].to_numpy().reshape(-1, GRAPH_DEGREE)


def _search_partitions(
    rows: DataFrame, queries: DataFrame, partition_sizes: tuple, k: int, block_size: int
) -> DataFrame:
    """Return the top `k` rows across each query's partitions. `partition_sizes` is (row counts, query counts)."""
    row_blocks, query_blocks = (
        F.lit(np.maximum(1, np.ceil(np.divide(counts, block_size))).astype(np.int32))[
            F.col("part")
        ]
        for counts in partition_sizes
    )
    tile_keys = ["part", "query_block", "row_block"]
    queries = _replicate_to_tiles(
        queries, "query_id", ("query_block", query_blocks), ("row_block", row_blocks)
    ).groupBy(tile_keys)
    rows = _replicate_to_tiles(
        rows, "vec_id", ("row_block", row_blocks), ("query_block", query_blocks)
    ).groupBy(tile_keys)
    return _top_k_hits(
        queries.cogroup(rows).applyInArrow(
            lambda left, right: _rerank(left, right, k), HITS_DDL
        ),
        k,
    )


def _deduplicate_by_id(vectors: DataFrame, id_column: str) -> DataFrame:
    rows = (
        vectors.filter(is_valid_embedding())
        .select(F.col(id_column).cast("long"), "embedding")
        .dropna()
    )
    return rows.groupBy(id_column).agg(F.min("embedding").alias("embedding"))


def _route_to_partitions(
    rows: DataFrame,
    router: Router,
    probes: int,
    row_counts: np.ndarray | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Add `parts`: the `probes` most probable partitions, extended until their `row_counts` reach `min_rows` in total.

    Vectors whose dimension does not match the router's go only to the extra partition, `router.partitions`.
    """
    row_counts = np.zeros(router.partitions) if row_counts is None else row_counts

    def route_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            order = np.argsort(-router.logits(as_matrix(vectors)), axis=1).astype(
                np.int32
            )
            is_probed = (np.arange(router.partitions) < probes) | (
                row_counts[order].cumsum(axis=1) - row_counts[order] < min_rows
            )
            partition_ids = pa.ListArray.from_arrays(
                counts_to_offsets(is_probed.sum(axis=1)), order[is_probed]
            )
            yield pa.StructArray.from_arrays([partition_ids], ["parts"])

    is_routable = F.size("embedding") == len(router.weights)
    fallback_rows = rows.filter(~is_routable).withColumn(
        "parts", F.array(F.lit(router.partitions))
    )
    return with_arrow_columns(
        rows.filter(is_routable), route_batches, "parts array<int>", F.col("embedding")
    ).union(fallback_rows)


def _count_partition_rows(rows: DataFrame, router: Router) -> np.ndarray:
    counts = dict(rows.groupBy("part").count().collect())
    return np.array(
        [counts.get(partition_id, 0) for partition_id in range(router.partitions + 1)]
    )


def _replicate_to_tiles(
    rows: DataFrame,
    id_column: str,
    hash_axis: tuple[str, Column],
    replica_axis: tuple[str, Column],
) -> DataFrame:
    """Hash each row into one block of `hash_axis` and replicate it across all blocks of `replica_axis`.

    Each axis is a (column name, block count) pair.
    """
    bucketed_rows = rows.withColumn(
        hash_axis[0], F.pmod(F.hash(id_column), hash_axis[1])
    )
    return bucketed_rows.withColumn(
        replica_axis[0], F.explode(F.sequence(F.lit(0), replica_axis[1] - 1))
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _scan_batches(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _rerank(queries, pa.table(batch), k).to_batches()


def _prune_candidates(rows: pa.Table, k: int) -> pa.Table:
    """Keep the `k` + 1 smallest ids per distinct vector. Duplicates tie, so the rest cannot reach the top `k`."""
    matrix = np.ascontiguousarray(as_matrix(rows["embedding"]))
    _, group_ids, group_sizes = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    return rows.take(
        np.lexsort((rows["vec_id"].to_numpy(), group_ids))[
            concat_ranges(0, group_sizes) <= k
        ]
    )


def _rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest rows among those of the same dimension."""
    if not queries.num_rows or not rows.num_rows:
        return HITS_SCHEMA.empty_table()
    query_dims, row_dims = (
        pc.list_value_length(table["embedding"]).to_numpy() for table in (queries, rows)
    )
    shared_dims = np.intersect1d(query_dims, row_dims)
    hits = [
        _find_nearest_rows(
            queries.filter(query_dims == dim), rows.filter(row_dims == dim), k
        )
        for dim in shared_dims
    ]
    return pa.concat_tables([HITS_SCHEMA.empty_table(), *hits])


def _find_nearest_rows(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest rows. All vectors must have the same dimension.

    Rounding in a matrix product depends on position, so identical vectors can score differently. The product is
    therefore only used to shortlist candidates, with a tolerance for that error. Final scores are summed in
    component order so that ties are exact.
    """
    rows = _prune_candidates(rows, k)
    vec_ids = rows["vec_id"].to_numpy()
    partition_ids = rows["part"].to_numpy()
    components = as_matrix(rows["embedding"]).T.astype(np.float64, order="C")
    hits = []
    for batch in queries.to_batches(QUERY_BATCH_SIZE):
        query_ids = batch["query_id"].to_numpy()
        query_matrix = as_matrix(batch["embedding"]).astype(np.float64)
        is_candidate = query_ids[:, None] != vec_ids
        approx_scores = np.where(is_candidate, query_matrix @ components, -np.inf)
        tolerance = 1e-12 * np.abs(query_matrix) @ np.abs(components).max(axis=1)
        threshold = (
            np.partition(approx_scores, -min(k, len(vec_ids)), axis=1)[
                :, -min(k, len(vec_ids))
            ]
            - tolerance
        )
        query_idx, row_idx = np.nonzero(
            is_candidate & (approx_scores >= threshold[:, None])
        )
        scores = np.zeros(len(query_idx))
        for query_component, row_component in zip(query_matrix.T, components):
            scores += query_component[query_idx] * row_component[row_idx]
        top_k = np.lexsort((vec_ids[row_idx], -scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        hits.append(
            pa.record_batch(
                [
                    query_ids[query_idx[top_k]],
                    vec_ids[row_idx[top_k]],
                    scores[top_k],
                    partition_ids[row_idx[top_k]],
                ],
                schema=HITS_SCHEMA,
            )
        )
    return pa.Table.from_batches(hits, HITS_SCHEMA)
