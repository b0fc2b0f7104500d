"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps grows with the logarithm of a component's size, not with its diameter. Each step is
an aggregation and a join, so a node's adjacency list is never collected in one place. Before the first
step, edges are contracted within each partition, which removes most edges in dense components.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.kernels import EDGES_PER_STRETCH, collapse_edges
from tallyhouse.session import materialize


def find_connected_components(
    links: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root `node` in `links` to its `root`, the minimum node in its component."""
    edges = links.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.hint("rebalance", "low"))
    # Local contraction is more effective on larger partitions, so give each one a full chunk of edges.
    num_partitions = max(1, math.ceil(edges.count() / EDGES_PER_STRETCH))
    edges = materialize(
        edges.coalesce(num_partitions).mapInArrow(collapse_edges, edges.schema)
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("high").agg(F.min("low").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    with_min_neighbour = edges.join(
        _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return with_min_neighbour.select(
        "high", F.coalesce("least", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    with_min_neighbour = edges.join(_min_neighbours(edges), "high")
    return with_min_neighbour.select(
        high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    violates_star = (F.count("*") > 1) & F.bool_or(F.col("end") == "high")
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
