"""DataFrame transformations shared by several operators."""

import functools
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import as_list_array, as_matrix
from tallyhouse.operators.components import find_connected_components
from tallyhouse.session import configure, materialize, short_lived_steps

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TEXT_KEY = ["id", "text_hash"]
ELEMENTS_PER_ROW = 32


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at 4 MB unless already configured, as Python workers allocate many times the batch size."""
    conf = configure(df.sparkSession).conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, "4m"))
    return df


@contextmanager
def changed_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that cleans up intermediate data, yielding a function to materialize results that outlive it.

    Shuffle files are deleted as each intermediate result is materialized, and the intermediate results are
    deleted on exit. Retained results belong to the enclosing scope, if there is one.
    """
    outer_context = copy_context()
    with changed_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"), short_lived_steps():
        yield functools.partial(outer_context.run, materialize)


def stored_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run eagerly inside `passing_steps` and materialize its result in the shared directory."""

    @functools.wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with passing_steps(
            limit_arrow_batch_size(df).sparkSession
        ) as materialize_result:
            return materialize_result(job(df, *args, **kwargs))

    return wrapper


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, converting nulls to empty strings and replacing invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_key_columns() -> list[Column]:
    """Return a composite document key that handles null or duplicate ids and avoids skew from duplicate texts."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_arrow_columns(
    df: DataFrame, func: Callable, schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in `schema`. `func` maps a partition's Arrow batches of `input_cols` to struct arrays."""

    @F.arrow_udf(f"struct<{schema}>")
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    return with_struct_fields(
        limit_arrow_batch_size(df), compute_columns.asNondeterministic()(*input_cols)
    )


def sum_batch_arrays(
    df: DataFrame, batch_func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum the arrays of fixed `shape` that `batch_func` returns per batch. Partial sums are merged on executors."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(num_chunks * ELEMENTS_PER_ROW)
        for batch in batches:
            total[:size] += batch_func(batch).ravel()
        chunks = total.reshape(num_chunks, ELEMENTS_PER_ROW)
        nonzero_idx = np.flatnonzero(chunks.any(axis=1))
        yield pa.record_batch(
            {"part": nonzero_idx, "sums": as_list_array(chunks[nonzero_idx])}
        )

    size = math.prod(shape)
    num_chunks = math.ceil(size / ELEMENTS_PER_ROW)
    sums = F.array([F.sum(F.col("sums")[i]) for i in range(ELEMENTS_PER_ROW)]).alias(
        "sums"
    )
    chunk_sums = limit_arrow_batch_size(df).mapInArrow(
        sum_partition, "part long, sums array<double>"
    )
    chunk_sums = chunk_sums.groupBy("part").agg(sums).toArrow()
    total = np.zeros((num_chunks, ELEMENTS_PER_ROW))
    if chunk_sums.num_rows:
        total[chunk_sums["part"].to_numpy()] = as_matrix(chunk_sums["sums"])
    return total.ravel()[:size].reshape(shape)


def assign_tiles(
    df: DataFrame, group_col: str, member_col: str, block_size: int
) -> DataFrame:
    """Partition groups into bounded-size tiles so that every pair of members in a group shares a tile.

    Each group is hashed into blocks of about `block_size` rows. A tile (`group_col`, `low`, `high`) contains two
    blocks, or one if `low` = `high`. Partitions are sorted by tile and `block`. Single-row groups are dropped.
    """
    sizes_df = df.groupBy(group_col).count().filter(F.col("count") > 1)
    sizes_df = materialize(
        sizes_df.select(
            group_col, F.ceil(F.col("count") / block_size).cast("int").alias("blocks")
        )
    )
    tiled_df = df.join(sizes_df, group_col).withColumn(
        "block", F.pmod(F.xxhash64(member_col), F.col("blocks"))
    )
    tiled_df = tiled_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiled_df = tiled_df.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    tile_key = [group_col, "low", "high"]
    return (
        tiled_df.drop("blocks", "other")
        .repartition(*tile_key)
        .sortWithinPartitions(*tile_key, "block")
    )


def propagate_component_min(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Set each `node`'s `least` to the minimum over its connected component in `edges_df` (`node`, `partner`)."""
    components_df = find_connected_components(edges_df, "node", "partner")
    labelled_df = materialize(
        nodes_df.join(components_df, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_min_df = materialize(
        labelled_df.groupBy("root").agg(F.min("least").alias("least"))
    )
    return materialize(
        labelled_df.drop("least").join(component_min_df, "root").drop("root")
    )
