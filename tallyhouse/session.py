"""Spark session configuration, partitioning helpers and shared storage for intermediate results."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
STORED_BYTES_PER_TASK = 8 * 1024 * 1024
SOURCE_PLAN_NODES = ("LogicalRelation", "LogicalRDD")
# Spark's estimates exceed this threshold for sources of unknown size (e.g. JDBC tables) and their projections.
UNKNOWN_SIZE = 2**50

# Applied only if not already set on the session.
DEFAULTS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single account's rows compress so well that sorting 64 MB of them fills a task's memory.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # 1 MB of Parquet holds about 100,000 rows, enough to justify a separate task when cores are idle.
    "spark.sql.files.openCostInBytes": "1m",
    # A task that sorts or aggregates holds its entire input, and 128 MB would be over eight million rows.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Arrow batches default to 10,000 rows, which for embeddings would be 60 MB before any copies in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_temp_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("short_lived_steps")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        "spark.ui.enabled", "false"
    )
    # A job or micro-batch needs more than the default 100 codegen cache entries, and the next one reuses them.
    builder = builder.config("spark.sql.codegen.cache.maxEntries", "1000")
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC to match invoice timestamps and month boundaries, and apply `DEFAULTS`."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partition count for a stage that is compute-intensive relative to its input size.

    Scales with the source table sizes of `df`. The minimum is the configured shuffle partitions, or one per core.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = [leaves.apply(i) for i in range(leaves.size())]
    source_sizes = [
        int(node.stats().sizeInBytes())
        for node in leaf_nodes
        if node.nodeName() in SOURCE_PLAN_NODES
    ]
    total_bytes = sum(size for size in source_sizes if size < UNKNOWN_SIZE)
    return max(
        _get_shuffle_partitions(df.sparkSession), total_bytes // STORED_BYTES_PER_TASK
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(
            "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)
        )
    )


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by `keys`, using `estimate_num_partitions` for large inputs and letting AQE size small ones."""
    num_partitions = estimate_num_partitions(df)
    if num_partitions > _get_shuffle_partitions(df.sparkSession):
        return df.repartitionByRange(num_partitions, *keys)
    return df.repartitionByRange(*keys)


def repartition_for_compute(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by `keys` (round-robin if none), using the larger of `estimate_num_partitions` and `at_least`."""
    return df.repartition(max(estimate_num_partitions(df), at_least), *keys)


def repartition_deterministically(
    df: DataFrame, key: str, at_least: int = 1
) -> DataFrame:
    """Repartition and sort by `key` so that algorithms that sample rows by position are reproducible."""
    return repartition_for_compute(df, key, at_least=at_least).sortWithinPartitions(key)


@contextmanager
def cached(df: DataFrame) -> Iterator[None]:
    """Persist `df` for the duration of the block, for use by iterative algorithms."""
    df.persist()
    try:
        yield
    finally:
        df.unpersist()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory. It is deleted on application exit."""
    return f"{files.TemporaryFolder(spark, shared_folder(spark)).path}/{label}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back. The files are kept until application exit.

    The result survives executor loss. Spark also knows its actual size, so it is broadcast only if it
    is small. Joining a materialized aggregate, unlike a lazy one, lets Spark split skewed partitions.
    """
    spark = df.sparkSession
    folder = files.TemporaryFolder(spark, shared_folder(spark))
    _temp_folders.get([]).append(folder)
    df.write.parquet(folder.path, mode="append")
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """On exit, delete the files written by `materialize` within this block. Required for long-running jobs."""
    folders = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            folder.remove()
