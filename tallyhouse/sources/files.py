"""Utilities for small metadata files on the Hadoop file system Spark is configured to use."""

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_stats(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of a file, or of each file in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        (s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in statuses
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")


class TemporaryFolder:
    """A temporary directory under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/step-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def _record_names(spark: SparkSession, journal_dir: str) -> list[str]:
    return [name for name in list_names(spark, journal_dir) if name.endswith(".json")]


def append_record(
    spark: SparkSession, journal_dir: str, record: dict, seq_num: int | None = None
) -> None:
    """Atomically append a JSON record with a sequence number and timestamp to a journal directory.

    If `seq_num` is given, the write fails when a concurrent writer has already committed that number.
    """
    seq_num = seq_num or 1 + max(
        (int(name.removesuffix(".json")) for name in _record_names(spark, journal_dir)),
        default=0,
    )
    temp_path = f"{journal_dir}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            json.dumps(
                {
                    "number": seq_num,
                    **record,
                    "recorded_at": datetime.now(UTC).isoformat(),
                }
            ).encode()
        )
    finally:
        stream.close()
    move(spark, temp_path, f"{journal_dir}/{seq_num:010d}.json")


def latest_record(spark: SparkSession, journal_dir: str) -> dict | None:
    """Return the latest record in a journal directory, or None if there are no records."""
    names = _record_names(spark, journal_dir)
    if not names:
        return None
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{journal_dir}/{names[-1]}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
