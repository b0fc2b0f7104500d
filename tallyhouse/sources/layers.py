"""Versioned Parquet storage for the bronze, silver and gold layers and their derived tables.

    <path>/_rows/_part=<name>/       data files from a single write
    <path>/_<annex>/_part=<name>/    auxiliary tables for that part
    <path>/_published/               commit log; the latest record lists the active parts

Storage is append-only. A writer adds a part and then commits it, so readers see either the previous
snapshot or the new one, even if the writer fails. The storage owner must clean up superseded parts.
The underscore prefixes prevent a plain Parquet reader from picking them up.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import configure
from tallyhouse.sources import files

PART = "_part"
JOURNAL = "_published"
# Codes, labels and pseudonyms overflow Parquet's dictionaries in large tables and compress poorly with Snappy.
LINE_COMPRESSION = "zstd"


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(
            *[
                F.lit(None).cast(f.dataType).alias(f.name)
                for f in _to_struct_type(schema)
            ]
        )
        .limit(0)
    )


@dataclass(frozen=True)
class Layer:
    """A snapshot of a layer: its active `parts`, oldest first, and the commit metadata in `facts`."""

    spark: SparkSession
    path: str
    version: int = 0
    parts: tuple[str, ...] = ()
    facts: Mapping = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str, missing_ok: bool = True) -> "Layer":
        """Load the latest snapshot. A layer with no commits has no parts."""
        commit = files.latest_record(spark, f"{path}/{JOURNAL}")
        if commit:
            return cls(
                configure(spark),
                path,
                commit["number"],
                tuple(commit["parts"]),
                commit["facts"],
            )
        if not missing_ok:
            raise FileNotFoundError(f"No layer is published at {path}")
        return cls(configure(spark), path)

    def _folder(self, annex: str) -> str:
        return f"{self.path}/_{annex or 'rows'}"

    def read(
        self,
        schema: StructType | str,
        parts: Sequence[str] | None = None,
        annex: str = "",
    ) -> DataFrame:
        """Read the given parts (default: all active parts) with `schema`, which may include `PART`."""
        struct_type = _to_struct_type(schema)
        base_path = self._folder(annex)
        paths = [
            f"{base_path}/{PART}={part}"
            for part in (self.parts if parts is None else parts)
        ]
        if not paths:
            return empty_table(self.spark, struct_type)
        return (
            self.spark.read.schema(struct_type)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*struct_type.names)
        )

    def new_part(self) -> str:
        """Generate a part name that sorts after all committed ones. Fail if the path holds non-layer data."""
        if not self.version:
            names = files.list_names(self.spark, self.path)
            if names and JOURNAL not in names:
                raise FileExistsError(
                    f"{self.path} is not a layer: it holds {names[0]}"
                )
            files.make_folder(self.spark, f"{self.path}/{JOURNAL}")
        return f"{self.version + 1:010d}-{uuid.uuid4().hex}"

    def write(
        self,
        df: DataFrame,
        part: str,
        *partition_by: str,
        sort_by: str = "",
        annex: str = "",
        rebalance: bool = True,
        compression: str | None = None,
    ) -> DataFrame:
        """Write an uncommitted part and return a DataFrame that reads it back.

        Rebalancing splits a large partition across tasks and writes a small one as a single file. Disable it
        if each task already holds rows from only a few partitions.
        """
        output_df = (
            df.hint("rebalance", *partition_by) if partition_by and rebalance else df
        )
        if sort_by:
            output_df = output_df.sortWithinPartitions(*partition_by, sort_by)
        part_path = f"{self._folder(annex)}/{PART}={part}"
        output_df.write.parquet(
            part_path, partitionBy=list(partition_by), compression=compression
        )
        return self.read(df.schema, [part], annex)

    def publish(self, parts: Sequence[str], **facts) -> "Layer":
        """Commit `parts` as the full snapshot. Fail if another writer has committed since the layer was opened."""
        commit = {"parts": list(parts), "facts": facts}
        files.append_record(
            self.spark, f"{self.path}/{JOURNAL}", commit, self.version + 1
        )
        return Layer(self.spark, self.path, self.version + 1, tuple(parts), facts)

    def add(self, part: str, **facts) -> "Layer":
        """Commit an additional part, merging `facts` into the existing metadata."""
        return self.publish([*self.parts, part], **{**self.facts, **facts})

    def parts_after(self, last_part: str | None) -> tuple[str, ...] | None:
        """Return the parts added after `last_part`, or None if the layer has since been replaced."""
        return (
            self.parts[self.parts.index(last_part) + 1 :]
            if last_part in self.parts
            else None
        )

    def superseded_folders(self) -> list[str]:
        """List the directories of superseded parts. They can be deleted once no reader is using them."""
        table_paths = [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name.startswith("_")
        ]
        active_dirs = {f"{PART}={part}" for part in self.parts}
        next_version_prefix = f"{PART}={self.version + 1:010d}"
        return [
            f"{table_path}/{name}"
            for table_path in table_paths
            for name in files.list_names(self.spark, table_path)
            if name.startswith(PART)
            and name < next_version_prefix
            and name not in active_dirs
        ]


def read_layer(
    spark: SparkSession, path: str, schema: StructType | str, missing_ok: bool = False
) -> DataFrame:
    """Read a layer with its columns in schema order. With `missing_ok`, a layer with no commits reads as empty."""
    return Layer.open(spark, path, missing_ok).read(schema)


def replace_layer(
    df: DataFrame,
    path: str,
    *partition_by: str,
    sort_by: str = "",
    compression: str | None = None,
    **facts,
) -> DataFrame:
    """Atomically replace a layer and return the stored data. `df` may read from the layer being replaced."""
    layer = Layer.open(df.sparkSession, path)
    part = layer.new_part()
    stored_df = layer.write(
        df, part, *partition_by, sort_by=sort_by, compression=compression
    )
    layer.publish([part], **facts)
    return stored_df


def drop_replaced_rows(
    df: DataFrame, replaced_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Drop rows whose key appears in a later part of `replaced_df`. Both inputs must include `PART`."""
    key_conditions = [
        F.col(f"stored.{name}") == F.col(f"replaced.{name}") for name in key_cols
    ]
    is_later_part = F.col(f"replaced.{PART}") > F.col(f"stored.{PART}")
    return df.alias("stored").join(
        replaced_df.alias("replaced"), [*key_conditions, is_later_part], "left_anti"
    )
