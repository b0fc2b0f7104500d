"""Read and write directories of Markdown files as DataFrames of `source` (the file name) and `text`."""

import re
from collections.abc import Iterable

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import files

MAX_FILE_NAME_LENGTH = 255


def read_markdown_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty '.md' files at the top level of a directory, preserving their exact bytes.

    Spark treats files whose names start with '_' or '.' as hidden and skips them.
    """
    # Recursive lookup disables partition discovery. Files in subdirectories are then filtered
    # out by path depth, using only the file listing.
    files_df = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True, pathGlobFilter="*.md"
    )
    folder_uri = files.uri(spark, folder)
    depth = len(re.findall("[^/]+", folder_uri)) + 1
    filtered_df = files_df.filter(
        (F.regexp_count("_metadata.file_path", F.lit("[^/]+")) == depth)
        & (F.col("length") > 0)
    )

    @F.arrow_udf("binary")
    def read_contents(names: pa.Array) -> pa.Array:
        (file_system, root), contents = FileSystem.from_uri(folder_uri), []
        for name in names.to_pylist():
            with file_system.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                contents.append(stream.read())
        return pa.array(contents, pa.binary())

    # Hadoop can list files with a colon in the name but cannot open them.
    source = F.substring_index("path", "/", -1)
    has_colon = F.col("_metadata.file_name").contains(":")
    no_colon_df = filtered_df.filter(~has_colon).select(
        source.alias("source"), "content"
    )
    contents_df = no_colon_df.union(
        filtered_df.filter(has_colon).select(source, read_contents(source))
    )
    return contents_df.select("source", F.col("content").cast("string").alias("text"))


def write_markdown_folder(documents_df: DataFrame, folder: str) -> None:
    """Write one file per document from the executors, skipping rows whose `source` is not a valid file name.

    Writes are idempotent, so tasks can safely be retried after an executor failure.
    """
    spark = documents_df.sparkSession
    files.make_folder(spark, folder)
    folder_uri = files.uri(spark, folder)

    def write_partition(rows: Iterable[Row]) -> None:
        file_system, root = FileSystem.from_uri(folder_uri)
        for row in rows:
            with file_system.open_output_stream(
                f"{root}/{row.source}", compression=None
            ) as stream:
                stream.write(row.text.encode())

    source = F.col("source")
    is_valid_name = ~source.rlike(r"[/\x00]|^\.{0,2}\z") & (
        F.octet_length(source) <= MAX_FILE_NAME_LENGTH
    )
    documents_df.filter(is_valid_name).select("source", "text").foreachPartition(
        write_partition
    )
