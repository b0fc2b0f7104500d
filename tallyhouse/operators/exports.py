"""Parsing for CSV exports from branches, stored as one row per file (`file_name`, `content`).

Spark's CSV reader applies one column order to all files. Column order varies between these exports, so
each file is parsed using its own header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import (
    INTEGER_PATTERN,
    prevent_filter_pushdown,
    exact_timestamp,
    finite_number,
    trimmed_text,
)
from tallyhouse.schemas import RAW_FIELDS
from tallyhouse.session import repartition_for_compute, materialize

# Matches a comma followed by a quoted field (with inner quotes doubled) or an unquoted field.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

LARGE_FILE_BYTES = 1024 * 1024

# Column types from the narrowest to the widest.
CANDIDATE_TYPES = ("bigint", "double", "timestamp", "string")


def _split_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _extract_record_lines(exports: DataFrame) -> DataFrame:
    """Return each data `line` with its header's column count (`width`) and `RAW_FIELDS` indices (`places`)."""
    all_lines = F.split(F.regexp_replace("content", r"^\x{FEFF}", ""), r"[\r\n]")
    header = F.transform(
        _split_fields(F.get("lines", 0)), lambda name: F.lower(F.trim(_unquote(name)))
    )
    field_indices = F.array(
        *[F.array_position("header", name).cast("int") - 1 for name in RAW_FIELDS]
    )
    return (
        exports.select(
            "file_name",
            F.filter(all_lines, lambda line: F.trim(line) != "").alias("lines"),
        )
        .withColumn("header", header)
        .select(
            "file_name",
            "lines",
            F.size("header").alias("width"),
            field_indices.alias("places"),
        )
        .select(
            "file_name",
            "width",
            "places",
            F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"),
        )
    )


def parse_export_records(
    exports: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse records into trimmed bronze rows, flagged `malformed` if the field count differs from the header's.

    Header names may appear in any case and order. Missing columns are null. Lines from large files are
    repartitioned before parsing; smaller files are not shuffled.
    """
    is_large = F.octet_length("content") > large_file_bytes
    large_file_lines = repartition_for_compute(
        _extract_record_lines(exports.filter(is_large))
    )
    fields = F.transform(_split_fields(F.col("line")), _unquote)
    records = (
        _extract_record_lines(exports.filter(~is_large))
        .union(large_file_lines)
        .withColumn("fields", prevent_filter_pushdown(fields))
    )
    values = [
        F.get("fields", F.col("places")[index]) for index in range(len(RAW_FIELDS))
    ]
    return records.select(
        *[trimmed_text(value).alias(name) for name, value in zip(RAW_FIELDS, values)],
        (F.size("fields") != F.col("width")).alias("malformed"),
        F.col("file_name").alias("source_file"),
        F.current_timestamp().alias("ingested_at"),
    )


def build_export_manifest(exports: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per file, including empty files, with counts of its `parse_export_records` output."""
    counts = records.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("lines"),
        F.count_if("malformed").alias("malformed_lines"),
        F.count_distinct("invoiceno").alias("invoices"),
    )
    return (
        exports.select("file_name", "landed_at")
        .join(counts, "file_name", "left")
        .fillna(0)
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer each column's narrowest type per file and flag schema drift from its most common type."""
    value = F.col("value")
    type_checks = [
        value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull(),
        finite_number(value).isNotNull(),
        exact_timestamp(value).isNotNull(),
    ]
    matching_types = [
        F.when(F.bool_and(F.when(value.isNotNull(), check)), type_index)
        for type_index, check in enumerate(type_checks)
    ]
    column_types = materialize(
        records.filter(~F.col("malformed"))
        .unpivot("source_file", list(RAW_FIELDS), "column_name", "value")
        .groupBy("source_file", "column_name")
        .agg(
            F.count(value).alias("filled"),
            F.coalesce(*matching_types, F.lit(CANDIDATE_TYPES.index("string"))).alias(
                "kind"
            ),
        )
    )
    most_common_types = column_types.groupBy("column_name").agg(
        F.mode("kind", deterministic=True).alias("usual")
    )
    type_names = F.lit(list(CANDIDATE_TYPES))
    return column_types.join(F.broadcast(most_common_types), "column_name").select(
        F.col("source_file").alias("file_name"),
        "column_name",
        "filled",
        F.get(type_names, "kind").alias("inferred_type"),
        F.get(type_names, "usual").alias("usual_type"),
        (F.col("kind") != F.col("usual")).alias("drifted"),
    )
