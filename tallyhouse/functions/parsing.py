"""Lenient parsers for raw string fields. Invalid values become null regardless of ANSI mode.

Each parser validates against a regex before casting, because Spark's casts accept values that are invalid
in an extract ('NaN', '1d', dates without a time) and each failed try_cast incurs the cost of an exception.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
INTEGER_WITH_FRACTION_PATTERN = r"^[+-]?[0-9]++\.?[0-9]*\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Spark pushes a filter below a projection by duplicating the expression, but cannot push it below a generator.
    """
    return F.explode(F.array(expr))


def trimmed_text(field: Column) -> Column:
    """Trim surrounding spaces, or return null for an empty field. Tabs and non-breaking spaces are preserved."""
    return F.when(field != "", F.trim(field))


def whole_number(field: Column) -> Column:
    """Parse a 64-bit identifier. Any fractional part is truncated because spreadsheets turn 811 into '811.0'."""
    text = F.trim(field)
    return F.when(
        text.rlike(INTEGER_WITH_FRACTION_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def finite_number(field: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a finite double."""
    text = F.trim(field)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def exact_timestamp(field: Column) -> Column:
    """Parse a valid yyyy-MM-dd HH:mm:ss timestamp in the session time zone."""
    text = F.trim(field)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))
