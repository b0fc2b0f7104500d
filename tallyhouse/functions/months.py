"""Helpers for representing calendar months as timestamps, labels and sequential indices."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return F.trunc(timestamp, "month").cast("timestamp")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM."""
    return F.date_format(timestamp, "yyyy-MM")


def month_number(timestamp: Column | str) -> Column:
    """Return the month index (months since year 0), so gaps and offsets can use integer arithmetic."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_start(month_index: Column) -> Column:
    """Convert a `month_number` index to the timestamp at the start of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    ).cast("timestamp")


def last_complete_month(as_of_date: Column) -> Column:
    """Return the index of the latest complete month as of the end of `as_of_date`."""
    return month_number(F.date_add(as_of_date, 1)) - 1
