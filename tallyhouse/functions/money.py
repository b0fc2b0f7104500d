"""Monetary arithmetic that is deterministic to the penny regardless of partitioning.

Amounts are summed as whole pence. A double represents integers exactly up to 2^53, about 90 trillion
pounds, so these sums are as exact as decimal sums, much cheaper, and cannot raise an overflow error on an outlier.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by price and round to 2 decimal places, half away from zero: 1.005 becomes 1.01."""
    return F.round(quantity * unit_price, 2)


def to_pence(amount: Column | str) -> Column:
    """Convert pounds to whole pence. The amount must already be rounded to 2 decimal places."""
    return F.rint((F.col(amount) if isinstance(amount, str) else amount) * 100)


def to_pounds(amount_in_pence: Column) -> Column:
    """Convert pence, possibly fractional after averaging, to pounds rounded half up to 2 decimal places."""
    return F.round(amount_in_pence) / 100


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of amounts in pounds, or null if there are none."""
    return F.sum(to_pence(amount)) / 100


def money_difference(left: Column | str, right: Column | str) -> Column:
    """Return `left` minus `right`, exact to the penny."""
    return (to_pence(left) - to_pence(right)) / 100


def percent_change(previous: Column, current: Column) -> Column:
    """Return the percentage change from `previous` to `current`, or null if `previous` is null or zero."""
    return F.try_divide(100 * (current - previous), previous)
