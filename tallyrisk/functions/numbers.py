"""Numeric helpers that return null for undefined results instead of NaN or an error."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) <= sys.float_info.max, value)


def fill_default(value: Column | str, default: Column | float = 0) -> Column:
    """Replace null with `default`."""
    return F.coalesce(value, F.lit(default))


def safe_divide(numerator: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is not positive."""
    return F.when(divisor > 0, numerator.cast("double") / divisor)


def clip_lower(value: Column, bound: float | None) -> Column:
    """Clip the value to a lower bound. Unlike `greatest`, this preserves nulls."""
    return F.when(value < bound, bound).otherwise(value)


def clip_upper(value: Column, bound: float | None) -> Column:
    """Clip the value to an upper bound. Unlike `least`, this preserves nulls."""
    return F.when(value > bound, bound).otherwise(value)


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum the value over rows that match the condition, returning 0 if none match."""
    return fill_default(F.sum(F.when(condition, value)))


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation: null with under two values, exactly 0 if constant."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))
