"""Calendar arithmetic on `timestamp_ntz` columns.

Spark's `date_trunc` and `timestamp_diff` convert through the session time zone, which shifts times
near daylight-saving transitions. These functions are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def shift_days(at: Column, days: int) -> Column:
    """Add `days` days to a timestamp, preserving the time of day."""
    return at + F.expr(f"INTERVAL '{days:d}' DAY")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from start to end, which may be less than the date difference."""
    return F.call_function("div", end - start, F.expr("INTERVAL '1' DAY"))


def epoch_micros(at: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function("div", at - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def day_of(at: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return at.cast("date")


def hour_start(at: Column) -> Column:
    """Truncate a timestamp to the hour."""
    micros = epoch_micros(at)
    return from_epoch_micros(micros - F.pmod(micros, 3600 * MICROS_PER_SECOND))


def week_start(at: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(day_of(at), "week")


def month_start(at: Column) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(day_of(at), "month")


def month_index(at: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(at) * 12 + F.month(at) - 1


def month_from_index(index: Column) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))


def month_block(index: Column) -> Column:
    """Return the 64-month block that contains a `month_index`."""
    return F.shiftright(index, 6)


def month_bit(index: Column) -> Column:
    """Return the bitmask for a month within its `month_block`.

    Aggregating these with `bit_or` gives a bitmap that fits a fixed-width aggregation buffer, so
    distinct months can be counted without shuffling one row per month.
    """
    return F.call_function("shiftleft", F.expr("1L"), F.pmod(index, 64))
