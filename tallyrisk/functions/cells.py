"""Parsers for raw CSV cells. A cell is missing, valid or unparsable; parsing never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrisk.functions.numbers import finite_or_null

# Strings that represent a missing value in source files.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Spark's casts also accept "45.10D" and "2025", so validate the format before casting.
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"
_FULL_DATE = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]|\z)"


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null, empty or a missing-value marker. Never returns null."""
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def null_if_missing(cell: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def parse_number(cell: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null."""
    return F.when(cell.rlike(_NUMBER), finite_or_null(cell.try_cast("double")))


def parse_timestamp(cell: Column) -> Column:
    """The zoneless time that a cell spells exactly like 2025-03-04T09:30:00, else null."""
    return F.when(cell.rlike(_TIMESTAMP), cell.try_cast("timestamp_ntz"))


def parse_iso_time(cell: Column) -> Column:
    """Like `parse_timestamp`, but accept a full date with any optional time component."""
    return F.when(cell.rlike(_FULL_DATE), cell.try_cast("timestamp_ntz"))


def is_unparsable(cell: Column, parsed: Column) -> Column:
    """Check whether a non-missing cell failed to parse. Never returns null."""
    return parsed.isNull() & ~is_missing(cell)
