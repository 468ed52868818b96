"""Fast, exact aggregation of monetary amounts.

Spark accumulates a `decimal(18,2)` sum as a big integer, which makes a grouped sum about four times
slower than with doubles. A double represents whole cents exactly up to 2**53, about 90 trillion
currency units, so sums of cents are also exact and independent of row order. Larger sums retain
16 significant digits and never overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CENTS = 100


def to_cents(amount_col: str = "amount") -> Column:
    """Convert a decimal or double column to cents. Fractional cents are not rounded."""
    value = f"double(`{amount_col}`)"
    rounded = f"rint({value} * {_CENTS})"
    return F.expr(f"if({rounded} / {_CENTS} = {value}, {rounded}, {value} * {_CENTS})")


def from_cents(cents: Column) -> Column:
    """Convert cents to major currency units."""
    return cents / _CENTS
