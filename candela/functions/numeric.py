"""Numeric expressions with the semantics the indicators need."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to `digits` decimals the way NumPy does.

    The value is scaled, rounded half to even with `rint` and scaled back, so
    100.5 gives 100 and 1.015 gives 1.01 at two decimals. Adding 0.0 turns a
    negative zero into zero. Spark's `round` rounds halves up and `bround`
    rounds the exact decimal, so neither matches.
    """
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that gives NULL instead of failing or returning infinity on zero."""
    return F.try_divide(numerator, denominator)


def nan_to_null(col: Column) -> Column:
    """NaN means missing: map it to NULL so comparisons and aggregates skip it."""
    return F.nanvl(col, F.lit(None).cast("double"))
