"""Percent changes and rounding as native column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round to two places, half away from zero on the double's shortest
    decimal text (Spark's ``round`` on doubles), so 1.005 gives 1.01."""
    return F.round(x, 2)


def pct_change(close: Column, base: Column) -> Column:
    """``round((close - base) * 100 / base, 2)``; null when either side is
    null or the base is zero.  The multiplication comes first, as in the marts."""
    return round2(F.try_divide((close - base) * F.lit(100.0), base))


def nan_to_null(x: Column) -> Column:
    """Turn NaN into null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(x), x)
