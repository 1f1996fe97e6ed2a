"""Numeric rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """The value if it is a finite number, else NULL (NaN and ±inf become NULL)."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_finite(c: Column) -> Column:
    """True for a non-NULL finite number."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even at `places` decimals, as rint(x * 10^n) / 10^n."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def truncate_int(c: Column, to: str = "int") -> Column:
    """Truncate a double toward zero; out-of-range or non-finite gives NULL."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(
        F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).try_cast(to)
    )
