"""Numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, places: int, scale: int = 0) -> Column:
    """``numerator / denominator`` rounded half-up to ``places`` decimals on
    the exact decimal quotient (a binary double such as 18.885 would round
    down).  ``scale`` is the number of decimals the numerator carries.
    NULL when the denominator is 0."""
    num = numerator.cast(f"decimal(20,{scale})")
    den = denominator.cast("decimal(20,0)")
    return F.round(F.try_divide(num, F.when(den != 0, den)), places).cast("double")
