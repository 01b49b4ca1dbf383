"""Numeric scalar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, digits: int) -> Column:
    """Round half away from zero on the decimal value, returned as double.

    Rounding a binary double directly is engine dependent (1.005 may become 1.0 or
    1.01); going through ``decimal(38,12)`` rounds the printed value instead, the
    way a warehouse ``ROUND`` reads it.
    """
    return F.round(col.cast("decimal(38,12)"), digits).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` or null when ``den`` is null or zero (never raises)."""
    return F.try_divide(num, F.nullif(den, F.lit(0)))
