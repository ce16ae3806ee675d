"""Null-safe arithmetic used by ratios and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double; NULL when either is NULL or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """current / previous - 1; NULL when previous is NULL or 0."""
    return safe_div(current, previous) - F.lit(1.0)
