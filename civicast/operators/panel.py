"""Gap-free key x day panels.

A panel row exists for every key and every day of a calendar, so row offsets
in a per-key window equal day offsets. Events are aggregated to daily counts
first (partial aggregation on the map side, one shuffle on key and day), so
the expensive work scales with the events and the panel with keys x days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_spine(df: DataFrame, day_col: str, name: str = "asof_date") -> DataFrame:
    """One row per date from the earliest to the latest `day_col`, inclusive.

    Bounds come from a single global aggregate; no rows reach the driver."""
    bounds = df.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(name)).where(F.col(name).isNotNull())


def key_date_grid(keys: DataFrame, calendar: DataFrame, date_col: str = "asof_date") -> DataFrame:
    """Every key row paired with every calendar date.

    The calendar's bounds enter as scalar subqueries and each key explodes its
    own date sequence, so the grid is generated in parallel across key
    partitions without a join."""
    lo = calendar.select(F.min(date_col)).scalar()
    hi = calendar.select(F.max(date_col)).scalar()
    return keys.select(*keys.columns, F.explode(F.sequence(lo, hi)).alias(date_col))


def densify(grid: DataFrame, counts: DataFrame, on: list[str], fill: dict[str, Column | int]) -> DataFrame:
    """Left-join counts onto the grid; misses become the fill value.

    Plain equality: a NULL key in the grid never matches a count."""
    joined = grid.join(counts, on=on, how="left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v) if not isinstance(v, Column) else v)
                               for c, v in fill.items()})
