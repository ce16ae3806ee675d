"""Top-1-per-group picks expressed as aggregations.

`max(struct(...))` is an ordinary aggregate, so Spark combines it on the map
side before the shuffle: a group holding millions of identical rows is
reduced inside each task and never lands whole in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_greatest(df: DataFrame, keys: list[str], ordering: list[Column], payload: list[str]) -> DataFrame:
    """Per group, the row whose `ordering` tuple is greatest (NULL lowest).

    Returns the key columns plus `payload` columns of the chosen row."""
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(ordering)]
    pay_fields = [F.col(c).alias(f"__p_{c}") for c in payload]
    best = F.max(F.struct(*order_fields, *pay_fields)).alias("__best")
    agg = df.groupBy(*keys).agg(best)
    return agg.select(*keys, *[F.col(f"__best.__p_{c}").alias(c) for c in payload])


def top_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int = 1,
                rank_col: str | None = None) -> DataFrame:
    """The first n rows of each group by `order` (a window with row_number),
    optionally keeping the 1-based rank in `rank_col`.

    For groups of aggregated rows such as holiday dates or per-month slug
    counts; Spark applies the limit inside each task before the shuffle
    (WindowGroupLimit), so at most n rows per group and task travel."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "__rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)
