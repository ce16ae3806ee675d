"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("service_requests", "holidays", "zip_census", "agency_daily_predictions")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return math.floor(v * 1e6 + 0.5) / 1e6
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (int,)):
        return float(v) if False else v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, sql: str, data_dir: str, max_report: int = 5) -> list[str]:
    """Problems found (empty when the results agree as multisets of rows)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ:\n spark  {s_cols}\n duckdb {d_cols}")
        return problems
    norm = lambda rows: Counter(tuple(_num(_norm(v)) for v in r) for r in rows)
    a, b = norm(s_rows), norm(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:max_report]
        only_d = list((b - a).elements())[:max_report]
        problems.append(f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
                        f"{sum((a - b).values())} only in spark, {sum((b - a).values())} only in duckdb")
        for r in only_s:
            problems.append(f" spark : {r}")
        for r in only_d:
            problems.append(f" duckdb: {r}")
    return problems


def _num(v):
    # integers and integral floats compare equal across engines
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v
