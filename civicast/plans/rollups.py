"""Weekly and monthly rollups of the daily series, with their rolling frames.

Rollups read only the key, date, holiday and count columns of a daily panel;
Catalyst prunes every unused window of the panel away. Period totals are one
row per period (a few hundred weeks over a decade), small enough to
broadcast back to the per-key rows without shuffling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicast.functions.arith import pct_change, safe_div
from civicast.functions.dates import month_start, week_start
from civicast.operators.rolling import Frame, leading, rolling_frames, trailing


def _period_frames(unit: str, leads, sums, means, prev_means=(), prev_sums=(),
                   prev_span: str = "n", prev_unit: str | None = None) -> list[Frame]:
    """Frames of a period series. prev_span 'n' uses [1-2n, -n] (n rows),
    'n1' uses [-2n, -n] (n + 1 rows)."""
    prev_unit = prev_unit or unit
    frames = [leading(f"requests_next_{n}{unit}", n) for n in leads]
    frames += [trailing(f"requests_last_{n}{unit}", "sum", n) for n in sums]
    frames += [trailing(f"avg_requests_last_{n}{unit}", "mean", n) for n in means]
    start = (lambda n: 1 - 2 * n) if prev_span == "n" else (lambda n: -2 * n)
    frames += [Frame(f"avg_requests_prev_{n}{prev_unit}", "mean", start(n), -n) for n in prev_means]
    frames += [Frame(f"requests_prev_{n}{unit}", "sum", start(n), -n) for n in prev_sums]
    return frames


def citywide_weekly_metrics(agency_daily: DataFrame) -> DataFrame:
    """One row per Sunday-start week over all agencies' daily rows."""
    weeks = (agency_daily.groupBy(week_start(F.col("asof_date")).alias("asof_week"))
             .agg(F.count_distinct("agency_code").alias("agency_count"),
                  F.max("holiday_name").alias("holiday_name"),
                  F.count_distinct("asof_date").alias("request_days"),
                  F.sum("requests").cast("long").alias("requests")))
    frames = _period_frames("week", (1, 12), (3, 6, 12), (3, 6, 12), prev_means=(3, 6, 12))
    return rolling_frames(weeks, [], "asof_week", frames, value="requests").select(
        "asof_week", "agency_count", "holiday_name", "request_days", "requests",
        *[f.name for f in frames])


def agency_weekly_metrics(agency_daily: DataFrame) -> DataFrame:
    """One row per agency and week, with the agency's share of the week."""
    rows = (agency_daily.groupBy(week_start(F.col("asof_date")).alias("asof_week"), "agency_code")
            .agg(F.max("holiday_name").alias("holiday_name"),
                 F.count_distinct("asof_date").alias("request_days"),
                 F.sum("requests").cast("long").alias("requests")))
    totals = rows.groupBy("asof_week").agg(F.sum("requests").cast("long").alias("city_requests"))
    rows = rows.join(F.broadcast(totals), "asof_week").withColumn(
        "pct_city_requests", safe_div(F.col("requests"), F.col("city_requests")))
    frames = _period_frames("week", (1, 4), (4, 12, 28, 52), (4, 12, 28, 52),
                            prev_means=(3, 7, 14, 28, 90, 180, 365), prev_span="n1", prev_unit="day")
    return rolling_frames(rows, ["agency_code"], "asof_week", frames, value="requests").select(
        "asof_week", "agency_code", "holiday_name", "request_days", "requests", "city_requests",
        "pct_city_requests", *[f.name for f in frames])


def citywide_monthly_metrics(agency_daily: DataFrame) -> DataFrame:
    """One row per month over all agencies' daily rows."""
    months = (agency_daily.groupBy(month_start(F.col("asof_date")).alias("asof_month_date"))
              .agg(F.count_distinct("agency_code").alias("agency_count"),
                   F.count_distinct("holiday_name").alias("holiday_count"),
                   F.count_distinct("asof_date").alias("request_days"),
                   F.sum("requests").cast("long").alias("requests")))
    months = months.withColumns({"asof_month": F.month("asof_month_date").cast("long"),
                                 "asof_year": F.year("asof_month_date").cast("long")})
    frames = _period_frames("month", (1, 12), (3, 6, 12), (), prev_means=(3, 6, 12))
    return rolling_frames(months, [], "asof_month_date", frames, value="requests").select(
        "asof_month_date", "asof_month", "asof_year", "agency_count", "holiday_count", "request_days",
        "requests", *[f.name for f in frames])


def agency_monthly_metrics(agency_daily: DataFrame) -> DataFrame:
    """One row per agency and month with shares, sums, means and ratios."""
    rows = (agency_daily.groupBy(month_start(F.col("asof_date")).alias("asof_month"), "agency_code")
            .agg(F.max("holiday_name").alias("holiday_name"),
                 F.count_distinct("asof_date").alias("request_days"),
                 F.sum("requests").cast("long").alias("requests")))
    totals = (agency_daily.groupBy(month_start(F.col("asof_date")).alias("asof_month"))
              .agg(F.sum("requests").cast("long").alias("city_requests"),
                   F.count_distinct("asof_date").alias("__city_days")))
    rows = rows.join(F.broadcast(totals), "asof_month").withColumns({
        "pct_city_request_days": safe_div(F.col("request_days"), F.col("__city_days")),
        "pct_city_requests": safe_div(F.col("requests"), F.col("city_requests")),
    })
    frames = _period_frames("month", (1, 12), (3, 6, 12), (3, 6, 12), prev_sums=(1, 3, 6, 12))
    out = rolling_frames(rows, ["agency_code"], "asof_month", frames, value="requests")
    ratios = {"requests_pop_1month": pct_change(F.col("requests"), F.col("requests_prev_1month"))}
    for n in (3, 6, 12):
        ratios[f"requests_pop_{n}month"] = pct_change(F.col(f"requests_last_{n}month"),
                                                      F.col(f"requests_prev_{n}month"))
    return out.withColumns(ratios).select(
        "asof_month", "agency_code", "holiday_name", "request_days", "requests", "city_requests",
        "pct_city_request_days", "pct_city_requests", *[f.name for f in frames], *ratios)


def complaint_type_weekly_metrics(complaint_daily: DataFrame) -> DataFrame:
    """One row per agency, complaint slug and week, with the slug's share of
    its agency's week and a trailing four-week volume."""
    keys = ["agency_code", "complaint_type_normalized"]
    rows = (complaint_daily.groupBy(week_start(F.col("asof_date")).alias("asof_week"), *keys)
            .agg(F.max("holiday_name").alias("holiday_name"),
                 F.count_distinct("asof_date").alias("request_days"),
                 F.sum("requests").cast("long").alias("requests")))
    totals = rows.groupBy("agency_code", "asof_week").agg(
        F.sum("requests").cast("long").alias("agency_week_requests"))
    rows = rows.join(totals, ["agency_code", "asof_week"]).withColumn(
        "share_of_agency_week", safe_div(F.col("requests"), F.col("agency_week_requests")))
    frames = [leading("requests_next_1week", 1), trailing("requests_last_4week", "sum", 4),
              trailing("avg_requests_last_4week", "mean", 4)]
    # A NULL slug is a key of its own; the series window keeps it apart
    # because partitioning groups NULLs together.
    return rolling_frames(rows, keys, "asof_week", frames, value="requests").select(
        "asof_week", *keys, "holiday_name", "request_days", "requests", "agency_week_requests",
        "share_of_agency_week", *[f.name for f in frames])


def agency_month_over_year(agency_monthly: DataFrame) -> DataFrame:
    """Each agency-month against the same agency's month twelve months earlier."""
    cur = agency_monthly.select("asof_month", "agency_code", "requests")
    prior = agency_monthly.select(F.add_months("asof_month", 12).alias("asof_month"), "agency_code",
                                  F.col("requests").alias("requests_year_before"))
    return (cur.join(prior, ["asof_month", "agency_code"], "left")
               .withColumn("yoy_change", pct_change(F.col("requests"), F.col("requests_year_before")))
               .select("asof_month", "agency_code", "requests", "requests_year_before", "yoy_change"))
