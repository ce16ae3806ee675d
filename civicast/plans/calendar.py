"""Daily calendar over the request period with the nearest covering holiday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicast.functions.dates import calendar_ordinals, date_parts, trig_encode
from civicast.operators.panel import date_spine

CALENDAR_COLUMNS = [
    "asof_date", "region", "holiday_name", "primary_date", "preholiday_days", "postholiday_days",
    "is_holiday", "asof_dayofweek", "asof_day", "asof_month", "asof_year", "days_since_holiday",
    "has_days_since_holiday", "month_number", "day_number", "sin_month_number", "cos_month_number",
    "sin_day_number", "cos_day_number",
]


def holiday_days(holidays: DataFrame, days: DataFrame) -> DataFrame:
    """Explode each holiday's period [date - before, date + after] to one row per
    covered day inside the calendar (interval join as an equi-join on date).

    NULL widths count as 0; empty periods and NULL dates cover nothing."""
    lo_cal = days.select(F.min("asof_date")).scalar()
    hi_cal = days.select(F.max("asof_date")).scalar()
    before = F.coalesce(F.col("preholiday_days"), F.lit(0))
    after = F.coalesce(F.col("postholiday_days"), F.lit(0))
    # Days from the holiday to the calendar's first and last day bound the period,
    # so that no width is too large to add.
    first, last = F.datediff(lo_cal, "primary_date"), F.datediff(hi_cal, "primary_date")
    starts = F.least(F.greatest(-before, first), last + 1).cast("int")
    ends = F.greatest(F.least(after, last), first - 1).cast("int")
    h = holidays.select(
        "region", "holiday_name", "primary_date",
        before.alias("preholiday_days"), after.alias("postholiday_days"),
        F.date_add("primary_date", starts).alias("lo"),
        F.date_add("primary_date", ends).alias("hi"),
    )
    h = h.where(F.col("primary_date").isNotNull() & (F.col("lo") <= F.col("hi")))
    return h.select("region", "holiday_name", "primary_date", "preholiday_days", "postholiday_days",
                    F.explode(F.sequence("lo", "hi")).alias("asof_date"))


def calendar_holiday_days(counts: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per day from the first to the last `asof_date` of the request counts.

    The day's holiday is the covering holiday nearest in days, ties to the
    earlier date; `holidays` should already hold one holiday per date."""
    days = date_spine(counts, "asof_date")
    covered = holiday_days(holidays, days)
    matched = days.join(covered, "asof_date", "left")
    w = Window.partitionBy("asof_date").orderBy(
        F.abs(F.datediff("asof_date", "primary_date")).asc_nulls_last(), F.col("primary_date").asc_nulls_last())
    nearest = matched.withColumn("__r", F.row_number().over(w)).where("__r = 1")
    d = F.col("asof_date")
    offset = F.datediff(d, F.col("primary_date")).cast("long")
    out = nearest.select(
        "asof_date", "region",
        F.coalesce("holiday_name", F.lit("none")).alias("holiday_name"),
        "primary_date",
        F.coalesce("preholiday_days", F.lit(0).cast("long")).alias("preholiday_days"),
        F.coalesce("postholiday_days", F.lit(0).cast("long")).alias("postholiday_days"),
        F.coalesce(d == F.col("primary_date"), F.lit(False)).alias("is_holiday"),
        *[c.alias(n) for n, c in date_parts(d).items()],
        F.coalesce(offset, F.lit(0).cast("long")).alias("days_since_holiday"),
        F.col("primary_date").isNotNull().alias("has_days_since_holiday"),
        *[c.alias(n) for n, c in calendar_ordinals(d).items()],
    )
    return out.withColumns(trig_encode(["month_number", "day_number"])).select(*CALENDAR_COLUMNS)
