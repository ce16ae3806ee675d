"""Date expressions with UTC day boundaries and the calendar encodings."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Z", "+00:00", "Etc/GMT", "UCT"}


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone", "UTC") if spark else "UTC"


def as_utc_wallclock(ts: Column) -> Column:
    """Shift a timestamp so that session-zone date functions read its UTC fields."""
    zone = _session_zone()
    return ts if zone in _UTC_NAMES else F.to_utc_timestamp(ts, zone)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(as_utc_wallclock(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, as bigint."""
    return F.hour(as_utc_wallclock(ts)).cast("long")


def week_start(d: Column) -> Column:
    """The Sunday on or before a date (weeks start on Sunday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def date_parts(d: Column) -> dict[str, Column]:
    """Weekday (1 = Sunday), day, month and year as bigint columns."""
    return {
        "asof_dayofweek": F.dayofweek(d).cast("long"),
        "asof_day": F.dayofmonth(d).cast("long"),
        "asof_month": F.month(d).cast("long"),
        "asof_year": F.year(d).cast("long"),
    }


def calendar_ordinals(d: Column) -> dict[str, Column]:
    """month_number = 12y + m and day_number = 360y + 30m + d (30-day months)."""
    y, m, day = F.year(d).cast("long"), F.month(d).cast("long"), F.dayofmonth(d).cast("long")
    return {
        "month_number": y * 12 + m,
        "day_number": y * 360 + m * 30 + day,
    }


def trig_encode(cols: list[str]) -> dict[str, Column]:
    """sin_ and cos_ of each column taken as radians."""
    out = {}
    for c in cols:
        out[f"sin_{c}"] = F.sin(F.col(c).cast("double"))
        out[f"cos_{c}"] = F.cos(F.col(c).cast("double"))
    return out
