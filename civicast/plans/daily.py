"""Gap-free daily series at any grain and the zero-filled feature tables.

`daily_metrics` is one function for the citywide, per-agency and per-agency-
and-complaint series: stored daily counts are summed per key and laid
over a dense key x day grid, the calendar is attached, and 43 rolling
statistics plus 17 ratios are added in one pass per series.

The panel holds exactly one row per key and day, so a hot agency costs no
more than a quiet one once events are counted: the skew of the raw events
never reaches the window stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicast.functions.arith import pct_change, safe_div
from civicast.functions.dates import utc_date
from civicast.operators.panel import densify, key_date_grid
from civicast.operators.rolling import Frame, leading, rolling_frames, trailing

# Trailing frame sizes of the daily series, in days.
DAY_SIZES = (3, 7, 14, 28, 90, 180, 365)
# Same-weekday frame sizes, counted in rows of that weekday (so weeks).
DOW_SIZES = (7, 14, 28)
# Lead horizons of the next-period sums (the forecast labels).
LEAD_SIZES = (1, 7)

CALENDAR_FEATURES = [
    "asof_date", "holiday_name", "preholiday_days", "postholiday_days", "is_holiday",
    "asof_dayofweek", "asof_day", "asof_month", "asof_year", "days_since_holiday",
    "has_days_since_holiday", "month_number", "day_number",
]
TRIG_FEATURES = ["sin_month_number", "cos_month_number", "sin_day_number", "cos_day_number"]


def daily_frames() -> list[Frame]:
    """The 43 rolling statistics of a daily series of `requests`."""
    frames = [leading(f"requests_next_{n}day", n) for n in LEAD_SIZES]
    frames += [trailing(f"requests_last_{n}day", "sum", n) for n in DAY_SIZES]
    frames += [trailing(f"avg_requests_last_{n}day", "mean", n) for n in DAY_SIZES]
    # previous period: rows [-2n, -n], n + 1 rows
    frames += [Frame(f"avg_requests_prev_{n}day", "mean", -2 * n, -n) for n in DAY_SIZES]
    frames += [trailing(f"avg_requests_last_{n}day_dow", "mean", n, within=("asof_dayofweek",)) for n in DOW_SIZES]
    frames += [Frame(f"avg_requests_prev_{n}day_dow", "mean", -2 * n, -n, ("asof_dayofweek",)) for n in DOW_SIZES]
    frames += [trailing(f"stddev_requests_last_{n}day", "stddev", n) for n in DAY_SIZES]
    frames += [trailing(f"request_days_last_{n}day", "positive", n) for n in DAY_SIZES]
    return frames


def daily_ratios() -> dict:
    """Coefficient of variation and period-over-period ratios (17 columns)."""
    out = {}
    for n in DAY_SIZES:
        out[f"cv_requests_last_{n}day"] = safe_div(F.col(f"stddev_requests_last_{n}day"),
                                                   F.col(f"avg_requests_last_{n}day"))
    for n in DAY_SIZES:
        out[f"requests_pop_{n}day"] = pct_change(F.col(f"avg_requests_last_{n}day"),
                                                 F.col(f"avg_requests_prev_{n}day"))
    for n in DOW_SIZES:
        out[f"requests_pop_{n}day_dow"] = pct_change(F.col(f"avg_requests_last_{n}day_dow"),
                                                     F.col(f"avg_requests_prev_{n}day_dow"))
    return out


def metric_columns() -> list[str]:
    """Window and ratio columns of a daily series, in output order."""
    names = [f"requests_next_{n}day" for n in LEAD_SIZES]
    names += [f"requests_last_{n}day" for n in DAY_SIZES]
    names += [f"avg_requests_last_{n}day" for n in DAY_SIZES]
    names += [f"avg_requests_prev_{n}day" for n in DAY_SIZES]
    names += [f"avg_requests_last_{n}day_dow" for n in DOW_SIZES]
    names += [f"avg_requests_prev_{n}day_dow" for n in DOW_SIZES]
    names += [f"stddev_requests_last_{n}day" for n in DAY_SIZES]
    names += [f"request_days_last_{n}day" for n in DAY_SIZES]
    names += list(daily_ratios())
    names += [f"has_requests_next_{n}day" for n in LEAD_SIZES]
    return names


COUNT_KEYS = ["agency_code", "complaint_type_normalized"]


def request_counts(clean: DataFrame, *also: Column) -> DataFrame:
    """Cleaned requests per agency, complaint slug and UTC day of `created_date`.

    All daily series, key lists and calendar bounds derive from these counts.
    Spark combines partial counts on the map side, so hot keys are reduced
    before the only shuffle that the raw rows need."""
    return clean.groupBy(*also, *COUNT_KEYS, utc_date(F.col("created_date")).alias("asof_date")).agg(
        F.count(F.lit(1)).alias("requests"))


def daily_counts(counts: DataFrame, keys: list[str], distinct_of: str | None = None) -> DataFrame:
    """Requests per key and day, optionally with the exact number of distinct
    non-NULL `distinct_of` values (`complaint_types`)."""
    aggs = [F.sum("requests").alias("requests")]
    if distinct_of:
        aggs.append(F.count_distinct(F.col(distinct_of)).alias("complaint_types"))
    return counts.groupBy(*keys, "asof_date").agg(*aggs)


def daily_metrics(counts: DataFrame, calendar: DataFrame, keys: list[str],
                  with_trig: bool = True, with_distinct: bool = True) -> DataFrame:
    """Dense daily series per `keys` over every calendar day, with features.

    `counts` come from `request_counts`. The key list is the distinct non-NULL
    first key (and the remaining keys as they are), paired with the whole
    calendar, days before a key's first event included. A NULL secondary key
    stays in the list but never matches a count (plain equality), so its
    series is all zeros. With no keys, NULL-agency events count too."""
    distinct_of = "complaint_type_normalized" if with_distinct else None
    series = daily_counts(counts, keys, distinct_of)
    fill = {"requests": 0}
    if with_distinct:
        fill["complaint_types"] = 0
    if keys:
        key_list = counts.where(F.col(keys[0]).isNotNull()).select(*keys).distinct()
        grid = key_date_grid(key_list, calendar)
    else:
        grid = calendar.select("asof_date")
    panel = densify(grid, series, keys + ["asof_date"], fill)
    cal_cols = CALENDAR_FEATURES + (TRIG_FEATURES if with_trig else [])
    # The calendar holds one row per day of the span, a few thousand rows even
    # over decades, so it is broadcast to the panel instead of shuffling it.
    panel = panel.join(F.broadcast(calendar.select(*cal_cols)), "asof_date", "inner")
    panel = rolling_frames(panel, keys, "asof_date", daily_frames(), value="requests")
    panel = panel.withColumns(daily_ratios()).withColumns({
        f"has_requests_next_{n}day": F.col(f"requests_next_{n}day").isNotNull() for n in LEAD_SIZES})
    counts_cols = ["requests"] + (["complaint_types"] if with_distinct else [])
    return panel.select(*keys, *cal_cols, *counts_cols, *metric_columns())


def citywide_daily_metrics(counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per calendar day over all requests, NULL agencies included."""
    return daily_metrics(counts, calendar, [])


def agency_daily_metrics(counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per non-NULL agency_code and calendar day."""
    return daily_metrics(counts, calendar, ["agency_code"])


def complaint_type_daily_metrics(counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per agency_code, complaint slug and calendar day (no trig
    encodings, no distinct count)."""
    return daily_metrics(counts, calendar, ["agency_code", "complaint_type_normalized"],
                         with_trig=False, with_distinct=False)


SERIES_VALUES = ["requests", "complaint_types", "requests_last_28day"]


def agency_series(counts: DataFrame) -> DataFrame:
    """Requests, complaint types and the sum of four weeks per agency and day of the range."""
    keys = counts.where("agency_code IS NOT NULL").select("agency_code").distinct()
    grid = key_date_grid(keys, counts)
    panel = densify(grid, daily_counts(counts, ["agency_code"], "complaint_type_normalized"), ["agency_code", "asof_date"],
                    {"requests": 0, "complaint_types": 0})
    rolled = rolling_frames(panel, ["agency_code"], "asof_date", [trailing("requests_last_28day", "sum", 28)], value="requests")
    return rolled.select("agency_code", "asof_date", *[F.col(c).cast("long").alias(c) for c in SERIES_VALUES])


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Agency days of a series that an earlier one lacks or holds with other values."""
    old = before.select("agency_code", "asof_date", F.lit(True).alias("known"), *[F.col(c).alias(f"{c}_before") for c in SERIES_VALUES])
    joined = after.join(old, ["agency_code", "asof_date"], "left")
    same = F.lit(True)
    for c in SERIES_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_before"))
    return joined.where(F.col("known").isNull() | ~same).select(
        "agency_code", "asof_date", F.col("known").isNull().alias("is_new"),
        *[c for v in SERIES_VALUES for c in (F.col(f"{v}_before"), F.col(v).alias(f"{v}_after"))])


FEATURE_KEEP = [
    "asof_date", "holiday_name", "is_holiday", "postholiday_days", "preholiday_days",
    "days_since_holiday", "has_days_since_holiday", "month_number", "day_number",
    *TRIG_FEATURES, "requests", "complaint_types", "has_requests_next_1day", "has_requests_next_7day",
]


def _zero(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0)).alias(name)


def _window_fields(n: int) -> list[str]:
    return [f"avg_requests_last_{n}day", f"stddev_requests_last_{n}day",
            f"request_days_last_{n}day", f"cv_requests_last_{n}day", f"requests_pop_{n}day"]


def citywide_daily_features(metrics: DataFrame) -> DataFrame:
    """Flat zero-filled features of the citywide series, one row per day.

    Date parts, trailing sums and previous-period means are dropped; the last
    day's unknown labels read 0 and the row is kept."""
    labels = [_zero(f"requests_next_{n}day") for n in LEAD_SIZES]
    windows = [_zero(f"{kind}_{n}day") for kind in
               ("avg_requests_last", "stddev_requests_last", "request_days_last", "cv_requests_last")
               for n in DAY_SIZES]
    windows += [_zero(f"requests_pop_{n}day") for n in DAY_SIZES]
    dow = [_zero(f"avg_requests_last_{n}day_dow") for n in DOW_SIZES]
    dow += [_zero(f"requests_pop_{n}day_dow") for n in DOW_SIZES]
    return metrics.select(*FEATURE_KEEP, *labels, *windows, *dow)


def agency_daily_features(metrics: DataFrame) -> DataFrame:
    """Zero-filled features per agency and day, windows grouped in structs
    `window_<n>day` and `window_<n>day_dow` that are never NULL."""
    labels = [_zero(f"requests_next_{n}day") for n in LEAD_SIZES]
    structs = [F.struct(*[_zero(c) for c in _window_fields(n)]).alias(f"window_{n}day") for n in DAY_SIZES]
    structs += [F.struct(_zero(f"avg_requests_last_{n}day_dow"), _zero(f"requests_pop_{n}day_dow"))
                .alias(f"window_{n}day_dow") for n in DOW_SIZES]
    keep = [FEATURE_KEEP[0], "agency_code", *FEATURE_KEEP[1:]]
    return metrics.select(*keep, *labels, *structs)


def flatten_windows(features: DataFrame) -> DataFrame:
    """The agency feature table with its window structs expanded to columns."""
    cols = []
    for c in features.columns:
        if c.startswith("window_"):
            cols.append(F.col(f"{c}.*"))
        else:
            cols.append(F.col(c))
    return features.select(*cols)
