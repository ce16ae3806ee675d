"""Reports on requests and on the daily panels: audits, data quality,
profiles, shares, quantiles, backlogs and spikes.

Request-level reports aggregate with map-side combining before any shuffle,
so a hot agency or ZIP is reduced inside each task. Shares are computed on
the aggregated rows, never on raw requests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicast.functions.arith import pct_change, safe_div
from civicast.functions.codes import bucket_code, canonical_code, trim_space, zip5
from civicast.functions.dates import month_start, utc_date, utc_hour, week_start, as_utc_wallclock
from civicast.operators.panel import densify, key_date_grid
from civicast.operators.rolling import Frame, rolling_frames, trailing
from civicast.operators.topk import top_per_key
from civicast.plans.daily import daily_counts


# Close times before this instant are placeholders, not real closings.
_EPOCH_1901 = datetime(1901, 1, 1, tzinfo=timezone.utc)


def _with_agency(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("agency_code").isNotNull())


def agency_code_mapping_audit(requests: DataFrame) -> DataFrame:
    """Each raw agency value (exact text, NULL as one group) with its canonical
    code, group and row count."""
    return (requests.groupBy("agency").agg(F.count(F.lit(1)).alias("rows"))
            .select("agency", F.expr(canonical_code("agency")).alias("agency_code"),
                    F.expr(bucket_code("agency")).alias("agency_group_code"), "rows"))


def complaint_slug_catalog(clean: DataFrame) -> DataFrame:
    """Per agency and complaint slug: volume, raw spellings, representative
    label and first and last UTC day."""
    day = utc_date(F.col("created_date"))
    return _with_agency(clean).groupBy("agency_code", "complaint_type_normalized").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("complaint_type").alias("raw_variants"),
        F.max("complaint_type").alias("representative_type"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


def _row_groups(requests: DataFrame, **carried: Column) -> DataFrame:
    """Distinct rows over all columns (NULLs equal): id, multiplicity `__n` and the aggregates `carried`.

    Within an id, rows are told apart by 128 bits hashed from all columns, so
    that the shuffle moves a few numbers for each row and not its texts. The
    NULL flags are hashed as well, as a hash passes over NULL values."""
    values = [part for c in requests.columns for part in (F.col(c), F.col(c).isNull())]
    digests = [F.xxhash64(F.lit(seed), *values).alias(f"__digest{seed}") for seed in (1, 2)]
    return requests.groupBy("unique_key", *digests).agg(
        F.count(F.lit(1)).alias("__n"), *[c.alias(name) for name, c in carried.items()])


def request_quality_report(requests: DataFrame) -> DataFrame:
    """One row of data quality counts over all request rows.

    Every other count is carried through the grouping into distinct rows, so
    the table is read once."""
    n = F.col("__n")
    checks: dict[str, Column] = {
        "null_unique_key": F.col("unique_key").isNull(),
        "null_agency": F.col("agency").isNull(),
        "null_complaint_type": F.col("complaint_type").isNull(),
        "null_closed_date": F.col("closed_date").isNull(),
        "blank_complaint_type": F.col("complaint_type").isNotNull() & (trim_space(F.col("complaint_type")) == ""),
        "closed_before_created": F.col("closed_date") < F.col("created_date"),
        "closed_before_1901": F.col("closed_date") < F.lit(_EPOCH_1901),
        "status_mismatch": ((F.col("status") == "Closed") & F.col("closed_date").isNull())
                           | (F.col("closed_date").isNotNull()
                              & ~F.coalesce(F.col("status") == "Closed", F.lit(False))),
    }
    groups = _row_groups(requests, **{k: F.count_if(c) for k, c in checks.items()})
    per_key = groups.groupBy("unique_key").agg(
        F.sum(n).alias("__rows"), F.count(F.lit(1)).alias("__distinct"),
        *[F.sum(k).alias(k) for k in checks])
    long0 = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return per_key.agg(
        long0(F.sum("__rows")).alias("rows"),
        *[long0(F.sum(k)).alias(k) for k in list(checks)[:7]],
        long0(F.sum(F.col("__rows") - F.col("__distinct"))).alias("repeated_rows"),
        long0(F.count_if(F.col("unique_key").isNotNull() & (F.col("__rows") >= 2))).alias("repeated_keys"),
        long0(F.sum("status_mismatch")).alias("status_mismatch"),
    )


def duplicate_request_keys(requests: DataFrame) -> DataFrame:
    """Request ids held by two or more rows, telling exact re-deliveries
    (one distinct row) from later versions."""
    n = F.col("__n")
    groups = _row_groups(requests.where(F.col("unique_key").isNotNull()), created=F.min("created_date"),
                         closed=F.count("closed_date"))
    return (groups.groupBy("unique_key").agg(
                F.sum(n).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.min("created").alias("first_created"),
                F.max("created").alias("last_created"),
                F.sum("closed").cast("long").alias("closed_rows"))
            .where(F.col("rows") >= 2)
            .select("unique_key", "rows", "distinct_rows", (F.col("distinct_rows") == 1).alias("exact_copies"),
                    "first_created", "last_created", "closed_rows"))


def agency_activity_span(clean: DataFrame) -> DataFrame:
    """Per canonical agency: rows, distinct requests, first and last request,
    active days and the span of days between them."""
    day = utc_date(F.col("created_date"))
    out = _with_agency(clean).groupBy("agency_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unique_key").alias("distinct_keys"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
        F.count_distinct(day).alias("active_days"),
        F.min(day).alias("__d0"), F.max(day).alias("__d1"),
    )
    return out.withColumn("span_days", (F.datediff("__d1", "__d0") + 1).cast("long")).drop("__d0", "__d1")


# Columns that decide which version of a request is current, before the rest.
VERSION_PRIORITY = ("closed_date", "resolution_action_updated_date")


def latest_request_versions(requests: DataFrame) -> DataFrame:
    """One current row per request id, all columns of the chosen row.

    Order: a closed version first, then the latest status change, then the
    latest close, then each remaining column in table order, NULL lowest.
    The pick is a max over one struct, an aggregate that Spark combines on
    the map side; it is idempotent, so adding rows already seen changes
    nothing."""
    cols = requests.columns
    rest = [c for c in cols if c not in ("unique_key",) + VERSION_PRIORITY]
    order = F.struct(
        F.col("closed_date").isNotNull().alias("__closed"),
        F.col("resolution_action_updated_date").alias("__rau"),
        F.col("closed_date").alias("__cd"),
        *[F.col(c).alias(f"__r_{i}") for i, c in enumerate(rest)],
    )
    best = requests.groupBy("unique_key").agg(F.max(order).alias("__b"))
    pick = {"closed_date": F.col("__b.__cd"), "resolution_action_updated_date": F.col("__b.__rau")}
    pick.update({c: F.col(f"__b.__r_{i}") for i, c in enumerate(rest)})
    return best.select(*[F.col("unique_key") if c == "unique_key" else pick[c].alias(c) for c in cols])


def hourly_request_profile(clean: DataFrame) -> DataFrame:
    """Requests per agency and UTC hour of creation, the hour's share of the
    agency, and rows stamped exactly at midnight."""
    ts = as_utc_wallclock(F.col("created_date"))
    midnight = ts == F.date_trunc("day", ts)
    hours = _with_agency(clean).groupBy("agency_code", utc_hour(F.col("created_date")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(midnight).alias("midnight_rows"))
    total = F.sum("requests").over(Window.partitionBy("agency_code"))
    return hours.select("agency_code", "hour", "requests", safe_div(F.col("requests"), total).alias("share"),
                        "midnight_rows")


def weekday_profile_by_agency(agency_daily: DataFrame) -> DataFrame:
    """Mean requests and share of volume per agency and weekday."""
    prof = agency_daily.groupBy("agency_code", "asof_dayofweek").agg(
        F.count(F.lit(1)).alias("days"), F.avg("requests").alias("mean_requests"),
        F.sum("requests").alias("__sum"))
    total = F.sum("__sum").over(Window.partitionBy("agency_code"))
    return prof.select("agency_code", F.col("asof_dayofweek").cast("long").alias("asof_dayofweek"), "days",
                       "mean_requests", safe_div(F.col("__sum"), total).alias("share"))


def holiday_lift_by_agency(agency_daily: DataFrame, baseline_name: str = "none") -> DataFrame:
    """Mean daily requests per agency and holiday period, relative to the
    agency's days without a holiday."""
    per = agency_daily.groupBy("agency_code", "holiday_name").agg(
        F.count(F.lit(1)).alias("days"), F.avg("requests").alias("mean_requests"))
    base = F.max(F.when(F.col("holiday_name") == baseline_name, F.col("mean_requests"))).over(
        Window.partitionBy("agency_code"))
    return per.withColumn("lift", pct_change(F.col("mean_requests"), base))


def request_spike_days(agency_daily: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Agency days whose requests exceed the previous `lookback` days' mean by
    more than `threshold` sample standard deviations."""
    frames = [Frame("prior_mean", "mean", -lookback, -1), Frame("prior_stddev", "stddev", -lookback, -1),
              Frame("__prior_rows", "count", -lookback, -1)]
    base = agency_daily.select("agency_code", "asof_date", "requests")
    out = rolling_frames(base, ["agency_code"], "asof_date", frames, value="requests")
    out = out.withColumn("z_score", safe_div(F.col("requests") - F.col("prior_mean"), F.col("prior_stddev")))
    return (out.where((F.col("__prior_rows") == lookback) & (F.col("prior_stddev") > 0)
                      & (F.col("z_score") > threshold))
               .select("agency_code", "asof_date", "requests", "prior_mean", "prior_stddev", "z_score"))


def agency_close_time_by_month(clean: DataFrame) -> DataFrame:
    """Hours-to-close statistics per agency and month of creation. Median and
    90th percentile are exact lower quantiles (`percentile_disc`), which keep
    one counter per distinct value, not every row."""
    rows = _with_agency(clean).where(F.col("hours_to_close").isNotNull())
    month = month_start(utc_date(F.col("created_date"))).alias("month_date")
    h = F.col("hours_to_close")
    return rows.groupBy("agency_code", month).agg(
        F.count(F.lit(1)).alias("closed_rows"),
        F.avg(h).alias("mean_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours_to_close)").cast("long").alias("median_hours"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY hours_to_close)").cast("long").alias("p90_hours"),
        F.count_if(h < 0).alias("negative_rows"),
    )


def approx_close_time_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of hours to close per agency.

    A mergeable quantile sketch per task; rank error at most 1 / accuracy of
    the group size."""
    rows = _with_agency(clean).where(F.col("hours_to_close").isNotNull())
    q = F.percentile_approx("hours_to_close", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("agency_code").agg(F.count(F.lit(1)).alias("closed_rows"), q.alias("__q"))
    return out.select("agency_code", "closed_rows", *[F.col("__q")[i].cast("long").alias(n)
                                                      for i, n in enumerate(("p50_hours", "p90_hours", "p99_hours"))])


def approx_daily_distinct_complaint_types(clean: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Exact requests and a HyperLogLog estimate of distinct complaint slugs per
    agency and UTC day. Sketches of few slugs are small lists, and exact."""
    return _with_agency(clean).groupBy("agency_code", utc_date(F.col("created_date")).alias("asof_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("complaint_type_normalized", F.lit(log_buckets))), F.lit(0))
        .cast("long").alias("approx_complaint_types"))


def channel_weekly_share(requests: DataFrame) -> DataFrame:
    """Requests per Sunday-start week and intake channel, with the channel's
    share of the week."""
    week = week_start(utc_date(F.col("created_date"))).alias("week_start")
    per = requests.groupBy(week, "open_data_channel_type").agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("week_start"))
    return per.select("week_start", "open_data_channel_type", "requests", total.alias("week_requests"),
                      safe_div(F.col("requests"), total).alias("share"))


def complaint_type_monthly_share(clean: DataFrame) -> DataFrame:
    """Requests per agency, complaint slug and month, and the slug's share of
    its agency's month."""
    rows = _with_agency(clean).where(F.col("complaint_type_normalized").isNotNull())
    month = month_start(utc_date(F.col("created_date"))).alias("month_date")
    per = rows.groupBy("agency_code", "complaint_type_normalized", month).agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("agency_code", "month_date"))
    return per.select("agency_code", "complaint_type_normalized", "month_date", "requests",
                      total.alias("agency_requests"), safe_div(F.col("requests"), total).alias("share"))


def top_complaint_types_by_agency_month(monthly_share: DataFrame, k: int = 5) -> DataFrame:
    """The k most requested slugs per agency and month, ties to the smaller slug."""
    ranked = top_per_key(monthly_share, ["agency_code", "month_date"],
                         [F.col("requests").desc(), F.col("complaint_type_normalized").asc()], n=k, rank_col="rank")
    return ranked.select("agency_code", "month_date", F.col("rank").cast("long").alias("rank"),
                         "complaint_type_normalized", "requests")


def with_zip5(requests: DataFrame) -> DataFrame:
    return requests.withColumn("incident_zip5", zip5(F.col("incident_zip")))


def zip_counts(requests: DataFrame) -> DataFrame:
    """Requests per five-digit ZIP and UTC day."""
    return with_zip5(requests).where(F.col("incident_zip5").isNotNull()).groupBy(
        "incident_zip5", utc_date(F.col("created_date")).alias("asof_date")).agg(F.count(F.lit(1)).alias("requests"))


def zip_daily_metrics(counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Gap-free daily series per five-digit ZIP with trailing weekly and
    four-week volumes and a four-week period-over-period ratio."""
    grid = key_date_grid(counts.select("incident_zip5").distinct(), calendar)
    panel = densify(grid, counts, ["incident_zip5", "asof_date"], {"requests": 0})
    frames = [trailing("requests_last_7day", "sum", 7), trailing("requests_last_28day", "sum", 28),
              trailing("avg_requests_last_28day", "mean", 28), Frame("avg_requests_prev_28day", "mean", -56, -28)]
    out = rolling_frames(panel, ["incident_zip5"], "asof_date", frames, value="requests")
    return out.withColumn("requests_pop_28day", pct_change(F.col("avg_requests_last_28day"),
                                                           F.col("avg_requests_prev_28day"))).select(
        "incident_zip5", "asof_date", "requests", "requests_last_7day", "requests_last_28day",
        "avg_requests_last_28day", "avg_requests_prev_28day", "requests_pop_28day")


def zip_monthly_requests_per_capita(requests: DataFrame, census: DataFrame, calendar: DataFrame) -> DataFrame:
    """Requests per census ZIP and month over the calendar's months, zero-filled,
    with requests per thousand residents."""
    rows = with_zip5(requests).where(F.col("incident_zip5").isNotNull())
    counts = rows.groupBy(F.col("incident_zip5").alias("zipcode"),
                          month_start(utc_date(F.col("created_date"))).alias("month_date")).agg(
        F.count(F.lit(1)).alias("requests"))
    lo = calendar.select(F.min(month_start(F.col("asof_date")))).scalar()
    hi = calendar.select(F.max(month_start(F.col("asof_date")))).scalar()
    grid = census.select("zipcode", "population",
                         F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month_date"))
    out = densify(grid, counts, ["zipcode", "month_date"], {"requests": 0})
    per_1000 = F.when(F.col("population") > 0, F.col("requests") * F.lit(1000.0) / F.col("population"))
    return out.select("zipcode", "month_date", "requests", "population", per_1000.alias("requests_per_1000"))


def _daily_key_panel(requests: DataFrame, calendar: DataFrame, counts: list[DataFrame], fill: dict) -> DataFrame:
    """Agencies of the stored request counts x calendar days with several daily count tables left-joined."""
    grid = key_date_grid(_with_agency(requests).select("agency_code").distinct(), calendar)
    panel = grid
    for c in counts:
        panel = densify(panel, c, ["agency_code", "asof_date"], {k: v for k, v in fill.items() if k in c.columns})
    return panel


def agency_daily_closures(clean: DataFrame, requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per agency and calendar day: requests opened (from the stored counts) and
    closed (by the close time's UTC day), trailing closure sums and net intake."""
    opened = daily_counts(requests, ["agency_code"])
    closed = _with_agency(clean).where(F.col("closed_date").isNotNull()).groupBy(
        "agency_code", utc_date(F.col("closed_date")).alias("asof_date")).agg(F.count(F.lit(1)).alias("closures"))
    panel = _daily_key_panel(requests, calendar, [opened, closed], {"requests": 0, "closures": 0})
    frames = [trailing("closures_last_7day", "sum", 7), trailing("closures_last_28day", "sum", 28),
              trailing("avg_closures_last_28day", "mean", 28)]
    out = rolling_frames(panel, ["agency_code"], "asof_date", frames, value="closures")
    return out.select("agency_code", "asof_date", "requests", "closures", "closures_last_7day",
                      "closures_last_28day", "avg_closures_last_28day",
                      (F.col("requests") - F.col("closures")).alias("net_opened"))


def agency_daily_close_time_metrics(clean: DataFrame, requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per agency and calendar day, hours to close of the requests opened that
    day, and a 28-day trailing mean weighted by closed requests."""
    h = F.col("hours_to_close")
    stats = _with_agency(clean).groupBy("agency_code", utc_date(F.col("created_date")).alias("asof_date")).agg(
        F.count(h).alias("closed_requests"), F.coalesce(F.sum(h), F.lit(0)).cast("long").alias("total_hours"))
    panel = _daily_key_panel(requests, calendar, [stats], {"closed_requests": 0, "total_hours": 0})
    frames = [trailing("__hours_28", "sum", 28, value="total_hours"),
              trailing("__closed_28", "sum", 28, value="closed_requests")]
    out = rolling_frames(panel, ["agency_code"], "asof_date", frames)
    return out.select("agency_code", "asof_date", "closed_requests", "total_hours",
                      safe_div(F.col("total_hours"), F.col("closed_requests")).alias("avg_hours_to_close"),
                      safe_div(F.col("__hours_28"), F.col("__closed_28")).alias("avg_hours_to_close_last_28day"))


def time_to_close_curve(clean: DataFrame) -> DataFrame:
    """Share of requests still open after each number of days, per agency (Kaplan-Meier).

    Requests still open when the data ends count as at risk up to their age."""
    end = clean.select(F.max("created_date")).scalar()
    requests = clean.where(F.col("agency_code").isNotNull()).groupBy("unique_key").agg(
        F.max("agency_code").alias("agency_code"), F.min("created_date").alias("opened"), F.max("closed_date").alias("closed"))
    finished = F.coalesce(F.col("closed") <= end, F.lit(False))
    age = F.floor((F.unix_micros(F.when(finished, F.col("closed")).otherwise(end)) - F.unix_micros("opened")) / 86_400_000_000)
    ages = (requests.where("closed IS NULL OR closed >= opened").groupBy("agency_code", age.alias("days"))
            .agg(F.count(F.lit(1)).alias("of_age"), F.count_if(finished).alias("closed_requests")))
    older = Window.partitionBy("agency_code").orderBy(F.desc("days"))
    curve = ages.withColumn("at_risk", F.sum("of_age").over(older)).where("closed_requests > 0")
    younger = Window.partitionBy("agency_code").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return curve.select("agency_code", "days", "at_risk", "closed_requests",
                        F.product(1 - F.col("closed_requests") / F.col("at_risk")).over(younger).alias("share_still_open"))


def backlog_changes(clean: DataFrame) -> DataFrame:
    """Requests opened, closed and never open per agency and day.

    Rows are first merged per request id: versions and re-deliveries count once.
    A request closed before it opened is never open."""
    req = _with_agency(clean).groupBy("unique_key").agg(
        F.max("agency_code").alias("agency_code"),
        F.min("created_date").alias("opened"),
        F.max("closed_date").alias("closed"))
    valid_close = F.col("closed").isNotNull() & (F.col("closed") >= F.col("opened"))
    never_open = F.col("closed").isNotNull() & (F.col("closed") < F.col("opened"))
    day = lambda column, opened, closed, never: F.struct(
        utc_date(F.col(column)).alias("asof_date"), opened.alias("opened_requests"), closed.alias("closed_requests"),
        never.alias("never_open"))
    zero, one = F.lit(0), F.lit(1)
    # A request counts on the day it opens and, in a second row, on the day it closes.
    events = F.array(day("opened", one, zero, never_open.cast("int")),
                     day("closed", zero, F.coalesce(valid_close, F.lit(False)).cast("int"), zero))
    return req.select("agency_code", F.inline(events)).where("asof_date IS NOT NULL").groupBy("agency_code", "asof_date").agg(
        *[F.sum(c).alias(c) for c in ("opened_requests", "closed_requests", "never_open")])


def open_backlog_daily(changes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Requests opened, closed and still open at the end of each day, per agency.

    The backlog is the running sum of the stored `backlog_changes` over the agency's days."""
    grid = key_date_grid(changes.select("agency_code").distinct(), calendar)
    panel = densify(grid, changes, ["agency_code", "asof_date"], {"opened_requests": 0, "closed_requests": 0, "never_open": 0})
    change = F.col("opened_requests") - F.col("closed_requests") - F.col("never_open")
    w = Window.partitionBy("agency_code").orderBy("asof_date").rowsBetween(Window.unboundedPreceding, 0)
    return panel.select("agency_code", "asof_date", "opened_requests", "closed_requests",
                        F.sum(change).over(w).cast("long").alias("open_at_end"))
