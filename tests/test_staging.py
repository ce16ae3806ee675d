"""Cleaning rules, the holiday calendar and the daily panel on small rows
built here, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from civicast.plans.analytics import duplicate_request_keys, request_quality_report
from civicast.plans.calendar import calendar_holiday_days
from civicast.plans.daily import agency_daily_metrics, complaint_type_daily_metrics, request_counts
from civicast.plans.rollups import citywide_weekly_metrics
from civicast.plans.staging import clean_service_requests, us_holidays
from civicast.sources.tables import REQUEST_SCHEMA, schema_of

UTC = dt.timezone.utc
HOLIDAY_SCHEMA = schema_of(
    "region string, holiday_name string, primary_date date, preholiday_days bigint, postholiday_days bigint")


def req(spark, rows):
    """Request rows from (key, created, closed, agency, complaint_type) tuples;
    every request in these tests is made up for the test."""
    full = [(k, c, cl, a, t, None, None, None, None, None, None, None, None, None, None, None)
            for k, c, cl, a, t in rows]
    return spark.createDataFrame(full, REQUEST_SCHEMA)


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_agency_codes_and_slugs(spark):
    rows = [
        (1, ts(2020, 1, 1, 10), ts(2020, 1, 1, 12, 59), "MAYORS OFFICE OF SPECIAL ENFORCEMENT", "Illegal Conversion"),
        (2, ts(2020, 1, 1, 10), ts(2020, 1, 1, 8, 30), "MAYOR'S OFFICE OF SPECIAL ENFORCEMENT", "Noise – Street"),
        (3, ts(2020, 1, 1, 10), None, "3-1-1", "Façade  Safety"),
        (4, ts(2020, 1, 1, 10), None, "nypd", " Noise - Residential"),
        (5, ts(2020, 1, 1, 10), None, "HPD ", "HEAT/HOT WATER"),
        (6, ts(2020, 1, 1, 10), None, None, "Rodent"),
        (7, ts(2020, 1, 1, 10), None, "DCAS", None),
        (8, ts(2020, 1, 1, 10), None, "FDNY", ""),
    ]
    got = {r.unique_key: r for r in clean_service_requests(req(spark, rows)).collect()}
    assert got[1].agency_code == "MOSE" and got[1].agency_group_code == "OTHER"
    assert got[1].complaint_type_normalized == "mose-illegal-conversion"
    assert got[1].hours_to_close == 2
    assert got[2].agency_code == "MOSE" and got[2].hours_to_close == -1
    assert got[2].complaint_type_normalized == "mose-noise--street"
    assert got[3].agency_code == "HELPLINE" and got[3].agency_group_code == "OTHER"
    assert got[3].complaint_type_normalized == "helpline-faade--safety"
    assert got[3].hours_to_close is None
    assert got[4].agency_code == "nypd" and got[4].complaint_type_normalized == "nypd--noise--residential"
    assert got[5].agency_code == "HPD " and got[5].complaint_type_normalized == "hpd -heathot-water"
    assert got[6].agency_code is None and got[6].complaint_type_normalized is None
    assert got[7].agency_group_code == "OTHER" and got[7].complaint_type_normalized is None
    assert got[8].complaint_type_normalized == "fdny-"


def test_us_holidays_pick_and_calendar_ties(spark):
    d = dt.date
    holidays = spark.createDataFrame([
        ("US", "Alpha", d(2020, 1, 10), 2, 2),
        ("US", "Beta", d(2020, 1, 10), 2, 1),        # same date, same lead-in: smaller name wins
        ("US", "Gamma", d(2020, 1, 14), None, 3),    # NULL lead-in counts as 0
        ("us", "Lower", d(2020, 1, 12), 9, 9),       # wrong region spelling
        ("US ", "Space", d(2020, 1, 12), 9, 9),
        ("US", None, d(2020, 1, 20), 1, 0),          # NULL name shows as none
        ("US", "NoDate", None, 5, 5),
        ("US", "Epsilon", d(2020, 1, 22), 1, 1),
        ("US", "Zeta", d(2020, 1, 24), 1, 0),
        ("US", "Negative", d(2020, 1, 26), -1, 1),   # covers only the 27th
        ("US", "Alpha", d(2020, 1, 10), 2, 2),       # exact repeat
    ], HOLIDAY_SCHEMA)
    staged = {r.primary_date: r for r in us_holidays(holidays).collect()}
    assert staged[d(2020, 1, 10)].holiday_name == "Alpha"
    assert d(2020, 1, 12) not in staged
    events = req(spark, [(1, ts(2020, 1, 6, 23), None, "A", "x"), (2, ts(2020, 1, 28, 1), None, "A", "x")])
    cal = {r.asof_date: r for r in calendar_holiday_days(request_counts(clean_service_requests(events)), us_holidays(holidays)).collect()}
    assert len(cal) == 23
    assert cal[d(2020, 1, 7)].holiday_name == "none" and not cal[d(2020, 1, 7)].has_days_since_holiday
    assert cal[d(2020, 1, 8)].holiday_name == "Alpha" and cal[d(2020, 1, 8)].days_since_holiday == -2
    assert cal[d(2020, 1, 10)].is_holiday
    assert cal[d(2020, 1, 12)].holiday_name == "Alpha"
    assert cal[d(2020, 1, 13)].holiday_name == "none"
    assert cal[d(2020, 1, 14)].is_holiday and cal[d(2020, 1, 14)].preholiday_days == 0
    # the 23rd is one day from Epsilon (22nd) and from Zeta (24th): the earlier one wins
    assert cal[d(2020, 1, 23)].holiday_name == "Epsilon" and cal[d(2020, 1, 23)].days_since_holiday == 1
    assert cal[d(2020, 1, 20)].holiday_name == "none" and cal[d(2020, 1, 20)].has_days_since_holiday
    assert cal[d(2020, 1, 19)].holiday_name == "none" and cal[d(2020, 1, 19)].days_since_holiday == -1
    assert cal[d(2020, 1, 26)].holiday_name == "none" and cal[d(2020, 1, 27)].holiday_name == "Negative"
    assert not cal[d(2020, 1, 27)].is_holiday and cal[d(2020, 1, 27)].days_since_holiday == 1
    assert cal[d(2020, 1, 12)].asof_dayofweek == 1  # a Sunday
    assert cal[d(2020, 1, 18)].asof_dayofweek == 7


def test_panel_is_dense_and_null_slug_never_matches(spark):
    holidays = spark.createDataFrame([], HOLIDAY_SCHEMA)
    events = clean_service_requests(req(spark, [
        (1, ts(2020, 3, 1, 5), None, "A", "x"),
        (2, ts(2020, 3, 1, 6), None, "A", "x"),
        (3, ts(2020, 3, 4, 0), None, "B", None),
        (4, ts(2020, 3, 10, 23, 59), None, None, "x"),
        (5, ts(2020, 3, 3, 0), None, "B", None),
    ]))
    events = request_counts(events)
    cal = calendar_holiday_days(events, holidays)
    panel = agency_daily_metrics(events, cal)
    assert panel.count() == 2 * 10
    a = {r.asof_date: r for r in panel.where("agency_code = 'A'").collect()}
    assert a[dt.date(2020, 3, 1)].requests == 2 and a[dt.date(2020, 3, 2)].requests == 0
    assert a[dt.date(2020, 3, 1)].requests_next_1day == 0
    assert a[dt.date(2020, 3, 10)].requests_next_1day is None
    assert not a[dt.date(2020, 3, 10)].has_requests_next_1day
    assert a[dt.date(2020, 3, 9)].requests_next_7day == 0 and a[dt.date(2020, 3, 9)].has_requests_next_7day
    assert a[dt.date(2020, 3, 3)].requests_pop_3day is None  # previous mean is 0
    slugs = complaint_type_daily_metrics(events, cal)
    null_slug = slugs.where("agency_code = 'B' AND complaint_type_normalized IS NULL")
    assert null_slug.count() == 10
    assert null_slug.agg(F.sum("requests")).first()[0] == 0


def test_weeks_start_on_sunday(spark):
    holidays = spark.createDataFrame([], HOLIDAY_SCHEMA)
    events = clean_service_requests(req(spark, [
        (1, ts(2020, 3, 7, 12), None, "A", "x"),   # Saturday
        (2, ts(2020, 3, 8, 12), None, "A", "x"),   # Sunday
        (3, ts(2020, 3, 14, 12), None, "A", "x"),
    ]))
    events = request_counts(events)
    cal = calendar_holiday_days(events, holidays)
    weeks = {r.asof_week: r for r in citywide_weekly_metrics(agency_daily_metrics(events, cal)).collect()}
    assert set(weeks) == {dt.date(2020, 3, 1), dt.date(2020, 3, 8)}
    assert weeks[dt.date(2020, 3, 1)].requests == 1 and weeks[dt.date(2020, 3, 1)].request_days == 1
    assert weeks[dt.date(2020, 3, 8)].requests == 2 and weeks[dt.date(2020, 3, 8)].request_days == 7
    assert weeks[dt.date(2020, 3, 1)].requests_next_1week == 2
    assert weeks[dt.date(2020, 3, 8)].requests_next_1week is None


def test_hours_count_elapsed_time_in_any_zone(spark):
    from civicast.functions.codes import hours_between, zip5
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks changed on 2021-03-14
        hours = spark.sql("select timestamp'2021-03-13 12:00:00Z' a, timestamp'2021-03-15 12:00:00Z' b").select(
            F.expr(hours_between("a", "b")), F.expr(hours_between("b", "a"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(hours) == (48, -48)
    typed = spark.createDataFrame([("\t10001\n",), ("10001-1234 ",), ("10001x",)], "z string")
    assert [r[0] for r in typed.select(zip5(F.col("z"))).collect()] == ["10001", "10001", None]


def test_repeated_rows_are_told_from_later_versions(spark):
    """Values that only change their column, or stand where another row has NULL, make a different row."""
    at, later = ts(2020, 1, 1), ts(2020, 1, 2)
    rows = ([(1, at, None, "DOT", None), (1, at, None, None, "DOT")] + 3 * [(2, at, later, None, "")] + [(3, at, at, "a", "b")]
            + [(4, at, later, "a", "b"), (4, later, at, "a", "b"), (4, later, at, "b", "a")]
            + 2 * [(None, at, None, None, None)] + [(None, at, None, "", None)])
    requests = req(spark, rows)
    found = {r.unique_key: tuple(r)[1:] for r in duplicate_request_keys(requests).collect()}
    assert {k: v[:3] for k, v in found.items()} == {1: (2, 2, False), 2: (3, 1, True), 4: (3, 3, False)}
    assert {k: v[5] for k, v in found.items()} == {1: 0, 2: 3, 4: 3}
    report = request_quality_report(requests).first()
    assert (report.rows, report.repeated_rows, report.repeated_keys) == (len(rows), len(rows) - len(set(rows)), 3)
    assert (report.null_unique_key, report.blank_complaint_type, report.closed_before_created) == (3, 3, 2)
    assert set(request_quality_report(requests.limit(0)).first()) == {0}
