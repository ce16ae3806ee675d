"""Forecast ranges, the four-week forecast, feature drift, and models that name their own data."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from civicast.jobs import datasets, models
from civicast.jobs.project import Project
from civicast.plans import forecast

DAY = dt.date(2021, 1, 1)


REPORT_COLUMNS = [
    "agency_code", "asof_date", "predicted_requests_next_1day", "model_run_id", "model_name", "model_version", "model_id",
    "model_type", "predicted_at", "week_date", "month_date", "requests_today", "baseline_today", "predicted_requests_today",
    "predicted_requests_tomorrow", "baseline_tomorrow", "requests_tomorrow", "error_today", "abs_error_today",
    "pct_error_today", "abs_pct_error_today", "error_tomorrow", "abs_error_tomorrow", "pct_error_tomorrow",
    "abs_pct_error_tomorrow",
]


def test_ranges_come_from_earlier_errors_only(spark):
    errors = [5.0, None, 1.0, 1.0, 9.0, None]
    rows = [("A", DAY + dt.timedelta(k), 10.0, None if e is None else 10, e) for k, e in enumerate(errors)]
    report = spark.createDataFrame(rows, "agency_code string, asof_date date, predicted_requests_tomorrow double, "
                                         "requests_tomorrow long, abs_error_tomorrow double")
    got = forecast.forecast_intervals(report).orderBy("asof_date").collect()
    assert [(r.past_errors, r.radius, r.covered) for r in got] == [
        (0, None, None), (1, 5.0, None), (1, 5.0, True), (2, 5.0, True), (3, 5.0, False), (4, 9.0, None)]
    assert (got[1].lower_bound, got[1].upper_bound, got[0].lower_bound) == (5.0, 15.0, None)


def test_drift_of_moved_and_equal_features(spark):
    rows = [("A", dt.date(year, 1, 1 + k), float(k), float(k + shift)) for year, shift in ((2019, 0), (2021, 2))
            for k in range(4)] + [("new", DAY, 1.0, 1.0)]
    features = spark.createDataFrame(rows, "agency_code string, asof_date date, same double, moved double")
    got = {(r.agency_code, r.feature): r for r in forecast.feature_drift(features, ["same", "moved"]).collect()}
    assert set(got) == {("A", "same"), ("A", "moved")}
    assert (got["A", "same"].ks_statistic, got["A", "moved"].ks_statistic) == (0.0, 0.5)
    assert (got["A", "moved"].training_mean, got["A", "moved"].scoring_mean) == (1.5, 3.5)


def test_four_weeks_beat_the_mean(spark, medium_dir):
    """Forecast the last 28 days from the days before them."""
    project = Project(spark, medium_dir)
    panel = project.agency_daily()
    last = panel.agg(F.max("asof_date")).first()[0]
    start = last - dt.timedelta(28)
    known = panel.where(F.col("asof_date") <= F.lit(start))
    ahead = forecast.forecast_next_days(known, project.us_holidays())
    agencies = panel.select("agency_code").distinct().count()
    mean = known.agg(F.avg("requests")).first()[0]
    r = ahead.join(panel, (panel.agency_code == ahead.agency_code) & (panel.asof_date == ahead.forecast_date)).agg(
        F.count("predicted_requests").alias("n"), F.avg((F.col("predicted_requests") - F.col("requests")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("requests")) ** 2).alias("constant")).first()
    assert r.n == 28 * agencies and r.model < r.constant


def test_four_weeks_of_an_empty_panel(spark, small_dir):
    project = Project(spark, small_dir)
    assert forecast.forecast_next_days(project.agency_daily().limit(0), project.us_holidays()).count() == 0


def test_report_on_own_predictions(spark, small_dir):
    rows = models.own_model_forecast_report(spark, small_dir)
    scored = Project(spark, small_dir).agency_daily().where("asof_date >= DATE'2021-01-01'").count()
    assert rows.count() == scored and rows.columns == REPORT_COLUMNS
    wrong = rows.where("abs(error_tomorrow - (predicted_requests_next_1day - requests_tomorrow)) > 1e-9")
    assert wrong.count() == 0 and rows.select("model_run_id").distinct().count() == 1


def test_backtest_years(spark, small_dir):
    rows = models.backtest_next_day_model(spark, small_dir).collect()
    assert sorted(r.test_year for r in rows) == [2018, 2019, 2020, 2021, 2022]
    assert all(r.mean_absolute_error ** 2 <= r.mean_squared_error for r in rows)
    logged = {r.model_id: r.metrics for r in models.stored_log(spark, small_dir, "validate").collect()}
    for r in rows:
        metrics = json.loads(logged[f"agency_next_day_backtest_{r.test_year}_v1_0"])
        assert metrics["mean_absolute_error"] == pytest.approx(r.mean_absolute_error)
