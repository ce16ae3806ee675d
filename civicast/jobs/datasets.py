"""Jobs that build the project's datasets and reports from a folder of raw
tables. Each takes `(spark, data_dir)` and returns the result DataFrame;
jobs whose result is a stored table write it (replacing the previous one)
and return the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicast.plans import analytics, daily, forecast, rollups, staging
from civicast.jobs.project import Project
from civicast.ml.spec import FEATURE_SETS
from civicast.sources.tables import check_not_null
from civicast.sources.versions import exists, read_table


# staging ---------------------------------------------------------------------

def clean_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row, all columns, plus canonical agency, agency group,
    complaint slug and whole hours to close; exposed as a view."""
    return Project(spark, data_dir).clean()


def us_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One US holiday per date, the longest lead-in winning; exposed as a view."""
    return Project(spark, data_dir).us_holidays()


def zip_census_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ZIP census, unchanged, exposed as a view."""
    return Project(spark, data_dir).zip_census()


def request_key_not_null_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data test: rows whose unique_key is NULL, and whether there are none."""
    return check_not_null(Project(spark, data_dir).requests(), "unique_key")


def calendar_holiday_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily calendar with the nearest covering US holiday."""
    return Project(spark, data_dir).calendar()


# daily panels and features ---------------------------------------------------

def citywide_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored citywide daily series with rolling features."""
    return Project(spark, data_dir).citywide_daily()


def agency_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-agency daily series with rolling features."""
    return Project(spark, data_dir).agency_daily()


def complaint_type_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored per-agency, per-complaint-slug daily series."""
    return Project(spark, data_dir).complaint_daily()


def refresh_agency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold requests that arrived since the last call into the stored agency series.

    Returns the agency days that changed, with their values before and after.
    Only new files are read, and the series is switched once it is complete, so
    a call that was stopped can be made again."""
    p = Project(spark, data_dir)
    p.clean()
    series = daily.agency_series(p.request_counts())
    path = p.path("agency_series")
    stored = read_table(spark, path) if exists(spark, path) else series.limit(0)
    changes = p.store("agency_series_changes", daily.changed_days(stored, series))
    p.store("agency_series", series)
    return changes


def citywide_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored zero-filled citywide features for next-day forecasting."""
    p = Project(spark, data_dir)
    return p.store("citywide_daily_features", daily.citywide_daily_features(p.citywide_daily()))


def agency_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored zero-filled per-agency features for next-day forecasting."""
    p = Project(spark, data_dir)
    return p.store("agency_daily_features", daily.agency_daily_features(p.agency_daily()))


def zip_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily series per five-digit ZIP with trailing volumes."""
    p = Project(spark, data_dir)
    return analytics.zip_daily_metrics(
        p.stored_once("zip_counts", lambda: analytics.zip_counts(p.requests()), ("service_requests",)), p.calendar())


def agency_daily_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closed requests per agency with trailing sums and net intake."""
    p = Project(spark, data_dir)
    return analytics.agency_daily_closures(p.clean(), p.request_counts(), p.calendar())


def agency_daily_close_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hours to close per agency with a 28-day trailing mean."""
    p = Project(spark, data_dir)
    return analytics.agency_daily_close_time_metrics(p.clean(), p.request_counts(), p.calendar())


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily opened, closed and still-open requests per agency."""
    p = Project(spark, data_dir)
    return analytics.open_backlog_daily(
        p.stored_once("backlog_changes", lambda: analytics.backlog_changes(p.clean()), ("service_requests",)), p.calendar())


# rollups -----------------------------------------------------------------------

def citywide_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored citywide weekly rollup."""
    p = Project(spark, data_dir)
    return p.store("citywide_weekly_metrics", rollups.citywide_weekly_metrics(p.agency_daily()))


def agency_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekly rollup per agency."""
    p = Project(spark, data_dir)
    return p.store("agency_weekly_metrics", rollups.agency_weekly_metrics(p.agency_daily()))


def citywide_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored citywide monthly rollup."""
    p = Project(spark, data_dir)
    return p.store("citywide_monthly_metrics", rollups.citywide_monthly_metrics(p.agency_daily()))


def agency_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored monthly rollup per agency."""
    p = Project(spark, data_dir)
    return p.store("agency_monthly_metrics", rollups.agency_monthly_metrics(p.agency_daily()))


def complaint_type_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rollup per agency and complaint slug with its share of the agency's week."""
    p = Project(spark, data_dir)
    return rollups.complaint_type_weekly_metrics(p.complaint_daily())


def agency_month_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency and month, requests against the same month a year earlier."""
    p = Project(spark, data_dir)
    return rollups.agency_month_over_year(rollups.agency_monthly_metrics(p.agency_daily()))


# forecast reporting ------------------------------------------------------------

def latest_agency_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest forecast per agency and day from the prediction log."""
    return forecast.latest_agency_predictions(Project(spark, data_dir).source("agency_daily_predictions"))


def agency_daily_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast report view: latest predictions against actuals and baselines."""
    return Project(spark, data_dir).forecast_report()


def seasonal_baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the same-weekday baseline as a forecaster, from 2021 on."""
    return forecast.seasonal_baseline_forecast_errors(Project(spark, data_dir).agency_daily())


def forecast_error_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly forecast accuracy per agency."""
    return forecast.forecast_error_summary(Project(spark, data_dir).forecast_report(), "month_date")


def forecast_error_summary_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly forecast accuracy per agency."""
    return forecast.forecast_error_summary(Project(spark, data_dir).forecast_report(), "week_date")


def prediction_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, timing and prediction ranges of each scoring run."""
    return forecast.prediction_run_summary(Project(spark, data_dir).source("agency_daily_predictions"))


def compare_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per agency of all logged models on the days that each of them forecast."""
    p = Project(spark, data_dir)
    return forecast.compare_models(p.source("agency_daily_predictions"), p.request_counts())


def forecast_intervals_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 90% range around each next-day forecast, from the agency's earlier errors."""
    return forecast.forecast_intervals(Project(spark, data_dir).forecast_report())


def forecast_next_four_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests expected per agency over the 28 days after the data ends."""
    p = Project(spark, data_dir)
    return forecast.forecast_next_days(p.agency_daily(), p.us_holidays())


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of every count-based forecast feature per agency since the training years."""
    features = daily.flatten_windows(daily.agency_daily_features(Project(spark, data_dir).agency_daily()))
    names = ["requests", *FEATURE_SETS["request_metrics"], *FEATURE_SETS["requests_period_over_period"]]
    return forecast.feature_drift(features, names)


# request reports ---------------------------------------------------------------

def agency_code_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw agency value maps to its canonical code and group."""
    return analytics.agency_code_mapping_audit(Project(spark, data_dir).requests())


def complaint_slug_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint slugs per agency with spellings, label, volume and dates."""
    return analytics.complaint_slug_catalog(Project(spark, data_dir).clean())


def request_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of data quality counts on the raw requests."""
    return analytics.request_quality_report(Project(spark, data_dir).requests())


def duplicate_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids on more than one row, re-deliveries told from versions."""
    return analytics.duplicate_request_keys(Project(spark, data_dir).requests())


def agency_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, distinct requests and active-day span per agency."""
    return analytics.agency_activity_span(Project(spark, data_dir).clean())


def latest_request_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored table of the current version of every request."""
    p = Project(spark, data_dir)
    rows = analytics.latest_request_versions(p.requests())
    return p.store("latest_request_versions", rows.repartition("unique_key").sortWithinPartitions("unique_key"))


def hourly_request_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day profile of request creation per agency."""
    return analytics.hourly_request_profile(Project(spark, data_dir).clean())


def weekday_profile_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean requests and share of volume per agency and weekday."""
    return analytics.weekday_profile_by_agency(Project(spark, data_dir).agency_daily())


def holiday_lift_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily requests per agency and holiday relative to ordinary days."""
    return analytics.holiday_lift_by_agency(Project(spark, data_dir).agency_daily())


def request_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency days more than three deviations above the previous 28 days."""
    return analytics.request_spike_days(Project(spark, data_dir).agency_daily())


def agency_close_time_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours-to-close statistics per agency."""
    return analytics.agency_close_time_by_month(Project(spark, data_dir).clean())


def time_to_close_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests still open after each number of days, per agency."""
    return analytics.time_to_close_curve(Project(spark, data_dir).clean())


def approx_close_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate close-time percentiles per agency."""
    return analytics.approx_close_time_quantiles(Project(spark, data_dir).clean())


def approx_daily_distinct_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily requests and approximate distinct slugs per agency."""
    return analytics.approx_daily_distinct_complaint_types(Project(spark, data_dir).clean())


def channel_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly requests per intake channel and its share of the week."""
    return analytics.channel_weekly_share(Project(spark, data_dir).requests())


def complaint_type_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly requests per complaint slug and its share of the agency's month."""
    return analytics.complaint_type_monthly_share(Project(spark, data_dir).clean())


def top_complaint_types_by_agency_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most requested complaint slugs per agency and month."""
    share = analytics.complaint_type_monthly_share(Project(spark, data_dir).clean())
    return analytics.top_complaint_types_by_agency_month(share)


def zip_monthly_requests_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly requests per census ZIP with requests per thousand residents."""
    p = Project(spark, data_dir)
    return analytics.zip_monthly_requests_per_capita(p.requests(), p.zip_census(), p.calendar())
