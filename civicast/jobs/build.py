"""Rebuild every dataset of the project in dependency order."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from civicast.jobs.project import Project
from civicast.ml.lifecycle import utc_now
from civicast.plans import daily, insights, rollups
from civicast.sources.tables import check_not_null

LOG = logging.getLogger(__name__)


def build_datasets(spark: SparkSession, data_dir: str, generator=insights.offline_generator,
                   run_tests: bool = True) -> tuple[DataFrame, DataFrame | None]:
    """Build the views and tables, each stored table computed once and reused
    by the datasets after it. Returns (dataset sizes, data test result)."""
    p = Project(spark, data_dir, reuse=False)
    built: list[tuple[str, str, DataFrame]] = []

    def table(name: str, df: DataFrame) -> DataFrame:
        stored = p.store(name, df)
        built.append((name, "table", stored))
        return stored

    built.append(("clean_service_requests", "view", p.clean()))
    built.append(("us_holidays", "view", p.us_holidays()))
    built.append(("zip_census_passthrough", "view", p.zip_census()))
    built.append(("calendar_holiday_days", "table", p.calendar()))
    city = p.citywide_daily()
    built.append(("citywide_daily_metrics", "table", city))
    agency = p.agency_daily()
    built.append(("agency_daily_metrics", "table", agency))
    built.append(("complaint_type_daily_metrics", "table", p.complaint_daily()))
    table("citywide_daily_features", daily.citywide_daily_features(city))
    table("agency_daily_features", daily.agency_daily_features(agency))
    table("citywide_weekly_metrics", rollups.citywide_weekly_metrics(agency))
    table("agency_weekly_metrics", rollups.agency_weekly_metrics(agency))
    monthly = table("citywide_monthly_metrics", rollups.citywide_monthly_metrics(agency))
    table("agency_monthly_metrics", rollups.agency_monthly_metrics(agency))
    built.append(("agency_daily_forecast_report", "view", p.forecast_report()))
    calls = os.path.join(p.out_dir, "monthly_insights_calls", uuid.uuid4().hex)
    table("monthly_insights", insights.generate_insights(insights.monthly_insight_payloads(monthly),
                                                         utc_now(), generator, calls_dir=calls))
    sizes = [(name, kind, df.count()) for name, kind, df in built]
    report = spark.createDataFrame(sizes, "dataset string, kind string, row_count bigint")
    test = check_not_null(p.requests(), "unique_key") if run_tests else None
    return report, test


def build_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build everything, then run the request key data test, whose failure is
    logged; returns one row per dataset with its kind and row count."""
    report, test = build_datasets(spark, data_dir)
    result = test.first()
    if not result.passed:
        LOG.error("%d requests have no unique_key", result.failing_rows)
    return report
