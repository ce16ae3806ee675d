"""Stored counts and views follow the raw requests; all rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from civicast.jobs.project import Project
from civicast.plans import daily
from civicast.plans.staging import clean_service_requests
from civicast.sources.tables import HOLIDAY_SCHEMA, PREDICTION_SCHEMA, REQUEST_SCHEMA

UTC = dt.timezone.utc


def add_requests(spark, folder, first_key, day, n):
    rows = [(first_key + k, dt.datetime(2021, 3, day + k % 3, 9, tzinfo=UTC), None, ["NYPD", "HPD", None][k % 3], f"Noise {k % 4}",
             *[None] * 11) for k in range(n)]
    spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/service_requests.parquet")


@pytest.fixture()
def folder(spark, tmp_path):
    add_requests(spark, tmp_path, 0, 1, 20)
    spark.createDataFrame([("US", "Made-up Day", dt.date(2021, 3, 2), 1, 1)], HOLIDAY_SCHEMA).write.parquet(f"{tmp_path}/holidays.parquet")
    when = dt.datetime(2021, 4, 1, tzinfo=UTC)
    spark.createDataFrame([("NYPD", dt.date(2021, 3, d), 2.0, "run", "m", "v", "m_v", "t", when) for d in range(1, 9)],
                          PREDICTION_SCHEMA).write.parquet(f"{tmp_path}/agency_daily_predictions.parquet")
    return str(tmp_path)


def counted(df):
    keys = [*daily.COUNT_KEYS, "asof_date"]
    return sorted((tuple(r) for r in df.groupBy(*keys).agg(F.sum("requests")).collect()), key=repr)


def data_files(folder):
    table = f"{folder}/service_requests.parquet"
    return sorted(os.path.join(table, n) for n in os.listdir(table) if n.endswith(".parquet") and n[0] not in "._")


def test_only_new_files_are_counted(spark, folder):
    Project(spark, folder).request_counts()
    (old,) = data_files(folder)
    content, times = open(old, "rb").read(), (os.stat(old).st_atime_ns, os.stat(old).st_mtime_ns)
    add_requests(spark, folder, 100, 4, 9)
    everything = spark.read.parquet(f"{folder}/service_requests.parquet")
    expected = counted(daily.request_counts(clean_service_requests(everything)))
    # Reading the old file again would fail now: its size and time are the same, its bytes are not.
    with open(old, "wb") as file:
        file.write(b"x" * len(content))
    os.utime(old, ns=times)
    assert counted(Project(spark, folder).request_counts()) == expected
    with open(old, "wb") as file:
        file.write(content)
    os.utime(old, ns=times)
    # A changed file is counted anew, and one that is gone leaves.
    os.utime(old)
    assert counted(Project(spark, folder).request_counts()) == expected
    os.remove(data_files(folder)[0])
    rest = spark.read.parquet(f"{folder}/service_requests.parquet")
    assert counted(Project(spark, folder).request_counts()) == counted(daily.request_counts(clean_service_requests(rest)))


def test_panels_read_no_raw_requests(spark, folder):
    p = Project(spark, folder)
    for build in (daily.citywide_daily_metrics, daily.agency_daily_metrics, daily.complaint_type_daily_metrics):
        files = build(p.request_counts(), p.calendar()).inputFiles()
        assert files and not any("service_requests" in f for f in files)


def test_views_follow_new_files_and_rebuilds(spark, folder):
    p = Project(spark, folder)
    p.clean()
    p.forecast_report()
    assert spark.table("clean_service_requests").count() == 20
    assert spark.table("agency_daily_forecast_report").count() == 3
    add_requests(spark, folder, 100, 4, 9)
    assert spark.table("clean_service_requests").count() == 29
    for _ in range(3):
        Project(spark, folder, reuse=False).agency_daily()
    report = spark.table("agency_daily_forecast_report")
    assert report.count() == 6
    assert report.where("asof_date = '2021-03-04'").first().requests_today == 3
