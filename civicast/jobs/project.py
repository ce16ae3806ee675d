"""One build of the project over one folder of raw tables.

A `Project` reads the raw tables, exposes the staging views, and stores the
shared intermediate tables (the calendar and the daily panels) once, so every
dataset that reads them reuses the stored rows instead of recomputing them.
Stored tables live under the session's warehouse folder, one subfolder per
input folder, so builds over different inputs never overwrite each other.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicast.plans import calendar as cal_plan
from civicast.plans import daily, forecast, staging
from civicast.session import warehouse_dir
from civicast.sources.tables import publish_view, raw_relation, scan_source, table_path
from civicast.sources.versions import exists, read_table, relation, replace_table


def output_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables built from `data_dir`, inside the warehouse."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return os.path.join(warehouse_dir(spark), f"{re.sub(r'[^A-Za-z0-9_.-]', '_', base)}-{digest}")


# Stored intermediates of this process: (application, table path) -> the
# input signature they were built from. A table is reused only while its
# inputs are unchanged.
_BUILT: dict[tuple[str, str], tuple] = {}


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Data files of a raw table, each with a mark that changes when the file does."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    if fs.exists(place):
        listed, folder = fs.listFiles(place, True), fs.makeQualified(place).toString()
        while listed.hasNext():
            status = listed.next()
            file = status.getPath().toString()
            if not any(part[:1] in ("_", ".") for part in file[len(folder):].split("/")):
                found[file] = f"{file}|{status.getLen()}|{status.getModificationTime()}"
    return found


# The same mark as a column of the scanned rows.
SOURCE_FILE = "concat_ws('|', _metadata.file_path, _metadata.file_size, unix_millis(_metadata.file_modification_time))"


class Project:
    """Raw inputs, staging views and stored intermediates of one build."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None, reuse: bool = True):
        """`reuse=False` rebuilds every stored intermediate once in this build
        instead of reusing tables built earlier in the process."""
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir or output_dir(spark, data_dir)
        self.reuse = reuse
        self._memo: dict[str, DataFrame] = {}

    # raw tables -------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        return scan_source(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the stored table `name` with `df` and return it read back."""
        out = replace_table(df, self.path(name))
        self._memo[name] = out
        return out

    # staging views ----------------------------------------------------
    def requests(self) -> DataFrame:
        return self.source("service_requests")

    def view(self, name: str, query: str, **relations: str) -> DataFrame:
        """Publish SQL text over named relations; files added later show in the next read."""
        return self._once(name, lambda: publish_view(self.spark, name, query.format(**relations)))

    def raw(self, name: str) -> str:
        return raw_relation(self.data_dir, name)

    def clean(self) -> DataFrame:
        return self.view("clean_service_requests", staging.CLEAN_SERVICE_REQUESTS, requests=self.raw("service_requests"))

    def us_holidays(self) -> DataFrame:
        return self.view("us_holidays", staging.US_HOLIDAYS, holidays=self.raw("holidays"))

    def zip_census(self) -> DataFrame:
        return self.view("zip_census_passthrough", staging.ZIP_CENSUS, zips=self.raw("zip_census"))

    def forecast_report(self) -> DataFrame:
        """The forecast report over the logged predictions and whatever agency panel is stored when it is read."""
        self.agency_daily()
        return self.view("agency_daily_forecast_report", forecast.FORECAST_REPORT,
                         predictions=self.raw("agency_daily_predictions"), daily=relation(self.path("agency_daily_metrics")))

    # stored intermediates ---------------------------------------------
    def stored_once(self, name: str, build, inputs: tuple[str, ...]) -> DataFrame:
        """The stored table `name`, built and written only when it was not
        built in this process from the same raw inputs (same sizes and times)."""
        def make():
            marks = tuple(sorted(m for i in inputs for m in input_files(self.spark, table_path(self.data_dir, i)).values()))
            key = (self.spark.sparkContext.applicationId, self.path(name))
            if self.reuse and _BUILT.get(key) == marks and exists(self.spark, self.path(name)):
                return read_table(self.spark, self.path(name))
            out = self.store(name, build())
            _BUILT[key] = marks
            return out
        return self._once(name, make)

    def request_counts(self) -> DataFrame:
        """Stored requests per agency, complaint slug and day, kept per source file.

        Only files that are new or changed since the last call are read. Counts
        of files that are gone leave."""
        def refresh() -> DataFrame:
            path, table = self.path("request_counts"), table_path(self.data_dir, "service_requests")
            files = input_files(self.spark, table)
            stored, counted = None, set()
            if exists(self.spark, path):
                stored = read_table(self.spark, path)
                counted = {r.source_file for r in stored.select("source_file").distinct().collect()}
            new = [file for file, mark in files.items() if mark not in counted]
            gone = counted - set(files.values())
            if stored is not None and not new and not gone:
                return stored
            if len(new) == len(files):
                stored, raw = None, self.requests()
            else:
                raw = self.spark.read.option("basePath", table).parquet(*new) if new else None
            parts = []
            if stored is not None:
                left = self.spark.createDataFrame([(m,) for m in gone], "source_file string")
                parts.append(stored.join(left, "source_file", "left_anti") if gone else stored)
            if raw is not None:
                # The cleaned columns are added first, so that only the counted columns are read.
                parts.append(daily.request_counts(staging.clean_service_requests(raw), F.expr(SOURCE_FILE).alias("source_file")))
            return self.store("request_counts", reduce(DataFrame.unionByName, parts))
        return self._once("request_counts", refresh)

    def calendar(self) -> DataFrame:
        """The daily holiday calendar, stored: it is read by every panel, both
        for its bounds and as the broadcast side of the calendar join."""
        return self.stored_once("calendar_holiday_days", lambda: cal_plan.calendar_holiday_days(
            self.request_counts(), self.us_holidays()), ("service_requests", "holidays"))

    def _panel(self, name: str, build, keys: tuple[str, ...] = (), sort: bool = True) -> DataFrame:
        """A daily panel, stored once and reused by every dataset that reads it.

        Rows are written sorted by key and date inside each file, so the
        Parquet row groups carry tight date ranges and date filters of the
        readers (training years, scoring years) skip the rest."""
        def make() -> DataFrame:
            panel = build(self.request_counts(), self.calendar())
            return panel.sortWithinPartitions(*keys, "asof_date") if sort else panel
        return self.stored_once(name, make, ("service_requests", "holidays"))

    def citywide_daily(self) -> DataFrame:
        return self._panel("citywide_daily_metrics", daily.citywide_daily_metrics)

    def agency_daily(self) -> DataFrame:
        return self._panel("agency_daily_metrics", daily.agency_daily_metrics, ("agency_code",))

    def complaint_daily(self) -> DataFrame:
        # read whole by the weekly rollup, so it is stored as the windows leave it
        return self._panel("complaint_type_daily_metrics", daily.complaint_type_daily_metrics, sort=False)
