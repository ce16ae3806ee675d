"""Streaming jobs over the request table of a data folder, each run until the
files present now are processed (`availableNow`), then read back.

Tables and checkpoints live under the build's output folder, so running a
job again resumes from its checkpoint: files already processed are skipped
and nothing is counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicast.jobs.project import Project
from civicast.sources.tables import REQUEST_SCHEMA
from civicast.sources.versions import read_table
from civicast.streaming import requests as rs


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    return rs.stream_paths(Project(spark, data_dir).out_dir, name)


def streaming_clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned requests appended batch by batch to a table that survives restarts."""
    table, ckpt = _paths(spark, data_dir, "streaming_clean_requests")
    rs.clean_stream(rs.request_stream(spark, data_dir), table, ckpt)
    return spark.read.parquet(table)


def streaming_agency_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-agency daily counts maintained from the request stream."""
    table, ckpt = _paths(spark, data_dir, "streaming_agency_daily_counts")
    rs.agency_daily_counts_stream(rs.request_stream(spark, data_dir), table, ckpt)
    return read_table(spark, table)


def streaming_open_requests_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live requests and still-open requests per agency from the request stream."""
    table, ckpt = _paths(spark, data_dir, "streaming_open_requests_by_agency")
    rs.open_requests_stream(rs.request_stream(spark, data_dir), table, ckpt)
    return rs.read_open_counts(spark, table)


def streaming_request_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every request, upserted batch by batch."""
    table, ckpt = _paths(spark, data_dir, "streaming_request_upsert")
    rs.upsert_stream(rs.request_stream(spark, data_dir), table, ckpt)
    return read_table(spark, table, REQUEST_SCHEMA)
