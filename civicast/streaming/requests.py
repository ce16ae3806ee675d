"""Structured Streaming jobs over the request table.

Each job reads the requests as a file stream with the declared schema, in
file (arrival) order, and keeps its progress in a checkpoint folder, so a
restart after a stop resumes where the last committed batch ended.

- `clean_stream`: stateless cleaning appended to a Parquet table; the file
  sink's commit log makes every batch land exactly once.
- `agency_daily_counts_stream`: a stateful aggregation per agency and day
  (state held by Spark's state store and restored from the checkpoint); each
  batch replaces the count table with the full, current counts.
- `upsert_stream` and `open_requests_stream`: each batch is merged into a table
  with one row per request. Requests are stored in parts by id, and ids rise with
  time, so a batch rewrites the newest parts and those of its late rows only.

Tables are switched to a new version once it is written, so readers find a whole
table at any time. Merging the same rows again changes nothing, so a batch that
runs again after a stop neither loses nor double counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicast.functions.dates import utc_date
from civicast.plans.analytics import latest_request_versions
from civicast.plans.staging import clean_service_requests
from civicast.sources import versions
from civicast.sources.tables import REQUEST_SCHEMA, is_folder, read_log, schema_of, table_path


def request_stream(spark: SparkSession, folder: str, pattern: str = "service_requests*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """The request files of `folder` matching `pattern` as a stream, oldest first.

    A table stored as a folder of part files is read from that folder."""
    if is_folder(spark, table := table_path(folder, "service_requests")):
        folder, pattern = table, "*.parquet"
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# cleaning ----------------------------------------------------------------------

def clean_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append cleaned rows of each batch to the Parquet table at `table`."""
    cleaned = clean_service_requests(stream)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _run(writer, available_now)


# per-agency daily counts ------------------------------------------------------------

def agency_daily_counts(stream: DataFrame) -> DataFrame:
    """Running requests and distinct complaint slugs per agency and UTC day.

    The slug set of a group is bounded by the agency's slugs, not by its rows."""
    clean = clean_service_requests(stream).where(F.col("agency_code").isNotNull())
    return (clean.groupBy("agency_code", utc_date(F.col("created_date")).alias("asof_date"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.collect_set("complaint_type_normalized").alias("__slugs"))
            .select("agency_code", "asof_date", "requests", F.size("__slugs").cast("long").alias("complaint_types")))


def agency_daily_counts_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep the count table current: each batch writes the whole result (one
    row per agency and day, small), so late rows update their day."""
    def write(batch: DataFrame, batch_id: int):
        versions.replace_table(batch, table)
    writer = (agency_daily_counts(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return _run(writer, available_now)


# per-request tables --------------------------------------------------------------------

# Request ids in one part of a table.
IDS_PER_PART = 1 << 22


def _part() -> Column:
    """The part of a table that a request belongs to; rows without an id share one."""
    return F.coalesce(F.floor(F.col("unique_key") / IDS_PER_PART), F.lit(-1))


def _merge(batch: DataFrame, table: str, reduce, schema: StructType) -> list[int]:
    """Merge a batch into a table with one row per request; return the parts that changed.

    `reduce` makes one row per request of stored and new rows."""
    spark = batch.sparkSession
    base, _ = versions.current(spark, table)
    parts = [r.part for r in batch.select(_part().alias("part")).distinct().collect()]
    if parts:
        stored = versions.read_parts(spark, table, "part", parts, schema)
        merged = reduce(stored.unionByName(batch)).repartitionByRange("unique_key")
        versions.replace_parts(merged.withColumn("part", _part()), table, "part", base)
    return parts


def upsert_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep the current version of every request, the one that `latest_request_versions`
    would choose among all rows seen so far."""
    def write(batch: DataFrame, batch_id: int):
        _merge(batch, table, latest_request_versions, REQUEST_SCHEMA)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now)


STATE_SCHEMA = schema_of("unique_key bigint, agency_code string, closed boolean")
OPEN_COUNT_SCHEMA = schema_of("part bigint, agency_code string, requests bigint, open_requests bigint")


def _key_state(rows: DataFrame) -> DataFrame:
    """Per request id: greatest agency code and whether any version is closed."""
    return rows.groupBy("unique_key").agg(F.max("agency_code").alias("agency_code"), F.max("closed").alias("closed"))


def open_requests_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep a table of requests and open requests per part and agency.

    A table of its own beside it holds the state of each request. Counts of the
    parts that a batch changed are made anew from there."""
    def write(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        rows = clean_service_requests(batch).where(F.col("agency_code").isNotNull())
        parts = _merge(rows.select("unique_key", "agency_code", F.col("closed_date").isNotNull().alias("closed")),
                       f"{table}_state", _key_state, STATE_SCHEMA)
        changed = (versions.read_parts(spark, f"{table}_state", "part", parts, STATE_SCHEMA)
                   .groupBy(_part().alias("part"), "agency_code")
                   .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("closed")).alias("open_requests")))
        others = read_log(spark, table, OPEN_COUNT_SCHEMA).where(~F.col("part").isin(parts))
        versions.replace_table(others.unionByName(changed), table)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now)


def read_open_counts(spark: SparkSession, table: str) -> DataFrame:
    """Live requests and open requests per agency."""
    return read_log(spark, table, OPEN_COUNT_SCHEMA).groupBy("agency_code").agg(
        F.sum("requests").alias("requests"), F.sum("open_requests").alias("open_requests"))


def stream_paths(root: str, name: str) -> tuple[str, str]:
    """(table, checkpoint) folders of a streaming job under `root`."""
    return os.path.join(root, name), os.path.join(root, "_checkpoints", name)
