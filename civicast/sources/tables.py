"""Sources and sinks.

Raw inputs are Parquet tables in one folder, one `<name>.parquet` each. Views are
SQL text over them. Run logs keep the rows of each model id in a part of their
own, so one id's rows are replaced alone."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from civicast.sources import versions

_TYPES = {"bigint": LongType(), "string": StringType(), "double": DoubleType(), "date": DateType(),
          "timestamp": TimestampType(), "boolean": BooleanType()}


def schema_of(spec: str) -> StructType:
    """A flat schema from 'name type, name type, ...' (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


REQUEST_SCHEMA = schema_of(
    "unique_key bigint, created_date timestamp, closed_date timestamp, agency string, "
    "complaint_type string, descriptor string, location_type string, incident_zip string, "
    "incident_address string, borough string, status string, resolution_description string, "
    "resolution_action_updated_date timestamp, open_data_channel_type string, "
    "latitude double, longitude double")

HOLIDAY_SCHEMA = schema_of(
    "region string, holiday_name string, primary_date date, preholiday_days bigint, postholiday_days bigint")

PREDICTION_SCHEMA = schema_of(
    "agency_code string, asof_date date, predicted_requests_next_1day double, model_run_id string, "
    "model_name string, model_version string, model_id string, model_type string, predicted_at timestamp")


def table_path(base: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return os.path.join(base, f"{name}.parquet")


def scan_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a named raw table with all its columns (extra columns pass through)."""
    return spark.read.parquet(table_path(base, name))


def raw_relation(base: str, name: str) -> str:
    """A named raw table as SQL text that lists its files on every read."""
    return "parquet.`" + table_path(base, name).replace("`", "``") + "`"


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Expose SQL text by name. Spark stores the text and analyses it anew on every read."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
    return spark.table(name)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create a log table without rows if there is none, and return its rows read with the full schema."""
    if not versions.exists(spark, path):
        versions.create_table(spark, path)
    return versions.read_table(spark, path, schema)


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a log table with its declared schema: columns that older rows lack read NULL, and no log is an empty one."""
    return versions.read_table(spark, path, schema) if versions.exists(spark, path) else spark.createDataFrame([], schema)


def replace_by_key(df: DataFrame, path: str, key: str, schema: StructType) -> DataFrame:
    """Replace the rows of the key values present in `df`, leaving other keys.

    The change takes effect in one step once all rows are written, whatever else
    writes to the log. Writing the same rows again gives the same table."""
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], F.col(key).alias("part"))
    versions.replace_parts(rows, path, "part")
    return read_log(df.sparkSession, path, schema)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Data test: one row with the count of rows whose `col` is NULL and a pass flag."""
    failing = F.sum(F.when(F.col(col).isNull(), 1).otherwise(0)).cast("long")
    return (df.agg(F.coalesce(failing, F.lit(0).cast("long")).alias("failing_rows"))
              .withColumn("passed", F.col("failing_rows") == 0))
