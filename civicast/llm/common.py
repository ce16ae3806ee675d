"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from civicast.session import checkpoint_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Rows of one group are spread over this many buckets before running totals.
BUCKETS = 512


def map_rows(df: DataFrame, fn: Callable[..., tuple], schema: str) -> DataFrame:
    """Call `fn` with the values of each row; it returns the values of one result row.

    Rows travel in Arrow batches and one text at a time becomes a Python
    string, so memory follows the batch, not the partition."""
    spark_schema: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(spark_schema)

    def run(batches):
        for batch in batches:
            rows = [fn(*(value.as_py() for value in row)) for row in zip(*batch.columns)]
            columns = zip(*rows) if rows else [()] * len(arrow)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, spark_schema)


def settle(df: DataFrame) -> DataFrame:
    """Store a narrow intermediate in the shared checkpoint folder and read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own in the shared folder, for files that one run writes."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def with_offsets(df: DataFrame, group: str, row_id: str, size: str, name: str) -> DataFrame:
    """Add `name`: the sum of `size` over the rows before this one in its group.

    Rows of a group are ordered by hash bucket, then by id. Sums run within a
    bucket, and each bucket starts where the sum of the earlier ones ends, so a
    group of any size is spread over many tasks. A null group is a group."""
    placed = df.withColumn("_bucket", F.pmod(F.xxhash64(row_id), F.lit(BUCKETS)))
    starts = (placed.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_of"))
              .agg(F.sum(size).alias("_total")))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("_group", "_of", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    before = Window.partitionBy(group, "_bucket").orderBy(row_id).rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("_within", F.coalesce(F.sum(size).over(before), F.lit(0)))
    return (within.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_bucket", "_group", "_of", "_start", "_within"))
