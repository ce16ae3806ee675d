"""Sinks: logs replaced per key, schema growth, views and the key data test."""

import os
import tempfile
from multiprocessing.pool import ThreadPool

import pytest
from pyspark.sql import functions as F

from civicast.sources import versions
from civicast.sources.tables import (check_not_null, ensure_table, publish_view, raw_relation, read_log, replace_by_key,
                                     schema_of)

OLD = schema_of("model_id string, value bigint")
NEW = schema_of("model_id string, value bigint, note string")


def test_replace_by_key_keeps_other_keys(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="civicast-log-test-"), "log")
    replace_by_key(spark.createDataFrame([("a", 1), ("b", 2)], OLD), path, "model_id", OLD)
    replace_by_key(spark.createDataFrame([("a", 10)], OLD), path, "model_id", OLD)
    replace_by_key(spark.createDataFrame([("a", 10)], OLD), path, "model_id", OLD)  # rerun
    got = sorted((r.model_id, r.value) for r in read_log(spark, path, OLD).collect())
    assert got == [("a", 10), ("b", 2)]


def test_added_columns_read_null_for_old_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="civicast-log-test-"), "log")
    assert ensure_table(spark, path, OLD).count() == 0
    replace_by_key(spark.createDataFrame([("a", 1)], OLD), path, "model_id", OLD)
    replace_by_key(spark.createDataFrame([("b", 2, "new")], NEW), path, "model_id", NEW)
    got = {r.model_id: (r.value, r.note) for r in read_log(spark, path, NEW).collect()}
    assert got == {"a": (1, None), "b": (2, "new")}


def test_concurrent_writers_keep_each_others_rows(spark, tmp_path):
    path = str(tmp_path / "log")
    with ThreadPool(4) as pool:
        pool.map(lambda k: replace_by_key(spark.createDataFrame([(f"m/{k}", k)], OLD), path, "model_id", OLD), range(8))
    assert {(r.model_id, r.value) for r in read_log(spark, path, OLD).collect()} == {(f"m/{k}", k) for k in range(8)}


def test_a_stop_during_a_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    versions.replace_table(spark.range(3), path)
    reader = versions.read_table(spark, path)
    with pytest.raises(Exception, match="made up"):
        versions.replace_table(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id")), path)
    assert versions.read_table(spark, path).count() == 3
    assert versions.replace_table(versions.read_table(spark, path).unionByName(spark.range(4)), path).count() == 7
    assert reader.count() == 3
    # Only this version and the one before stay.
    versions.replace_table(spark.range(1), path)
    assert len([n for n in os.listdir(f"{path}/data") if n.startswith("version=")]) == 2


def test_a_merge_from_an_old_version_is_refused(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, 1), (2, 2)], "part long, value long")
    versions.replace_parts(rows, path, "part", 0)
    with pytest.raises(RuntimeError):
        versions.replace_parts(rows, path, "part", 0)


def test_views_follow_their_tables(spark, tmp_path):
    raw, stored = str(tmp_path / "raw`s.parquet"), str(tmp_path / "stored")
    spark.range(2).write.parquet(raw)
    versions.replace_table(spark.range(5), stored)
    publish_view(spark, "rows_under_test", f"SELECT (SELECT count(*) FROM {raw_relation(str(tmp_path), 'raw`s')}) AS raw, "
                                           f"(SELECT count(*) FROM {versions.relation(stored)}) AS stored")
    assert tuple(spark.table("rows_under_test").first()) == (2, 5)
    spark.range(2).write.mode("append").parquet(raw)
    for n in (6, 7, 8):
        versions.replace_table(spark.range(n), stored)
    assert tuple(spark.table("rows_under_test").first()) == (4, 8)


def test_not_null_test(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "unique_key bigint")
    r = check_not_null(df, "unique_key").first()
    assert r.failing_rows == 2 and r.passed is False
    r = check_not_null(df.where("unique_key IS NOT NULL"), "unique_key").first()
    assert r.failing_rows == 0 and r.passed is True
