"""Streaming jobs: a stream arriving in several files, a restart between
them, and the final tables equal to the batch results."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from civicast.plans.analytics import latest_request_versions
from civicast.plans.daily import daily_counts, request_counts
from civicast.plans.staging import clean_service_requests
from civicast.sources.tables import REQUEST_SCHEMA
from civicast.sources.versions import read_table
from civicast.streaming import requests as rs

UTC = dt.timezone.utc


def rows(spec):
    # made-up request versions for the test
    out = []
    for key, day, closed, agency, ctype, rau in spec:
        created = dt.datetime(2021, 5, day, 9, tzinfo=UTC)
        closed_at = created + dt.timedelta(hours=closed) if closed is not None else None
        rau_at = created + dt.timedelta(hours=rau) if rau is not None else None
        out.append((key, created, closed_at, agency, ctype, None, None, None, None, None,
                    "Closed" if closed is not None else "Open", None, rau_at, "PHONE", None, None))
    return out


BATCHES = [
    [(1, 1, 5, "NYPD", "Noise", 5), (2, 1, None, "NYPD", "Noise", None), (3, 2, None, "HPD", "Heat", 1)],
    [(2, 1, 30, "NYPD", "Noise", 30), (1, 1, None, "NYPD", "Noise", 1), (4, 3, None, None, "Rodent", None)],
    [(3, 2, None, "HPD", "Heat", 1), (5, 1, 2, "3-1-1", "Info", 2), (6, 2, None, "nypd", None, None)],
]


def write_batch(spark, folder, i):
    spark.createDataFrame(rows(BATCHES[i]), REQUEST_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, f"part{i}"))
    # move the single data file up so the stream sees one new file per batch
    sub = os.path.join(folder, f"part{i}")
    for name in os.listdir(sub):
        if name.endswith(".parquet"):
            os.rename(os.path.join(sub, name), os.path.join(folder, f"service_requests-{i}.parquet"))


def all_rows(spark, upto):
    return spark.createDataFrame([r for i in range(upto) for r in rows(BATCHES[i])], REQUEST_SCHEMA)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_streams_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="civicast-stream-test-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    clean_t, clean_c = rs.stream_paths(work, "clean")
    counts_t, counts_c = rs.stream_paths(work, "counts")
    up_t, up_c = rs.stream_paths(work, "upsert")
    open_t, open_c = rs.stream_paths(work, "open_counts")
    for i in range(len(BATCHES)):
        write_batch(spark, src, i)
        # each run is a restart that resumes from the checkpoints
        rs.clean_stream(rs.request_stream(spark, src, files_per_batch=1), clean_t, clean_c)
        rs.agency_daily_counts_stream(rs.request_stream(spark, src, files_per_batch=1), counts_t, counts_c)
        rs.upsert_stream(rs.request_stream(spark, src, files_per_batch=1), up_t, up_c)
        rs.open_requests_stream(rs.request_stream(spark, src, files_per_batch=1), open_t, open_c)
        seen = all_rows(spark, i + 1)
        assert sorted_rows(spark.read.parquet(clean_t)) == sorted_rows(clean_service_requests(seen))
        assert sorted_rows(read_table(spark, up_t)) == sorted_rows(latest_request_versions(seen))
        # The stored tables hold one row per request after each batch.
        keys = {r[0] for batch in BATCHES[:i + 1] for r in batch}
        assert read_table(spark, up_t).count() == len(keys)
        state = read_table(spark, f"{open_t}_state").select("unique_key").collect()
        assert sorted(r.unique_key for r in state) == sorted({r[0] for batch in BATCHES[:i + 1] for r in batch if r[3]})
    clean = request_counts(clean_service_requests(all_rows(spark, len(BATCHES))))
    want = daily_counts(clean.where(F.col("agency_code").isNotNull()), ["agency_code"], "complaint_type_normalized")
    assert sorted_rows(read_table(spark, counts_t).select(*want.columns)) == sorted_rows(want)
    got_open = {r.agency_code: (r.requests, r.open_requests) for r in rs.read_open_counts(spark, open_t).collect()}
    assert got_open == {"NYPD": (2, 0), "HPD": (1, 1), "HELPLINE": (1, 0), "nypd": (1, 1)}
    # request 2's closed version arrived after its open one, request 1's open version after its closed one
    current = {r.unique_key: r for r in read_table(spark, up_t).collect()}
    assert current[1].closed_date is not None and current[2].closed_date is not None


def test_streams_read_a_folder_of_part_files_and_replay_a_stopped_batch(spark, tmp_path):
    table, seen = tmp_path / "service_requests.parquet", []
    up_t, up_c = rs.stream_paths(str(tmp_path / "out"), "upsert")
    for i, batch in enumerate(BATCHES):
        spark.createDataFrame(rows(batch), REQUEST_SCHEMA).repartition(2).write.mode("append").parquet(str(table))
        seen += rows(batch)
        rs.upsert_stream(rs.request_stream(spark, str(tmp_path)), up_t, up_c)
        assert sorted_rows(read_table(spark, up_t)) == sorted_rows(
            latest_request_versions(spark.createDataFrame(seen, REQUEST_SCHEMA)))
    # A stop after the write and before the commit: the last batch runs again.
    last = len(BATCHES) - 1
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(up_c, "commits", name))
    before = sorted_rows(read_table(spark, up_t))
    rs.upsert_stream(rs.request_stream(spark, str(tmp_path)), up_t, up_c)
    assert sorted_rows(read_table(spark, up_t)) == before
