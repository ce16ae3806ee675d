"""Web archives and a globally ordered index of their captures.

Pages become WARC records; a page whose content an earlier page has is written
as a revisit without the content. Reading an archive gives a run of captures,
sorted by URL key and time. The runs are cut at common keys, and each range of
keys merges its pieces of all runs with a loser tree."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicast.llm.common import map_rows, settle

# Ends every WARC record.
RECORD_END = "\r\n\r\n"
# Spark reads an archive as one value, so its size has to stay far below 2 GB.
RECORDS_PER_ARCHIVE = 10_000
# Keys drawn for each range of the merge.
DRAWN_PER_RANGE = 50

CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")


def url_key(url: str) -> str:
    """A key that sorts the pages of a host together: its name reversed, then path and query, lower-cased."""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:  # no valid address: the text as it is
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for every page (page_id, url, html, captured_at) to gzipped archives in `path`.

    Of pages with equal content of at least `least_bytes`, the one with the
    smallest id holds it and the others refer to it. A null html or url is
    empty; rows without a time get the start of 1970. Ids are unique integers."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", html.alias("html"), F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))).alias("at"),
                        # Control characters would end the header line.
                        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x1F\x7F]+", " ").alias("url"),
                        F.sha1(html.cast("binary")).alias("sha1"))
    first = (rows.where(F.octet_length("html") >= least_bytes).groupBy(F.col("sha1").alias("_sha1"))
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    found = rows.join(first, F.col("sha1") == F.col("_sha1"), "left")
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    length = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length,
                    F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first_id", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    (found.select(F.concat(header, F.lit("\r\n\r\n"), block))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
     .text(path))


def base32(hexadecimal: str):
    """Base 32 of 40 hexadecimal digits: each 5 digits are 4 letters."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    digits = F.concat(*[F.lpad(F.conv(F.substring(hexadecimal, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", letters)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every record of a gzipped archive, unpacked one at a time."""
    with gzip.open(io.BytesIO(archive)) as data:
        while data.readline():  # the version line
            fields = {}
            while (line := data.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                fields[name] = value
            yield fields, data.read(int(fields["Content-Length"]))
            data.read(len(RECORD_END))


def captures(archive: bytes) -> list[tuple]:
    """The sorted run of an archive's captures, as in `CAPTURE`."""
    run = []
    for fields, block in read_records(archive):
        http, _, payload = block.partition(b"\r\n\r\n")
        number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        size = len(payload) if kind == "response" else int(http.rpartition(b": ")[2])
        run.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], number("WARC-Record-ID"), size, digest, kind,
                    number("WARC-Refers-To")))
    return sorted(run, key=_order)


def _order(capture) -> tuple:
    return tuple(capture[:3])


def merge_runs(runs: list[Iterable]) -> Iterator:
    """Merge sorted runs of captures with a loser tree.

    Every inner node keeps the run that lost there, so the next capture takes
    one comparison for each level."""
    runs = [iter(run) for run in runs]
    k = len(runs)
    heads = [next(run, None) for run in runs]
    before = lambda a, b: heads[b] is None or heads[a] is not None and (_order(heads[a]), a) < (_order(heads[b]), b)
    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if k > 1 else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives in `path`, as in `CAPTURE`, ordered by URL key, time and page id.

    `key_range` numbers the ranges of keys, which follow each other; a range is
    merged by one task, and its bounds split even the captures of a single URL."""
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = settle(map_rows(archives, lambda name, content: (name, captures(content)),
                           f"run string, captures array<struct<{CAPTURE.replace(' ', ':').replace(',:', ',')}>>"))
    keys = runs.select(F.explode("captures").alias("c")).select("c.url_key", "c.captured_at", "c.page_id")
    drawn = sorted(map(tuple, keys.orderBy(F.xxhash64("page_id")).limit(ranges * DRAWN_PER_RANGE).collect()))
    bounds = drawn[DRAWN_PER_RANGE::DRAWN_PER_RANGE]

    def cut(name: str, run: list[dict]) -> tuple[list[dict]]:
        """The run's pieces in the ranges of keys."""
        pieces: dict[int, list] = {}
        for capture in run:
            pieces.setdefault(bisect_right(bounds, _order(tuple(capture.values()))), []).append(capture)
        return ([{"key_range": k, "captures": piece} for k, piece in pieces.items()],)

    fields = runs.schema["captures"].dataType.simpleString()
    pieces = map_rows(runs, cut, f"pieces array<struct<key_range:int,captures:{fields}>>").select(F.inline("pieces"))

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        columns = [field.split()[0] for field in CAPTURE.split(", ")]
        ordered = merge_runs([[tuple(c[name] for name in columns) for c in piece] for piece in group.captures])
        result = pd.DataFrame(ordered, columns=columns).astype({"refers_to": "Int64"})
        return result.assign(key_range=group.key_range.iloc[0])

    return pieces.groupBy("key_range").applyInPandas(merged, f"{CAPTURE}, key_range int")
