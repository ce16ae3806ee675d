"""Rolling frames against a brute-force computation on small series."""

import math
import random

import pytest
from pyspark.sql import functions as F

from civicast.operators.rolling import Frame, rolling_frames


def brute(values, start, end, kind):
    out = []
    n = len(values)
    for i in range(n):
        lo, hi = max(0, i + start), min(n - 1, i + end)
        window = values[lo:hi + 1] if lo <= hi else []
        if not window:
            out.append(None)
        elif kind == "sum":
            out.append(sum(window))
        elif kind == "mean":
            out.append(sum(window) / len(window))
        elif kind == "positive":
            out.append(sum(1 for v in window if v > 0))
        elif kind == "count":
            out.append(len(window))
        elif kind == "stddev":
            if len(window) < 2:
                out.append(None)
            else:
                m = sum(window) / len(window)
                out.append(math.sqrt(sum((v - m) ** 2 for v in window) / (len(window) - 1)))
    return out


FRAMES = [(-2, 0), (-6, 0), (1, 1), (1, 7), (-14, -7), (-10, -5), (-28, -1), (0, 0), (-3, 3), (2, 40), (-40, -20)]


@pytest.mark.parametrize("kind", ["sum", "mean", "positive", "count", "stddev"])
def test_frames_match_brute_force(spark, kind):
    rng = random.Random(3)
    rows, series = [], {}
    # series of different lengths, with zeros, one single-row series and a huge count
    for key, length in (("a", 30), ("b", 1), ("c", 12), ("d", 45)):
        vals = [rng.choice([0, 0, 1, 2, 5, 40]) for _ in range(length)]
        if key == "d":
            vals[10] = 3_000_000_000
        series[key] = vals
        rows += [(key, i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k string, t int, v bigint")
    frames = [Frame(f"f{j}", kind, a, b) for j, (a, b) in enumerate(FRAMES)]
    got = {(r.k, r.t): r for r in rolling_frames(df, ["k"], "t", frames, value="v").collect()}
    for key, vals in series.items():
        for j, (a, b) in enumerate(FRAMES):
            want = brute(vals, a, b, kind)
            for t, w in enumerate(want):
                g = got[(key, t)][f"f{j}"]
                if w is None:
                    assert g is None, (key, t, a, b)
                else:
                    assert g == pytest.approx(w, rel=1e-9, abs=1e-9), (key, t, a, b)


def test_frames_within_partition(spark):
    # same-weekday style frames: rows are counted only among equal `g`
    rows = [("x", i, i % 3, i) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, t int, g int, v bigint")
    out = rolling_frames(df, ["k"], "t", [Frame("m", "mean", -1, 0, ("g",))], value="v")
    got = {r.t: r.m for r in out.collect()}
    assert got[0] == 0 and got[3] == 1.5 and got[19] == 17.5


def test_unpartitioned_series(spark):
    df = spark.range(10).select(F.col("id").alias("t"), (F.col("id") * 2).alias("v"))
    out = rolling_frames(df, [], "t", [Frame("s", "sum", -1, 1)], value="v")
    got = {r.t: r.s for r in out.collect()}
    assert got[0] == 2 and got[5] == 30 and got[9] == 34
