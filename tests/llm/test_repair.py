"""Conversation repair against a search over all repairs, on chat turns made up for the tests."""

import hashlib
import heapq
import random

import pytest

from civicast.llm import repair

COLUMNS = "conv_id long, turn long, role string, text string, segment string, fault int"


def cheapest(rows):
    """(faults, cost, letters, repaired rows) by uniform-cost search; ties end with the least letters."""
    faults, seen = [], set()
    for role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, k, state, out = heapq.heappop(heap)
        if (k, state) in done:
            continue
        done.add((k, state))
        if k == len(rows) and state in ("", "a"):
            return faults, cost, letters, out
        following = "a" if state == "u" else "u"
        role_name = {"u": "user", "a": "assistant"}[following]
        heapq.heappush(heap, (cost + 5, letters + "I", k, following, out + ((role_name, ""),)))
        if k < len(rows):
            (role, text), fault = rows[k], faults[k]
            heapq.heappush(heap, (cost + 2, letters + "D", k + 1, state, out))
            if fault in ("", "truncated"):
                extra = 5 * bool(fault)
                heapq.heappush(heap, (cost + 1 + extra, letters + "R", k + 1, following, out + ((role_name, text),)))
                if role[:1] == following or (role[:1] == "s" and state == ""):
                    heapq.heappush(heap, (cost + extra, letters + "K", k + 1, role[:1], out + ((role, text),)))


def conversations():
    draw = random.Random(3)
    rows = [(None, None, None, None), (None, 4, "user", "Null id."), (1, None, "user", "No turn."), (1, None, "assistant", "Yes.")]
    for conv in range(2, 60):
        for turn in range(draw.randrange(9)):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = draw.choice(["Right.", "Why?", "so on", "", " \n", None, f"Word {draw.randrange(99)}!"])
            rows += [(conv, draw.choice([turn, turn, turn + 2, None]), role, text)] * draw.choice([1, 1, 1, 2, 4])
    # One conversation is longer than a partition.
    rows += [(99, t, ["user", "assistant", "user"][t % 3], f"Turn {t // 2}" + "." * (t % 7 > 0)) for t in range(900)]
    return rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_repairs_are_the_cheapest(spark, partitions):
    rows = conversations()
    expected = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv))
        faults, cost, letters, out = cheapest([r[2:] for r in own])
        turns = [t for known, t, *_ in own if known]
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        expected[conv] = (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                          illegal, cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        table = spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS)
        edits = repair.repair(table)
        found = {r.conv_id: tuple(r[1:]) for r in repair.repair_report(edits).collect()}
        assert found == expected
        assert edits.where("conv_id = 99").select("segment").distinct().count() == 1 or partitions > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])


def test_long_runs_and_empty_tables(spark):
    runs = repair.runs_of([("u", "")] * 1000)
    assert runs == [(("u", ""), 1000)]
    matrix = repair.IDENTITY
    for _ in range(1000):
        matrix = repair.product(matrix, repair.power(("u", ""), 0))
    assert repair.segment_matrix(runs) == matrix
    assert repair.repair_report(repair.repair(spark.createDataFrame([], COLUMNS))).count() == 0
