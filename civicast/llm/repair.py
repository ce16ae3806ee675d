"""Cheapest repair of damaged conversations.

A repaired conversation may start with a system turn, then user and assistant
take turns, the assistant last. Each row is kept, gets another role or goes;
empty turns are put in where one is missing. Blank and repeated rows always go.

The repair is a shortest path over four states. Rows of equal role and fault are
collapsed to runs, and a run moves the costs by the binary powers of one
min-plus matrix, which are cached. The way with the least letters among the
cheapest is then unrolled row by row.

Rows are dealt by conversation, turn and content, so a very long conversation is
cut into segments, one per task. Matrices of segments combine like those of runs:
only one small matrix per end of a partition reaches the driver."""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from civicast.llm.common import settle

WHITE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# Added for a row that stays although its text breaks off.
BROKEN_OFF = 5

# States: nothing said yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where a user or assistant turn leads from each state, and its role.
ONWARD = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
FAR = 1 << 40
# Cost of finishing from each state: turns still missing at the end.
END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


def kept_state(state: int, initial: str) -> int | None:
    """State after a turn with this initial, or None where it may not stand."""
    if initial == "s":
        return SYSTEM if state == START else None
    return ONWARD[state] if initial == ROLES[ONWARD[state]][0] else None


def row_choices(state: int, symbol: tuple[str, str]) -> list[tuple[str, int, int]]:
    """(edit, cost, state after) for a row, deletion first, as the letters are ordered."""
    initial, fault = symbol
    choices = [(DELETE, COSTS[DELETE], state)]
    if fault in ("", "truncated"):
        extra = BROKEN_OFF if fault else 0
        if (kept := kept_state(state, initial)) is not None:
            choices.append((KEEP, COSTS[KEEP] + extra, kept))
        choices.append((REROLE, COSTS[REROLE] + extra, ONWARD[state]))
    return choices


def product(a: tuple, b: tuple) -> tuple:
    """Min-plus product of two matrices."""
    columns = list(zip(*b))
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in columns) for row in a)


def ahead(matrix: tuple, costs: tuple) -> tuple:
    """Costs to the end from before a stretch, given those from behind it."""
    return tuple(min(x + y for x, y in zip(row, costs)) for row in matrix)


IDENTITY = tuple(tuple(0 if i == j else FAR for j in range(4)) for i in range(4))


@lru_cache(maxsize=None)
def power(symbol: tuple[str, str], exponent: int) -> tuple:
    """Cheapest way through 2 ** exponent rows of one kind, inserted turns included."""
    if exponent:
        return product(power(symbol, exponent - 1), power(symbol, exponent - 1))
    step = [[FAR] * 4 for _ in range(4)]
    for before in range(4):
        state, inserted = before, 0
        for _ in range(4):
            for _, cost, after in row_choices(state, symbol):
                step[before][after] = min(step[before][after], inserted + cost)
            state, inserted = ONWARD[state], inserted + COSTS[INSERT]
    return tuple(map(tuple, step))


def run_powers(symbol: tuple[str, str], length: int):
    """Matrices whose product is that of a run; they commute."""
    return [power(symbol, k) for k in range(length.bit_length()) if length >> k & 1]


def runs_of(symbols) -> list[tuple[tuple[str, str], int]]:
    """Collapse equal neighbours to (symbol, length)."""
    return [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]


def segment_matrix(runs) -> tuple:
    """Cheapest way through all rows of a segment, from each state to each state."""
    total = IDENTITY
    for run in runs:
        for matrix in run_powers(*run):
            total = product(total, matrix)
    return total


def before_run(run, costs: tuple) -> tuple:
    """Costs to the end from before a run, given those from behind it."""
    for matrix in run_powers(*run):
        costs = ahead(matrix, costs)
    return costs


def unroll(runs, state: int, behind: tuple = END, last: bool = True):
    """Yield (edit, state after) of the cheapest repair, the least in letters among equals.

    `behind` holds the costs from each state after the segment; missing turns
    are put in behind the last one only."""
    ends = [behind]
    for run in reversed(runs):
        ends.append(before_run(run, ends[-1]))
    ends.pop()
    for symbol, length in runs:
        after_run = ends.pop()
        for left in reversed(range(length)):
            after_row = before_run((symbol, left), after_run)
            here = ahead(power(symbol, 0), after_row)
            edit = INSERT
            while edit == INSERT:
                choices = [(edit, after) for edit, cost, after in row_choices(state, symbol) if cost + after_row[after] == here[state]]
                if COSTS[INSERT] + here[ONWARD[state]] == here[state]:
                    choices.append((INSERT, ONWARD[state]))
                edit, state = min(choices)
                yield edit, state
    while last and END[state]:
        state = ONWARD[state]
        yield INSERT, state


def with_faults(rows: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies and first fault, ordered and cut into segments.

    Rows of a conversation come by turn (null first), then role and text."""
    turn = F.struct(F.col("turn").isNotNull(), "turn")
    said = F.md5(F.concat("role", F.lit("\n"), "text"))
    order = ["conv_id", "turn", "role", "text"]
    distinct = rows.groupBy(*order).agg(F.count(F.lit(1)).alias("copies")).withColumn("said", said)
    first = distinct.groupBy(F.col("conv_id").alias("of"), F.col("said").alias("that")).agg(F.min(turn).alias("first"))
    text = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(text == "", "blank").when(turn != F.col("first"), "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    return (distinct.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("said") == F.col("that")))
            .select(*order, F.left("role", F.lit(1)).alias("initial"), "copies", fault.alias("fault"))
            .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("segment", F.spark_partition_id()))


def _conversations(batches):
    """((conv_id, segment), rows) of each conversation in a sorted partition."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[:2])


SEGMENT = "conv_id long, segment int"
SYMBOL = ["conv_id", "segment", "initial", "fault"]


def cut_conversations(rows: DataFrame) -> dict:
    """(conv_id, segment) -> (first state, costs behind, last) for conversations that span partitions.

    Only the first and the last conversation of a partition can, so at most two
    matrices a partition reach the driver."""
    schema = f"{SEGMENT}, numbers array<long>"

    def table(found):
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([k[0] for k in found], pa.int64()),
                                           "segment": pa.array([k[1] for k in found], pa.int32()), "numbers": list(found.values())})

    def matrices(batches):
        found = {}
        for key, group in _conversations(batches):
            if len(found) > 1:
                found.popitem()
            found[key] = sum(segment_matrix(runs_of(r[2:] for r in group)), ())
        if found:
            yield table(found)

    segments: dict = {}
    for r in sorted(rows.select(*SYMBOL).mapInArrow(matrices, schema).collect(), key=lambda r: r.segment):
        segments.setdefault(r.conv_id, []).append((r.segment, [r.numbers[k:k + 4] for k in range(0, 16, 4)]))
    behind = {}
    for conv, parts in segments.items():
        costs = END
        for segment, matrix in reversed(parts if len(parts) > 1 else []):
            behind[conv, segment] = costs
            costs = ahead(matrix, costs)
    if not behind:
        return {}

    def ends(batches):
        for key, group in _conversations(batches):
            if key in behind:
                runs = runs_of(r[2:] for r in group)
                yield table({key: [[start, *(s for _, s in unroll(runs, start, behind[key], False))][-1] for start in range(4)]})

    leads = {(r.conv_id, r.segment): r.numbers for r in rows.select(*SYMBOL).mapInArrow(ends, schema).collect()}
    places, state, conv = {}, START, None
    for key in sorted(behind, key=lambda k: (k[0] is not None, k)):
        state = state if key[0] == conv and places else START
        conv = key[0]
        places[key] = state, behind[key], key[1] == segments[conv][-1][0]
        state = leads[key][state]
    return places


EDITS = f"{SEGMENT}, place long, edit string, times long, turn long, was string, role string, text string, fault string"


def repair(conversations: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair, in order of (conv_id, segment, place).

    `edit` is K (keep), R (other role), D (delete) or I (insert). `was`, `turn`,
    `text` and `fault` describe the row as it came, and `role` is the one it
    gets, null if it goes. `times` is above one for further copies of the row
    before. Null roles and texts are read as empty. Takes conv_id, turn, role and
    text; ids and turns are whole numbers, and other columns are left out."""
    rows = settle(with_faults(conversations.select(
        *[F.col(c).cast("long").alias(c) for c in ("conv_id", "turn")],
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])))
    places = cut_conversations(rows)
    schema = to_arrow_schema(_parse_datatype_string(EDITS))

    def edits(batches):
        for key, group in _conversations(batches):
            group = list(group)
            steps = unroll(runs_of((r[4][:1], r[3]) for r in group), *places.get(key, (START,)))
            out = []
            for _, _, copies, fault, was, turn, text in group:
                for edit, state in steps:
                    if edit != INSERT:
                        break
                    out.append((edit, 1, None, None, ROLES[state], "", None))
                role = {KEEP: was, REROLE: ROLES.get(state), DELETE: None}[edit]
                out.append((edit, 1, turn, was, role, text, fault))
                if copies > 1:
                    # Further copies go in any case, so they change no other choice.
                    out.append((DELETE, copies - 1, turn, was, None, text, fault if fault == "blank" else "duplicate"))
            out += [(edit, 1, None, None, ROLES[state], "", None) for edit, state in steps]
            rows = [(*key, place, *row) for place, row in enumerate(out)]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    return rows.select("conv_id", "segment", "copies", "fault", "role", "turn", "text").mapInArrow(edits, EDITS)


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def repair_report(edits: DataFrame) -> DataFrame:
    """Faults, cost, edit letters and a digest of the repaired text of each conversation.

    `gaps` counts turn numbers missing between the first and the last, `illegal`
    neighbours whose roles may not follow each other. A digest covers all of a
    conversation, so one task reads it, row by row."""
    def run(batches):
        for (conv,), group in groupby((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))),
                                      key=lambda row: row[:1]):
            counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns"), 0)
            audit, digest, begun, previous, low, high = [], hashlib.sha256(), False, None, None, None
            for _, edit, times, turn, was, role, text, fault in group:
                audit.append(edit * times)
                counts["cost"] += times * COSTS[edit] + BROKEN_OFF * (fault == "truncated" and edit != DELETE)
                if role is not None:
                    digest.update(("\n" * begun + f"{role}:{text}").encode())
                    begun = True
                if edit == INSERT:
                    continue
                if fault:
                    counts[fault] += times
                initial = was[:1]
                counts["illegal"] += (times - 1) * (initial + initial not in LEGAL)
                counts["illegal"] += previous is not None and previous + initial not in LEGAL
                previous = initial
                if turn is not None and turn != high:
                    low, high = turn if low is None else low, turn
                    counts["turns"] += 1
            turns = counts.pop("turns")
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "gaps": high - low + 1 - turns if turns else 0, **counts,
                                               "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}], schema)

    schema = to_arrow_schema(_parse_datatype_string(REPORT))
    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place")
            .select("conv_id", "edit", "times", "turn", "was", "role", "text", "fault").mapInArrow(run, REPORT))
