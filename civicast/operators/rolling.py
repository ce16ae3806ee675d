"""Row-frame statistics over ordered integer series.

A frame [start, end] is a ROWS frame relative to the current row of a series
(`partitionBy(keys).orderBy(order)`), negative meaning earlier rows, clipped
at the ends of the series exactly like SQL ROWS frames.

Spark evaluates a sliding aggregate by re-aggregating the whole frame on every
row, so 43 frames of up to 366 rows cost thousands of row visits per output
row. Here each series gets running totals once (an O(1) growing frame) and
every frame statistic is a difference of two running totals picked with
`lag` / `lead` (also O(1)). For integer inputs the sums are exact; the sum of
squares is kept as decimal(38,0) so the standard deviation has no
cancellation error however large the counts grow. All frames of one series
share one shuffle and one sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "mean", "stddev", "positive", "count")


@dataclass(frozen=True)
class Frame:
    """One output column: `kind` of `value` over rows [start, end].

    kind: sum (bigint), mean (double), stddev (sample, double; NULL below two
    rows), positive (rows with value > 0, bigint) or count (rows in frame).
    `within` names extra partition columns, e.g. the weekday, so that the
    frame counts only rows sharing them. An empty frame gives NULL."""

    name: str
    kind: str
    start: int
    end: int
    within: tuple[str, ...] = ()
    value: str | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown frame kind {self.kind!r}")
        if self.start > self.end:
            raise ValueError(f"frame {self.name}: start {self.start} after end {self.end}")


def _shift(col: Column, offset: int, window) -> Column:
    """Value `offset` rows later (positive) or earlier (negative); NULL off the ends."""
    if offset == 0:
        return col
    return F.lead(col, offset).over(window) if offset > 0 else F.lag(col, -offset).over(window)


def rolling_frames(df: DataFrame, keys: list[str], order: str, frames: list[Frame],
                   value: str | None = None) -> DataFrame:
    """Add one column per Frame, computed from running totals of an integer column.

    Frames may name their own value column; `value` is the default."""
    if not frames:
        return df
    groups: dict[tuple, list[Frame]] = {}
    for fr in frames:
        groups.setdefault(fr.within, []).append(fr)

    out = df
    if keys:
        # Spread the series over the session's shuffle partitions by key
        # range. A short key list (a few dozen agencies) is otherwise read
        # through one coalesced partition, and every window of every series
        # runs in one task; a fixed-count range exchange is neither coalesced
        # nor dropped as redundant, and it satisfies the windows' clustering.
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *keys)
    helper_cols: list[str] = []
    for gi, (within, group) in enumerate(groups.items()):
        parts = list(keys) + list(within)
        w = Window.partitionBy(*parts).orderBy(order) if parts else Window.orderBy(order)
        grow = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        pos = f"__rn{gi}"
        size = f"__n{gi}"
        stage1 = {pos: F.row_number().over(w).cast("long"), size: F.count(F.lit(1)).over(whole)}
        values = sorted({fr.value or value for fr in group})
        if None in values:
            raise ValueError("a frame has no value column")
        names = {}
        for vi, v in enumerate(values):
            vc = F.col(v).cast("long")
            kinds = {fr.kind for fr in group if (fr.value or value) == v}
            s1, tot1 = f"__s1_{gi}_{vi}", f"__t1_{gi}_{vi}"
            stage1[s1] = F.coalesce(F.sum(vc).over(grow), F.lit(0).cast("long"))
            stage1[tot1] = F.coalesce(F.sum(vc).over(whole), F.lit(0).cast("long"))
            names[(v, "s1")] = (s1, tot1)
            if "stddev" in kinds:
                s2, tot2 = f"__s2_{gi}_{vi}", f"__t2_{gi}_{vi}"
                sq = vc.cast("decimal(38,0)") * vc.cast("decimal(38,0)")
                stage1[s2] = F.coalesce(F.sum(sq).over(grow), F.lit(0).cast("decimal(38,0)"))
                stage1[tot2] = F.coalesce(F.sum(sq).over(whole), F.lit(0).cast("decimal(38,0)"))
                names[(v, "s2")] = (s2, tot2)
            if "positive" in kinds:
                sp, totp = f"__sp_{gi}_{vi}", f"__tp_{gi}_{vi}"
                ind = F.when(vc > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
                stage1[sp] = F.sum(ind).over(grow)
                stage1[totp] = F.sum(ind).over(whole)
                names[(v, "sp")] = (sp, totp)
        out = out.withColumns(stage1)
        helper_cols += list(stage1)

        # Every distinct (running total, offset) pair becomes one lag/lead
        # column, shared by all frames that need it.
        shifts: dict[tuple[str, int], str] = {}

        def shifted(run: str, offset: int) -> Column:
            if offset == 0:
                return F.col(run)
            key = (run, offset)
            if key not in shifts:
                shifts[key] = f"__sh{gi}_{len(shifts)}"
            return F.col(shifts[key])

        def frame_sum(fr: Frame, v: str, kind: str) -> Column:
            run, total = names[(v, kind)]
            # running total at the frame's last row (clipped to the series end)
            upper = F.coalesce(shifted(run, fr.end), F.col(total)) if fr.end >= 0 else shifted(run, fr.end)
            # running total just before the frame's first row (0 before the series)
            before = fr.start - 1
            if before < 0:
                zero = F.lit(0).cast("decimal(38,0)") if kind == "s2" else F.lit(0).cast("long")
                lower = F.coalesce(shifted(run, before), zero)
            else:
                lower = shifted(run, before)
            return upper - lower

        i, n = F.col(pos), F.col(size)
        stage2 = {}
        for fr in group:
            v = fr.value or value
            count = F.least(i + fr.end, n) - F.greatest(i + fr.start, F.lit(1)) + 1
            if fr.kind == "sum":
                expr = frame_sum(fr, v, "s1")
            elif fr.kind == "mean":
                expr = F.try_divide(frame_sum(fr, v, "s1").cast("double"), count.cast("double"))
            elif fr.kind == "positive":
                expr = frame_sum(fr, v, "sp")
            elif fr.kind == "count":
                expr = count
            else:
                s1 = frame_sum(fr, v, "s1").cast("decimal(38,0)")
                s2 = frame_sum(fr, v, "s2")
                nd = count.cast("decimal(38,0)")
                numer = (nd * s2 - s1 * s1).cast("double")
                var = F.try_divide(numer, count.cast("double") * (count - 1).cast("double"))
                expr = F.when(count > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
            stage2[fr.name] = F.when(count > 0, expr)
        stage_shift = {name: _shift(F.col(run), off, w) for (run, off), name in shifts.items()}
        out = out.withColumns(stage_shift).withColumns(stage2)
        helper_cols += list(stage_shift)
    return out.drop(*helper_cols)


def trailing(name: str, kind: str, n: int, within: tuple[str, ...] = (), value: str | None = None) -> Frame:
    """Frame over the last n rows, the current one included: [-(n-1), 0]."""
    return Frame(name, kind, -(n - 1), 0, within, value)


def leading(name: str, n: int, value: str | None = None) -> Frame:
    """Sum over the next n rows: [1, n]. NULL on the last row, partial before it."""
    return Frame(name, "sum", 1, n, (), value)
