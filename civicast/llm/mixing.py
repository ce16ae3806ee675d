"""Mixing sources to target weights with whole numbers of equal blocks.

The words of a source, its documents in a fixed order, are cut into blocks of
equal length. Sainte-Lague apportionment gives each source its number of blocks
in every shard of the mix, and a seeded draw deals blocks to the shards until
each has its number."""

from __future__ import annotations

import math
import re
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicast.llm.common import WORD, settle, with_offsets

# Most times that the mix repeats a source.
REPEATS = 3
# Stride bound of the seeded draw; the product with any block number fits a long.
_STRIDES = 1 << 20
_WORD = re.compile(WORD)


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float = REPEATS) -> dict[str | None, float]:
    """Words wanted of each source: shares of the total by weight, none above `most` times its size.

    What a source cannot give is shared among the others by weight."""
    wanted, open_, left = {}, {s for s, n in sizes.items() if n}, float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total >= most * sizes[s]}
        for s in full or open_:
            wanted[s] = float(most * sizes[s]) if full else left * weights[s] / total
        if not full:
            break
        left -= sum(wanted[s] for s in full)
        open_ -= full
    return {s: wanted.get(s, 0.0) for s in sizes}


def apportion(shares: list[float], seats: int, limits: list[int]) -> list[int]:
    """Sainte-Lague: seats go one by one to the highest share / (2 * seats held + 1), up to a limit each.

    The divisor is found by halving, so the time does not grow with the seats.
    Ties go to the earlier share."""
    if seats >= sum(limits):
        return list(limits)
    # With divisor d, a share holds as many seats as have share / (2k + 1) > d.
    held = lambda d: [min(limit, max(0, math.ceil((share / d - 1) / 2))) for share, limit in zip(shares, limits)]
    low, high = 0.0, 2.0 * max(shares) + 1
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if sum(held(middle)) > seats else (low, middle)
    seated = held(high)
    while sum(seated) < seats:
        quotient = [share / (2 * n + 1) if n < limit else -1.0 for share, n, limit in zip(shares, seated, limits)]
        seated[quotient.index(max(quotient))] += 1
    return seated


def shard_quotas(shares: list[float], seats: int, limits: list[int], shards: int) -> list[list[int]]:
    """Blocks of each source in each shard: what apportionment adds from one shard to the next."""
    upto = [apportion(shares, seats * k // shards, limits) for k in range(shards + 1)]
    return [[b - a for a, b in zip(*pair)] for pair in zip(upto, upto[1:])]


def block_shards(block: Column, blocks: Column, upto: Column, stride: Column, shift: Column) -> Column:
    """The shards that take a block, one entry for each use.

    Shard k takes the draws from `upto[k]` to before `upto[k + 1]`. A seeded
    stride without a common divisor draws every block once before any again."""
    first = (block * (stride % blocks) + shift) % blocks
    draws = F.when(first < F.element_at(upto, -1), F.sequence(first, F.element_at(upto, -1) - 1, blocks)).otherwise(
        F.array().cast("array<bigint>"))
    return F.transform(draws, lambda draw: F.size(F.filter(upto, lambda n: n <= draw)) - 1)


def mix(documents: DataFrame, weights, seed: int = 0, block_words: int = 128, shards: int = 16,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How much of every document the mix takes.

    `weights` maps the sources, sorted by code point with null last, to their
    weights. Columns: doc_id, source, size in words, source_size, target,
    `taken` words and `pieces`, an array of (first, end, uses, shards): word
    ranges of the document, how often the mix takes them, and the shard of each
    use, counted from 0. A source gets its target to within a few blocks, and its
    part of every shard likewise. Null and empty texts have size 0 and nothing taken."""
    spark = documents.sparkSession
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sized = settle(documents.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words.alias("size")))
    sizes = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s))
    wanted = targets(sizes, weights(order))
    blocks = [-(-sizes[s] // block_words) for s in order]
    seats = round(sum(wanted.values()) / block_words)
    quotas = shard_quotas([wanted[s] for s in order], seats, [REPEATS * n for n in blocks], shards)
    plan = []
    for k, s in enumerate(order):
        stride = 1 + (0x9E3779B1 * (k + 1) + 0x85EBCA6B * seed) % _STRIDES
        while math.gcd(stride, max(1, blocks[k])) > 1:
            stride += 1
        plan.append((s, sizes[s], wanted[s], max(1, blocks[k]), list(accumulate((q[k] for q in quotas), initial=0)), stride,
                     (seed * 7919 + k) % max(1, blocks[k])))
    plan = spark.createDataFrame(plan, "_source string, source_size long, target double, _blocks long, _upto array<long>, "
                                       "_stride long, _shift long")
    placed = with_offsets(sized, "source", "doc_id", "size", "begin").join(
        plan, F.col("source").eqNullSafe(F.col("_source")))
    end = F.col("begin") + F.col("size")

    def piece(block: Column) -> Column:
        first, last = F.greatest(block * block_words, F.col("begin")), F.least((block + 1) * block_words, end)
        taken_by = block_shards(block, F.col("_blocks"), F.col("_upto"), F.col("_stride"), F.col("_shift"))
        return F.struct((first - F.col("begin")).alias("first"), (last - F.col("begin")).alias("end"),
                        F.size(taken_by).cast("long").alias("uses"), taken_by.alias("shards"))

    numbers = F.sequence(F.floor(F.col("begin") / block_words), F.floor((end - 1) / block_words))
    pieces = F.when(F.col("size") > 0, F.transform(numbers, piece)).otherwise(F.array())
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + (p.end - p.first) * p.uses)
    return (placed.withColumn("pieces", pieces)
            .select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "pieces"))


def repeating_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3 and again, in the order of the sources."""
    return {s: 1.0 + k % 3 for k, s in enumerate(sources)}


def taken_texts(text: str, pieces: list) -> list[str]:
    """The texts that the mix takes of a document: one for each round, of the pieces used that often.

    Pieces that follow each other stay connected; others are parted by a line break."""
    words = [m.span() for m in _WORD.finditer(text)]
    texts = []
    for uses in range(1, max(p["uses"] for p in pieces) + 1):
        runs: list[list[int]] = []
        for piece in pieces:
            if piece["uses"] >= uses:
                if runs and runs[-1][1] == piece["first"]:
                    runs[-1][1] = piece["end"]
                else:
                    runs.append([piece["first"], piece["end"]])
        texts.append("\n".join(text[words[first][0]:words[end - 1][1]] for first, end in runs))
    return texts


def take(documents: DataFrame, mixed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents as the mix takes them: `text` holds the words taken, and repeats are rows of their own."""
    texts = F.udf(taken_texts, "array<string>", useArrow=True)
    chosen = mixed.where("taken > 0").select(F.col("doc_id").alias("taken_id"), "pieces")
    # A row travels as one value, so that its columns may have any names.
    rows = documents.select(F.struct("*").alias("row"))
    return (rows.join(chosen, F.col(f"row.{doc_id}") == F.col("taken_id"))
            .select("row", F.explode(texts(f"row.{text}", "pieces")).alias("taken_text"))
            .select(*[F.col("taken_text").alias(c) if c == text else F.col(f"row.`{c}`") for c in documents.columns]))
