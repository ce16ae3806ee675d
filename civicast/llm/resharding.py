"""Moving documents from unequal shards to shards of equal bytes.

A minimum-cost flow from the old shard sizes to the new capacities gives the
bytes that each old shard hands to each new one; bytes that stay cost nothing,
so the fewest move. Then the shards whose content changes are written anew."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicast.llm.common import BUCKETS, settle, with_offsets

# Documents are placed in this many classes of size.
CLASSES = 3
# Block moves up to this number are sent to every task; more of them are joined by a shuffle.
BROADCAST_MOVES = 500_000


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes sent from old shard i to new shard j, with the fewest bytes changing their shard.

    A byte costs 1 unless i equals j, so the cheapest flow first keeps what each
    shard has room for. All other arcs cost the same: any flow from the surpluses
    to the gaps is cheapest, and filling the gaps in turn uses fewer arcs than
    there are old and new shards. Capacities add up to at least the sizes."""
    stay = [min(pair) for pair in zip(sizes, capacities)]
    flow = {(k, k): n for k, n in enumerate(stay) if n}
    stay += [0] * (max(len(sizes), len(capacities)) - len(stay))
    gaps = iter([(j, n - stay[j]) for j, n in enumerate(capacities) if n > stay[j]])
    new, room = None, 0
    for old, size in enumerate(sizes):
        surplus = size - stay[old]
        while surplus:
            if not room:
                new, room = next(gaps)
            sent = min(surplus, room)
            flow[old, new] = sent
            surplus, room = surplus - sent, room - sent
    return flow


def rooms(held: list[int], more: int) -> list[int]:
    """What each shard takes of `more` bytes so that all end equally full, to a byte; fuller ones take none."""
    open_, total = sorted(held), sum(held) + more
    while total < open_[-1] * len(open_):
        total -= open_.pop()
    level = -(-total // len(open_))
    return [max(0, level - n) for n in held]


def size_classes(size: Column, capacity: int) -> Column:
    """0 for documents over a tenth of a shard, 1 for those over a hundredth, 2 for the rest."""
    return F.when(size * 10 > capacity, 0).when(size * 100 > capacity, 1).otherwise(CLASSES - 1)


def stored_size(text: str) -> Column:
    """Bytes that a document takes: its text in UTF-8 (none if null) and 8 for its id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def document_key(doc_id: str, text: str) -> Column:
    """What blocks are ordered by: the id, or for a document without one a hash of its text; then its size.

    Documents with equal keys go to the same place."""
    return F.struct(F.col(doc_id).alias("id"), F.when(F.col(doc_id).isNull(), F.xxhash64(text)).alias("digest"),
                    stored_size(text).alias("size"))


def plan(documents: DataFrame, old_shard: Column, old_shards: int, shards: int, doc_id: str = "doc_id",
         text: str = "text") -> tuple[DataFrame, int, list[int]]:
    """The block moves (a small table), the bytes of a shard, and the shards whose content changes.

    Large documents are placed first, along the flow out of their old shard. The
    flow is then solved anew for what is left, so that smaller documents even out
    what larger ones left uneven. A block is a run of ids within a hash bucket;
    `slot` is the place of its first document in the new shard."""
    spark = documents.sparkSession
    # One row for each key, so that no cut between two blocks parts equal keys.
    sized = settle(documents.select(document_key(doc_id, text).alias("id"), old_shard.alias("old"))
                   .groupBy("old", "id").agg(F.count("*").alias("n")).withColumn("size", F.col("id.size") * F.col("n")))
    found = {r.old: r.n for r in sized.groupBy("old").agg(F.sum("size").alias("n")).collect()}
    sizes = [found.get(k, 0) for k in range(old_shards)]
    capacity = sum(sizes) // shards
    sized = sized.withColumn("class", size_classes(F.col("id.size"), capacity))
    by_class = {(r.old, r["class"]): r.n for r in sized.groupBy("old", "class").agg(F.sum("size").alias("n")).collect()}
    placed, held, changed = [], [0] * shards, set()
    for size_class in range(CLASSES):
        sent = defaultdict(list)
        for (old, new), n in sorted(cheapest_transfers(sizes, rooms(held, sum(sizes))).items()):
            sent[old].append((new, n))
        ranges = []
        for old in range(old_shards):
            size, upto = by_class.get((old, size_class), 0), 0
            for new, n in sent[old]:
                ranges.append((old, new, size * upto // sizes[old], size * (upto + n) // sizes[old]))
                upto += n
            sizes[old] -= size
        moves = spark.createDataFrame(ranges, "_old int, shard int, _from long, _to long")
        part = with_offsets(sized.where(F.col("class") == size_class), "old", "id", "size", "offset").join(
            F.broadcast(moves), (F.col("old") == F.col("_old")) & (F.col("offset") >= F.col("_from"))
            & (F.col("offset") < F.col("_to")))
        placed.append(settle(part.select("id", "old", "class", "shard", "size", "n")))
        for r in placed[-1].groupBy("old", "shard").agg(F.sum("size").alias("n")).collect():
            held[r.shard] += r.n
            if r.old != r.shard:
                changed |= {r.shard, r.old} & set(range(shards))
    blocks = (reduce(DataFrame.unionByName, placed)
              .groupBy("shard", "old", "class", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).alias("bucket"))
              .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.sum("n").alias("n")))
    earlier = Window.partitionBy("shard").orderBy("old", "class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    return settle(blocks.withColumn("slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)))), capacity, sorted(changed)


def assign(documents: DataFrame, moves: DataFrame, capacity: int, old_shard: Column, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """Add `shard` and `slot` to the documents; slots of a shard count from 0 without gaps."""
    key = document_key(doc_id, text)
    # A row travels as one value, so that its columns may have any names.
    rows = documents.select(F.struct("*").alias("row"), old_shard.alias("_old"), key.alias("_key"),
                            size_classes(stored_size(text), capacity).alias("_class"),
                            F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("_bucket"))
    # The moves have a row per block and cut: their number follows the shards, not the documents.
    blocks = moves.select("old", "class", "bucket", "first_id", "last_id", "shard", F.col("slot").alias("first"))
    placed = rows.join(
        F.broadcast(blocks) if moves.count() <= BROADCAST_MOVES else blocks.hint("merge"),
        (F.col("_old") == F.col("old")) & (F.col("_class") == F.col("class")) & (F.col("_bucket") == F.col("bucket"))
        & F.col("_key").between(F.col("first_id"), F.col("last_id")))
    within = Window.partitionBy("shard", "first").orderBy("_key")
    return (placed.repartitionByRange("shard", "first")
            .select(*[F.col(f"row.`{c}`") for c in documents.columns if c not in ("shard", "slot")], "shard",
                    (F.col("first") + F.row_number().over(within) - 1).alias("slot")))


def rewrite(assigned: DataFrame, changed: list[int], path: str) -> DataFrame:
    """Write the changed shards to `path`, a folder for each, and return them as read from there."""
    assigned.where(F.col("shard").isin(changed)).write.partitionBy("shard").parquet(path)
    return assigned.sparkSession.read.schema(assigned.schema).parquet(path)
