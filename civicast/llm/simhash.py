"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Equal fingerprints are joined first, so copies cost nothing. Two fingerprints
within the radius agree in at least one of radius + 1 bands of bits; within the
rows that share a band's value, tiles of fingerprints are compared with numpy,
and tile pairs whose bit counts are further apart than the radius are skipped."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicast.llm.common import map_rows, settle

SEED = 42
TILE = 1024
# A band value shared by more fingerprints than this is compared in several tasks.
CHUNK = 1 << 15


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, each counted as often as it occurs.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it
    is set in over half of the shingles' XXH64 hashes. Fewer words than a
    shingle form one; no words give zero."""
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(found) - words + 1].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED)
                          for a, b in zip(starts, ends[words - 1:].tolist())), np.uint64, len(starts))
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)]
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, words: int, doc_id: str, text: str) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is a signed long."""
    def signed(row_id, value):
        bits = fingerprint(value, words)
        return row_id, bits - (1 << 64) if bits >> 63 else bits

    return map_rows(documents.select(doc_id, text), signed, "doc_id long, fingerprint long")


def components(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `nodes` places, the lowest place it is connected to by the links a-b."""
    parent = np.arange(nodes)
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)
        while (higher := parent[parent] != parent).any():
            parent[higher] = parent[parent[higher]]
    return parent


def tile_links(group: np.ndarray, bits: np.ndarray, ones: np.ndarray, radius: int):
    """Yield arrays (a, b) of row numbers that connect all near rows of a group.

    Rows are sorted by group and bit count. A tile pair yields no more links
    than it has rows, however many of its pairs are near."""
    for i in range(0, len(bits), TILE):
        rows = slice(i, i + TILE)
        last = group[rows][-1]
        for j in range(i, len(bits), TILE):
            others = slice(j, j + TILE)
            # Bit counts rise within a group: beyond the radius, later tiles are further away still.
            if j > i and (group[j] != last or ones[j] > ones[rows][-1] + radius):
                break
            near = np.bitwise_count(bits[rows, None] ^ bits[None, others]) <= radius
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            if len(a):
                root = components(2 * TILE, a, b if i == j else b + TILE)
                linked = np.flatnonzero(root != np.arange(2 * TILE))
                place = lambda k: np.where(k < TILE, k + i, k - TILE + j)
                yield place(linked), place(root[linked])


def _links(radius: int):
    """Link each row of a partition to the first row of its component."""

    def run(batches):
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        group, bits, ones, doc = (table.column(c).to_numpy() for c in ("group", "fingerprint", "ones", "doc_id"))
        found = list(tile_links(group, bits.view(np.uint64), ones, radius))
        if found:
            root = components(len(doc), *map(np.concatenate, zip(*found)))
            linked = np.flatnonzero(root != np.arange(len(doc)))
            yield pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[root[linked]])], ["a", "b"])

    return run


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within `radius` bits of each other.

    `distinct` holds (fingerprint, doc_id), each fingerprint once. The links
    keep every component whole without listing all its pairs."""
    bands = radius + 1
    width = -(-64 // bands)
    keys = F.array(*[F.struct(F.lit(k).alias("band"),
                              F.shiftrightunsigned("fingerprint", k * width).bitwiseAND((1 << width) - 1).alias("value"))
                     for k in range(bands)])
    rows = (distinct.select("fingerprint", "doc_id", F.bit_count("fingerprint").alias("ones"), F.explode(keys).alias("key"))
            .select("fingerprint", "doc_id", "ones", F.xxhash64("key.band", "key.value").alias("group")))
    crowded = (rows.groupBy(F.col("group").alias("of")).count().where(F.col("count") > CHUNK)
               .select("of", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks")))
    # Rows of a crowded group are dealt into chunks, and each pair of chunks becomes a group of its own.
    own = F.pmod(F.xxhash64("fingerprint", "group"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.xxhash64(
        F.col("group"), F.least(own, other), F.greatest(own, other)))
    spread = (rows.join(crowded, rows.group == crowded.of, "left")
              .withColumn("group", F.explode(F.when(F.col("chunks").isNull(), F.array("group")).otherwise(pairs))))
    return (spread.select("group", "ones", "fingerprint", "doc_id").repartition("group")
            .sortWithinPartitions("group", "ones").mapInArrow(_links(radius), "a long, b long"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b) that is not the smallest of its component.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it knows, until the links form stars."""
    def hung(rows: DataFrame, larger: bool) -> DataFrame:
        """Link the neighbours of each node on the given side to the smallest node near it."""
        if larger:
            rows = rows.union(rows.select("b", "a"))
        least = rows.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        near = rows.join(least, rows.a == least.of).select("a", "b", F.least("a", "least").alias("least"))
        side = near.where(F.col("b") > F.col("a")) if larger else near
        moved = side.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            moved = moved.union(near.select("a", "least"))
        return moved.where(F.col("a") != F.col("b")).distinct()

    edges = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where(F.col("a") != F.col("b")).distinct())
    while True:
        # Stars: no node hangs on two others, and none that others hang on hangs itself.
        parents = edges.groupBy("a").count().where(F.col("count") > 1).select("a")
        if parents.union(edges.join(edges.select(F.col("a").alias("hangs")), F.col("b") == F.col("hangs"), "left_semi")
                         .select("a")).isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = settle(hung(hung(edges, True), False))


def near_duplicates(documents: DataFrame, words: int = 3, radius: int = 3, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most `radius` bits are linked;
    `component_id` is the smallest id reachable over links. Null and empty
    texts have fingerprint zero, linked like any other. Ids are unique
    integers; other columns are left out."""
    prints = settle(with_fingerprints(documents, words, doc_id, text))
    distinct = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    roots = smallest_reachable(near_links(distinct, radius))
    named = (distinct.join(roots, F.col("doc_id") == F.col("node"), "left")
             .select(F.col("fingerprint").alias("_of"), F.coalesce("root", "doc_id").alias("component_id")))
    return (prints.join(named, F.col("fingerprint") == F.col("_of"))
            .select("doc_id", "fingerprint", "component_id"))
