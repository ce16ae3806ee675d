"""Benchmark passages in training documents.

Each task indexes the words of its documents shard by shard with an FM-index
and searches it for every phrase of the benchmark. What it finds becomes merged
spans to remove."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicast.llm.fmindex import FMIndex, runs

# Words are runs of digits, letters a-z (A-Z count as a-z) and anything beyond ASCII.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                  for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Words of one shard; bounds the index that a task holds.
SHARD_WORDS = 1 << 20
# Benchmark characters searched for in one pass over the documents.
PASS_CHARS = 20_000_000
# Phrases looked up in an index at once.
BLOCK_PHRASES = 1 << 17

_END, _UNKNOWN = 0, 1
_RESULT = ("doc_id long, n_words long, spans array<struct<first_word:int,last_word:int,start:int,end:int>>, "
           "item_ids array<long>")


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_TO_WORDS).split() if text else []


class Phrases:
    """The distinct phrases of benchmark items and the items each belongs to.

    A phrase is `window` consecutive words of an item, or all of a shorter item.
    Phrases are numbered by length and known by their first place in `words`, so
    that memory follows the words of the benchmark, not the words of all phrases."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.symbols: dict[bytes, int] = {}
        texts = [np.array([self.symbols.setdefault(w, len(self.symbols) + 2) for w in words_of(text)], np.int32)
                 for _, text in items]
        self.words = np.concatenate([*texts, np.zeros(0, np.int32)])
        sizes = np.array([len(t) for t in texts], np.int64)
        begins = np.cumsum(sizes) - sizes
        lengths = np.minimum(sizes, window)
        self.lengths = [n for n in np.unique(lengths).tolist() if n]
        self.shortest = min(self.lengths, default=window)
        self.starts, owners, counts = [], [], []
        for length in self.lengths:
            own = np.flatnonzero(lengths == length)
            places = sizes[own] - length + 1
            start, item = runs(begins[own], places), np.repeat(own, places)
            phrase = self._numbered(start, length)
            order = np.lexsort((item, phrase))
            start, item, phrase = start[order], item[order], phrase[order]
            first = np.diff(phrase, prepend=-1) > 0
            once = first | (np.diff(item, prepend=-1) != 0)
            self.starts.append(start[first])
            owners.append(item[once])
            counts.append(np.bincount(phrase[once]))
        self.items = np.array([item for item, _ in items], np.int64)
        self.owners = np.concatenate([*owners, np.zeros(0, np.int64)]).astype(np.int32)
        self.owned_from = np.cumsum(np.concatenate([[0], *counts]))

    def _numbered(self, start: np.ndarray, length: int) -> np.ndarray:
        """Equal numbers, from 0 without gaps, for equal phrases; a phrase grows word by word."""
        number = np.zeros(len(start), np.int64)
        for k in range(length):
            number = np.unique(number * (len(self.symbols) + 2) + self.words[start + k], return_inverse=True)[1]
        return number

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """All phrases as matrices of bounded size, each with the number of its first phrase."""
        number = 0
        for length, starts in zip(self.lengths, self.starts):
            for k in range(0, len(starts), BLOCK_PHRASES):
                yield number + k, self.words[starts[k:k + BLOCK_PHRASES, None] + np.arange(length)]
            number += len(starts)

    def items_of(self, phrases: np.ndarray) -> list[int]:
        """The sorted ids of the items that any of these phrases belongs to."""
        begin = self.owned_from[phrases]
        return np.unique(self.items[self.owners[runs(begin, self.owned_from[phrases + 1] - begin)]]).tolist()


def find_in_shard(texts: list[str], phrases: Phrases) -> list[tuple[int, list[dict], list[int]]]:
    """For each text its number of words, the merged spans that phrases cover, and the items found."""
    symbols, lengths = [], []
    for text in texts:
        words = words_of(text)
        symbols.append(np.fromiter(map(phrases.symbols.get, words, repeat(_UNKNOWN)), np.int32, len(words)))
        symbols.append(np.array([_UNKNOWN], np.int32))  # no phrase crosses texts
        lengths.append(len(words))
    symbols.append(np.array([_END], np.int32))
    whole = np.concatenate(symbols)
    # No phrase has an unknown word or fits into a shorter run of known ones, so
    # such places count as unknown, and a run of unknown words is as good as one.
    changes = np.flatnonzero(np.diff(whole > _UNKNOWN, prepend=False, append=False)).reshape(-1, 2)
    short = changes[changes[:, 1] - changes[:, 0] < phrases.shortest]
    inside = np.zeros(len(whole) + 1, np.int8)
    inside[short[:, 0]], inside[short[:, 1]] = 1, -1
    whole[np.cumsum(inside[:-1], dtype=np.int8) > 0] = _UNKNOWN
    places = np.flatnonzero(np.concatenate([[True], (whole[1:] != _UNKNOWN) | (whole[:-1] != _UNKNOWN)]))
    begins = np.concatenate([[0], np.cumsum(np.array(lengths, np.int64) + 1)])
    edges = np.zeros(len(whole) + 1, np.int64)
    found = [np.zeros((2, 0), np.int64)]  # texts and the phrases in them
    index = FMIndex(whole[places])
    for number, rows in phrases.blocks():
        phrase, start = index.search(rows)
        start = places[start]
        np.add.at(edges, start, 1)
        np.add.at(edges, start + rows.shape[1], -1)
        found.append(np.unique(np.stack([np.searchsorted(begins, start, "right") - 1, phrase + number]), axis=1))
    within, phrase = np.concatenate(found, axis=1)
    order = np.argsort(within, kind="stable")
    phrase, bounds = phrase[order], np.searchsorted(within[order], np.arange(len(texts) + 1))
    covered = np.concatenate([[0], (np.cumsum(edges) > 0).astype(np.int8), [0]])
    firsts, ends = np.flatnonzero(np.diff(covered) == 1), np.flatnonzero(np.diff(covered) == -1)
    results = []
    for k, text in enumerate(texts):
        spans, items = [], []
        if bounds[k] < bounds[k + 1]:
            items = phrases.items_of(phrase[bounds[k]:bounds[k + 1]])
            at = [m.span() for m in _WORD.finditer(text)]
            a, b = np.searchsorted(firsts, begins[k:k + 2])
            for first, end in zip((firsts[a:b] - begins[k]).tolist(), (ends[a:b] - begins[k]).tolist()):
                spans.append({"first_word": first, "last_word": end - 1, "start": at[first][0], "end": at[end - 1][1]})
        results.append((lengths[k], spans, items))
    return results


def _search(phrases):
    """Search the documents of a partition shard by shard. Equal texts of a shard are indexed once."""
    types = [pa.int64(), pa.int64(),
             pa.list_(pa.struct([(n, pa.int32()) for n in ("first_word", "last_word", "start", "end")])),
             pa.list_(pa.int64())]

    def shard(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        distinct = list(dict.fromkeys(texts))
        found = dict(zip(distinct, find_in_shard(distinct, phrases.value)))
        columns = [ids, *zip(*(found[t] for t in texts))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["doc_id", "n_words", "spans", "item_ids"])

    def run(batches):
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(*batch.columns):
                ids.append(doc.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1]) // 6 + 1
                if size >= SHARD_WORDS:
                    yield shard(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield shard(ids, texts)

    return run


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Where documents repeat `window` consecutive words of a benchmark item (item_id, text).

    One row per document: doc_id, n_words, `spans` (merged; word numbers, last
    included, and code points, end exclusive) and the sorted `item_ids` found.
    Items of fewer words match as a whole; items and documents without words
    match nothing. Ids are unique integers; item rows with a null id are left
    out. The benchmark is searched for in passes of bounded size."""
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    found = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        phrases = spark.sparkContext.broadcast(Phrases([tuple(r) for r in rows], window))
        part = documents.select(doc_id, text).mapInArrow(_search(phrases), _RESULT)
        found = part if found is None else found.union(part)
    if passes == 1:
        return found
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), merged(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))


def merged(spans: Column) -> Column:
    """Overlapping and adjacent spans become one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last.first_word.alias("first_word"),
                          F.greatest(last.last_word, span.last_word).alias("last_word"),
                          last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        joins = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).last_word + 1 >= span.first_word)
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def without_spans(text: Column, spans: Column) -> Column:
    """The text with its spans cut out."""
    def kept(k: Column) -> Column:
        start = F.when(k == 0, 0).otherwise(F.get(spans, k - 1).end)
        end = F.when(k == F.size(spans), F.length(text)).otherwise(F.get(spans, k).start)
        return F.substring(text, start + 1, end - start)

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), kept), "")
