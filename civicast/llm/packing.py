"""Token ids packed into rows of equal length for training.

Documents are tokenized and packed best fit first, longest first: a segment
tree over the free space of open rows finds the row that a document fills best.
Longer documents are split without loss."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# How the byte-pair vocabularies split a text before merging.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Tokens packed together; bounds a task's memory.
WINDOW_TOKENS = 1 << 22

SCHEMA = ("n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
          "doc_ids array<long>, doc_starts array<long>")


class FreeSpace:
    """Open rows by free space, with a segment tree that finds the tightest fit."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]
        self.tree = [False] * (2 * self.size)

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        node = self.size + free
        while node and not self.tree[node]:
            self.tree[node] = True
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (free space, row) of the row with the least space that is enough."""
        node = self.size + needed
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        free = node - self.size
        row = self.rows[free].pop()
        if not self.rows[free]:
            self.tree[node] = False
            node >>= 1
            while node and not (self.tree[2 * node] or self.tree[2 * node + 1]):
                self.tree[node] = False
                node >>= 1
        return free, row


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers; items of 1 to `capacity` go longest first into the fullest row with room."""
    rows: list[list[int]] = []
    space = FreeSpace(capacity)
    for item in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        free, row = space.take(lengths[item]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        if free > lengths[item]:
            space.add(free - lengths[item], row)
    return rows


def pack(documents: list[tuple[int, np.ndarray]], capacity: int) -> Iterator[tuple]:
    """Packed rows, as in `SCHEMA`, of (doc_id, token ids)."""
    segments = [(doc, start, ids[start:start + capacity]) for doc, ids in documents
                for start in range(0, len(ids), capacity)]
    for row in best_fit_decreasing([len(ids) for *_, ids in segments], capacity):
        docs, starts, ids = zip(*(segments[k] for k in row))
        lengths = list(map(len, ids))
        yield (sum(lengths), np.concatenate(ids).astype("<u4").tobytes(),
               np.concatenate([np.arange(n, dtype="<u4") for n in lengths]).tobytes(),
               np.cumsum([0, *lengths]).tolist(), list(docs), list(starts))


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: a line for each token with its bytes in base 64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_pair_encoder(ranks: dict[bytes, int], end_of_text: int) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, `end_of_text` last."""
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array([*encoding.encode_ordinary(text), end_of_text], np.uint32)


def default_vocabulary() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def pack_tokens(documents: DataFrame, vocabulary: str, end_of_text: int, capacity: int = 2048, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Pack all documents into rows of up to `capacity` tokens.

    Columns: n_tokens; `input_ids` and `position_ids`, little-endian unsigned
    32-bit integers, positions counting from 0 in every segment; `cu_seqlens`,
    where segments start and the last ends; and each segment's document and
    first token within it. Null and empty texts are left out; a repeated id is
    packed as often as it comes."""
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches):
        encode, waiting, tokens = byte_pair_encoder(ranks.value, end_of_text), [], 0
        types = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]

        def packed():
            rows = list(pack(waiting, capacity))
            for part in range(0, len(rows), 1000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[part:part + 1000]), types)],
                                                 [field.split()[0] for field in SCHEMA.split(", ")])

        for batch in batches:
            for doc, value in zip(*batch.columns):
                if value := value.as_py():
                    waiting.append((doc.as_py(), encode(value)))
                    tokens += len(waiting[-1][1])
                    if tokens >= WINDOW_TOKENS:
                        yield from packed()
                        waiting, tokens = [], 0
        yield from packed()

    return documents.select(doc_id, text).mapInArrow(run, SCHEMA)
