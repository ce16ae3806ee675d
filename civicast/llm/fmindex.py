"""An FM-index over a sequence of integer symbols, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

# Every so many symbols, the index remembers where in the text a row's suffix starts.
SAMPLE = 16


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, one run after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in sorted order, by prefix doubling; only ties are sorted again.

    `text` holds small non-negative integers and ends with its only 0."""
    n = len(text)
    bits = max(1, int(text.max()).bit_length())
    width = 62 // bits
    padded = np.concatenate([text.astype(np.int64), np.zeros(width, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(width):
        key = key << bits | padded[k:k + n]
    order = np.argsort(key, kind="stable")
    slots, key = np.arange(n), key[order]
    rank = np.zeros(n + 1, np.int64)  # the slot of the first suffix that is equal so far
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        tied = ~(new & np.concatenate([new[1:], [True]]))
        slots = slots[tied]
        if not len(slots):
            return order
        suffixes = order[slots]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + width, n)]
        again = np.argsort(key, kind="stable")
        order[slots], key = suffixes[again], key[again]
        width *= 2


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, for arrays of symbols and places."""

    def __init__(self, text: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (text >> shift & 1).astype(bool)
            before = np.zeros(len(text) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((shift, before, len(text) - int(before[-1])))
            text = np.concatenate([text[~ones], text[ones]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for shift, before, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            start, place = (np.where(one, zeros + before[p], p - before[p]) for p in (start, place))
        return place - start


class FMIndex:
    def __init__(self, text: np.ndarray):
        """`text`: positive integers, then one 0."""
        order = suffix_array(text)
        self.last = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.ranks = WaveletMatrix(self.last, int(text.max()).bit_length())
        self.sampled = order % SAMPLE == 0
        self.sample_of = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, start) of every occurrence of the rows of `phrases`, which have one length."""
        alive = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.last))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[alive, column]
            low, high = self._step(symbol, low), self._step(symbol, high)
            some = high > low
            alive, low, high = alive[some], low[some], high[some]
        counts = high - low
        return np.repeat(alive, counts), self._locate(runs(low, counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows start: walk back to the nearest sample."""
        starts, open_, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled[rows]
            starts[open_[known]] = self.samples[self.sample_of[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            rows = self._step(self.last[rows], rows)
            steps += 1
        return starts
