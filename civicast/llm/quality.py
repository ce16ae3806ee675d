"""Quality of documents: fixed rules on counts, and a trained classifier.

The classifier is a logistic regression over hashed n-grams of words and of
characters, fitted on labelled documents. A second fit on labelled documents
that the first did not see turns its scores into probabilities."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicast.llm.common import map_rows, settle

# Hash buckets for the features.
BUCKETS = 1 << 15
# Longest word and character n-grams.
WORD_GRAMS, CHARACTER_GRAMS = 2, 3

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_MIX, _SHIFT = np.uint32(0x9E3779B1), np.uint32(32 - 15)


@dataclass
class Counts:
    """What the rules look at."""
    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0

    def failed(self) -> bool:
        """Under 50 words, or over half of the words in repeated three-word windows."""
        return self.n_words < 50 or 100 * self.n_repeat_words > 50 * self.n_words


def count(text: str, words: list[bytes]) -> Counts:
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return Counts(len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
                  len(lines) - len(set(lines)), repeated_words(codes, len(numbers)))


def repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words that lie in a three-word window which the text has more than once."""
    if len(codes) < 4:
        return 0
    pairs = codes[:-1] * distinct + codes[1:]
    if distinct > 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * distinct + codes[2:]
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    inside = np.zeros(len(codes), bool)
    for places in (order[1:][equal], order[:-1][equal]):
        for k in range(3):
            inside[places + k] = True
    return int(inside.sum())


def hashed_grams(text: bytes, words: list[bytes]) -> Iterator[np.ndarray]:
    """The hash buckets of the text's n-grams, one array for each length of word and character n-grams."""
    codes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    characters = np.frombuffer(text, np.uint8).astype(np.uint32)
    for units, longest in ((codes, WORD_GRAMS), (characters, CHARACTER_GRAMS)):
        grams = units
        for length in range(1, longest + 1):
            if length > 1:
                grams = grams[:-1] * _MIX + units[length - 1:]
            if len(grams):
                yield (grams + np.uint32(length)) * _MIX >> _SHIFT


@dataclass
class QualityModel:
    """Weights of the hash buckets, and the line that turns a margin into log-odds."""
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, text: bytes, words: list[bytes]) -> float:
        margin = self.bias + sum(float(self.weights[buckets].mean()) for buckets in hashed_grams(text, words))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500))))


def fit(documents: DataFrame, labels: DataFrame, most: int = 4000) -> QualityModel:
    """Fit on whole texts of about `most` labelled documents (doc_id, quality of 0 or 1).

    They are drawn by a hash of their id. A quarter of them is kept for the
    calibration. An id labelled more than once counts once for each label. Without
    labels of both kinds every document is good."""
    known = (documents.select("doc_id", "text").dropna()
             .join(labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna(), "doc_id"))
    n = labels.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("drawn")), F.lit(1 << 30))
    drawn = known.where(draw < int(min(1.0, most / max(n, 1)) * (1 << 30)))

    def vector(text: str) -> SparseVector:
        """The share of each bucket among the n-grams of a length, summed over the lengths."""
        data = text.encode()
        shares = np.zeros(BUCKETS)
        for buckets in hashed_grams(data, data.split()):
            shares += np.bincount(buckets, minlength=BUCKETS) / len(buckets)
        used = np.flatnonzero(shares)
        return Vectors.sparse(BUCKETS, used, shares[used])

    rows = settle(drawn.select((F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) == 0).alias("calibrates"), "label",
                               F.udf(vector, VectorUDT())("text").alias("features")))
    if rows.where("not calibrates").select("label").distinct().count() < 2:
        return QualityModel(np.zeros(BUCKETS), 1.0, 1.0, 0.0)
    model = LogisticRegression(regParam=1e-4, standardization=False, maxIter=60).fit(rows.where("not calibrates"))
    weights, bias = model.coefficients.toArray(), float(model.intercept)
    margin = F.udf(lambda v: Vectors.dense([float(weights[v.indices] @ v.values) + bias]), VectorUDT())
    held = rows.where("calibrates").select("label", margin("features").alias("features"))
    if held.select("label").distinct().count() < 2:
        return QualityModel(weights, bias, 1.0, 0.0)
    line = LogisticRegression(regParam=1e-3).fit(held)
    return QualityModel(weights, bias, float(line.coefficients[0]), float(line.intercept))


def score(documents: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Counts, rule verdict, probability of good quality and verdict for every document.

    `kept` is false if the rules fail the document or its probability is under
    `threshold`. A null or empty text has no words and fails the rules."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(doc_id, text):
        data = (text or "").encode()
        words = data.split()
        counts = count(text or "", words)
        probability = shared.value.probability(data, words) if words else 0.0
        failed = counts.failed()
        return doc_id, *vars(counts).values(), failed, probability, not failed and probability >= threshold

    return map_rows(documents.select("doc_id", "text"), scored,
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, probability double, kept boolean")
