"""Language of a text by known words first, and by pieces of unknown words.

A known word adds the log of its frequency in each language. A word that
training did not see backs off to character n-grams, the longest first, until
one length has any n-gram that training saw.

The probability of the likeliest language nears 1 with the length of a text,
whatever the text is. Whether it is in a known language at all shows in its share
of known words, which does not depend on length."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicast.llm.common import map_rows

UNKNOWN = "und"
LONGEST_GRAM = 4
# Unknown words remembered with their scores; the memory starts afresh when full.
REMEMBERED = 200_000

_WORDS = re.compile(r"[^\W\d_]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall(text.lower()) if text else []


def grams(word: str, length: int) -> list[str]:
    """The n-grams of a word with marked ends."""
    marked = f" {word} "
    return [marked[k:k + length] for k in range(len(marked) - length + 1)]


class Frequencies:
    """Smoothed log frequency in each language of everything counted at least `least` times."""

    def __init__(self, counts: dict[str, Counter], languages: list[str], least: int = 3):
        totals = Counter()
        for own in counts.values():
            totals.update(own)
        kept = [x for x, n in totals.items() if n >= least]
        table = np.array([[counts[lang][x] for lang in languages] for x in kept], np.float64) + 0.5
        self.row = {x: k for k, x in enumerate(kept)}
        self.scores = np.log(table / table.sum(axis=0)).astype(np.float32) if kept else None


class LanguageModel:
    def __init__(self, word_counts: dict[str, Counter], spread: Counter | None = None):
        """word_counts: for each language, how often each word occurs; spread: in how many texts it does.

        A word of one text only is not known: that text may be no language."""
        self.languages = sorted(word_counts)
        self.words = Frequencies(word_counts, self.languages)
        self.grams = []
        for length in range(LONGEST_GRAM, 0, -1):
            counts = defaultdict(Counter)
            for lang, words in word_counts.items():
                for word, n in words.items():
                    for gram in grams(word, length):
                        counts[lang][gram] += n
            self.grams.append((length, Frequencies(counts, self.languages)))
        self.known_words = {w for w, n in spread.items() if n > 1} if spread else set(self.words.row)
        self.usual = [sum(n * self.known(w) for w, n in word_counts[lang].items()) / max(1, word_counts[lang].total())
                      for lang in self.languages]

    def known(self, word: str) -> float:
        """1 for a known word, else 0; where words are not spaced, the share of known pairs of characters."""
        if word in self.known_words:
            return 1.0
        if len(word) < 2 or not _UNSPACED.match(word):
            return 0.0
        pairs = self.grams[LONGEST_GRAM - 2][1].row
        return sum(word[k:k + 2] in pairs for k in range(len(word) - 1)) / (len(word) - 1)

    def score_words(self, words: list[str]) -> np.ndarray:
        """Each word's log frequency in each language, or the mean over its longest known n-grams."""
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        left = range(len(words))
        for units, seen in [(lambda word: [word], self.words)] + [(partial(grams, length=n), f) for n, f in self.grams]:
            rows, places, counts, unseen = [], [], [], []
            for k in left:
                if found := [row for unit in units(words[k]) if (row := seen.row.get(unit)) is not None]:
                    rows += found
                    places.append(k)
                    counts.append(len(found))
                else:
                    unseen.append(k)
            if places:
                size = np.array(counts)
                scores[places] = np.add.reduceat(seen.scores[rows], np.cumsum(size) - size) / size[:, None]
            left = unseen
        return scores


class Scorer:
    """Predicts languages and remembers the scores of the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model, self.row = model, {}
        self.scores = np.zeros((REMEMBERED, len(model.languages)), np.float32)
        self.known = np.zeros(REMEMBERED, np.float32)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The likeliest language, its probability, and how familiar the text is.

        Familiarity is the share of known words, 1 being usual for the training
        texts of that language. A text without a letter is `UNKNOWN`."""
        counts = Counter(words_of(text))
        if not self.model.languages or not any(map(str.isalpha, counts)):
            return UNKNOWN, 0.0, 0.0
        new = [word for word in counts if word not in self.row]
        if len(self.row) + len(new) > len(self.scores):
            self.row, new = {}, list(counts)
            self.scores = np.zeros((max(REMEMBERED, len(new)), len(self.model.languages)), np.float32)
            self.known = np.zeros(len(self.scores), np.float32)
        start = len(self.row)
        self.row.update(zip(new, range(start, start + len(new))))
        self.scores[start:start + len(new)] = self.model.score_words(new)
        self.known[start:start + len(new)] = [self.model.known(word) for word in new]
        rows = np.fromiter(map(self.row.__getitem__, counts), np.int64, len(counts))
        times = np.fromiter(counts.values(), np.float64, len(counts))
        total = times @ self.scores[rows]
        best = int(total.argmax())
        usual = self.model.usual[best]
        familiarity = float(times @ self.known[rows] / times.sum() / usual) if usual else 1.0
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum()), familiarity


def fit(labelled: DataFrame, per_language: int = 1000, doc_id: str = "doc_id", text: str = "text",
        lang: str = "lang") -> LanguageModel:
    """Learn from whole texts of about `per_language` documents of each language.

    Documents are drawn by a hash of their id, so that a rerun draws the same.
    Rows without a text or a language teach nothing."""
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    counts, spread = defaultdict(Counter), Counter()
    if sizes:
        drawn = rows.where(draw < F.element_at(share, F.col("lang"))).select("lang", "text")
        words = map_rows(drawn, lambda lang, text: (lang, list(Counter(words_of(text)).items())),
                         "lang string, words array<struct<word:string,n:int>>")
        pairs = words.select("lang", F.explode("words").alias("w")).groupBy("lang", "w.word").agg(
            F.sum("w.n").alias("n"), F.count("*").alias("texts"))
        for row in pairs.toLocalIterator():
            counts[row.lang][row.word] = row.n
            spread[row.word] += row.texts
    return LanguageModel(counts, spread)


def predictor(spark: SparkSession, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A function from a text column to a struct of lang_pred, score and familiarity.

    They are `und`, 0 and 0 for a text without a letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, familiarity double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.DataFrame(map(scorer.predict, texts), columns=["lang_pred", "score", "familiarity"], index=texts.index)

    return predicted


def predict(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every document."""
    found = predictor(documents.sparkSession, model)(text)
    return documents.select(F.col(doc_id).alias("doc_id"), found.alias("found")).select("doc_id", "found.lang_pred", "found.score")
