"""License texts in documents made up for the tests."""

import random
import re

from civicast.llm import licenses

COLUMNS = "doc_id long, text string, license string, place int, hash string, spans string"
PARTS = ["under the MIT License.", "Apache License, Version 2.0", "CC BY-NC 4.0", "cc by", "apache", "license", "the", "über", "x" * 50, "\n", "MIT"]


def found(spark, texts, **kwargs):
    rows = [(k, t, "x", 1, "x", "x") for k, t in enumerate(texts)]
    return {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, COLUMNS), **kwargs).collect()}


def test_phrases_are_found_at_every_place(spark):
    draw = random.Random(4)
    texts = [None, "", "...", "cc by nc", "CC BY-NC CC BY-NC", "word " * 50_000 + "under the mit license"]
    texts += [draw.choice([" ", "-"]).join(draw.choices(PARTS, k=draw.randrange(40))) for _ in range(200)]
    phrases = {label: re.findall("[a-z0-9]+", text.lower()) for label, (text,) in licenses.PHRASES.items()}
    for k, r in found(spark, texts, notices={}).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[k] or "").lower())
        places = [(at, at + len(p) - 1, label) for at in range(len(words)) for label, p in phrases.items() if words[at:at + len(p)] == p]
        assert r.n_words == len(words)
        assert [(s.first_word, s.last_word, s.label) for s in r.spans] == places, texts[k]


def test_notices_are_found_with_changes(spark):
    notice = licenses.NOTICES["bsd"][0]
    words = notice.split()
    changed = " ".join(words[:9] + ["added"] + words[9:])
    shortened = " ".join(words[:8] + words[10:])
    halves = " ".join(words[:10]) + " other" * 40 + " " + " ".join(words[10:])
    got = found(spark, ["some text " + notice, "a " + changed, shortened, " ".join(words[:10]), halves, "b " + notice + " and " + notice])
    assert [[(s.label, s.first_word) for s in got[k].spans] for k in range(6)] == [
        [("bsd", 2)], [("bsd", 1)], [("bsd", 0)], [], [], [("bsd", 1), ("bsd", 2 + len(words))]]
    assert got[0].spans[0].score == 1 and 0.8 <= got[2].spans[0].score < 1


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "cc by nc", "x", 1, "x", "x")] * 2 + [(1, "other", "x", 1, "x", "x"), (None, "cc by nc", "x", 1, "x", "x")]
    got = licenses.find_licenses(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.spans)) for r in got) == [(0, 3, 1), (1, 1, 0), (1, 3, 1), (1, 3, 1)]
    assert licenses.find_licenses(spark.createDataFrame([], COLUMNS)).count() == 0
