"""Stages of the corpus pipeline on small rows made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from civicast.llm import mixing

COLUMNS = "doc_id long, text string, lang string, source string"


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def test_one_row_stays_of_a_document_delivered_twice(spark):
    texts = [(1, 1), (1, 1), (2, 2), (2, 3), (5, 1), (None, 4), (None, 4), (None, 5), (6, 6)]
    docs = spark.createDataFrame([(k, prose(t), "en", "a") for k, t in texts], COLUMNS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").persist()
    rows = kept.collect()
    assert sorted(r.text for r in rows) == sorted(prose(t) for t in range(1, 7))
    assert {1, 2, 6} < {r.doc_id for r in rows} and len({r.doc_id for r in rows} - {None}) == 6
    mixed = mixing.mix(kept, lambda sources: dict.fromkeys(sources, 1.0))
    assert sorted(r.text for r in mixing.take(kept, mixed).collect()) == sorted(r.text for r in rows)


def test_languages_are_recognised_by_words_not_by_length(spark):
    words = {lang: prose(k, 60).split() for k, lang in enumerate(["xx", "yy"], 10)}
    shared = prose(12, 5).split()
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choices(words[lang] + shared, k=50)), lang, "a") for k in range(60) for lang in [["xx", "yy"][k % 2]]]
    hanzi = [chr(0x4e00 + k) + chr(0x5000 + k) for k in range(30)]
    rows += [(k, "".join(draw.choices(hanzi, k=20)), "zz", "a") for k in range(100, 160)]
    rows += [(200, " ".join(shared[:2]), None, "a"), (201, prose(13, 900), None, "a"), (202, "qzw " * 900, "xx", "a"), (203, "12", "xx", "a")]
    kept = corpus_pipeline.recognised_language(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {201, 202, 203}


CLASHING = ["_hit", "_copy", "_row", "_taken", "_id", "row", "spans", "hit", "shard", "pieces", "place", "_key"]


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_columns_of_any_name_and_empty_tables(spark, tmp_path, stage):
    passage = prose(77, 12)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (3, None), (4, ""), (5, prose(3) + " " + passage + " " + prose(4)), (6, passage)]
    columns = f"{COLUMNS}, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    docs = spark.createDataFrame([(k, t, "en", "a", 1, *["x"] * len(CLASHING)) for k, t in texts], columns)
    apply = dict(corpus_pipeline.STAGES)[stage]
    if stage not in ("language", "near_duplicates"):
        docs = docs.where("doc_id > 1")
    kept = apply(spark, docs, str(tmp_path))
    rows = kept.collect()
    assert rows and apply(spark, docs.limit(0), str(tmp_path)).count() == 0
    if stage != "tokens":
        assert kept.columns == docs.columns and all(r[c] == "x" for r in rows for c in CLASHING)
    if stage == "decontamination":
        assert {r.doc_id for r in rows} == {3, 4, 5} and not any(passage in (r.text or "") for r in rows)


def test_whole_pipeline_packs_tokens(spark, tmp_path):
    spark.createDataFrame([(1, prose(77, 12))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(k, prose(k % 40, 60), "en", "ab"[k % 2]) for k in range(60)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
