"""License texts in documents, found by diagonal voting.

Every run of three words of a document is hashed and joined to the places where
license texts hold it. A hit votes for its diagonal: the place in the document
less the place in the license text. A license text that is quoted word for word
has all its votes on one diagonal; added or dropped words move the rest to a
neighbouring one, so neighbours are merged before a span is verified.

Only column functions are used. Documents without hits leave at the join, which
is broadcast while the license texts are short, and no document text is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Words in a run, and so the fewest words of a license text.
RUN = 3
# License texts of up to this many words in total are broadcast.
BROADCAST_WORDS = 200_000
# Diagonals at most this many words apart belong to one span.
DRIFT = 6
# Least share of a notice's words that a span has to hold in runs.
COVERAGE = 0.8

# Short statements, found word for word.
PHRASES = {
    "mit": ["under the MIT License"],
    "apache-2": ["Apache License, Version 2"],
    "cc-by-nc": ["CC BY-NC"],
}

# Opening words of license texts and notices, found with small changes too.
NOTICES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"],
    "apache-2": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                 "http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "gpl": ["licensed under the GNU General Public License", "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by-nc": ["licensed under a Creative Commons Attribution-NonCommercial"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}


def words(text: Column) -> Column:
    """Words of a text: A-Z in lower case, parted by ASCII characters other than letters and digits."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(found: Column) -> Column:
    """The hash of every run of words, in order."""
    starts = F.slice(found, 1, F.greatest(F.size(found) - RUN + 1, F.lit(0)))
    return F.transform(starts, lambda word, k: F.xxhash64(word, *[F.get(found, k + n) for n in range(1, RUN)]))


def license_runs(spark: SparkSession, phrases: dict[str, list[str]], notices: dict[str, list[str]]) -> DataFrame:
    """Every run of the license texts with its place, and the number of words of its text."""
    texts = [(label, text, exact) for group, exact in ((phrases, True), (notices, False))
             for label, of_label in group.items() for text in of_label]
    table = spark.createDataFrame([(k, *t) for k, t in enumerate(texts)], "license int, label string, text string, exact boolean")
    rows = table.select("license", "label", "exact", words(F.col("text")).alias("found")).select(
        "license", "label", "exact", F.size("found").alias("length"), F.posexplode(_runs(F.col("found"))).alias("at", "of_hash"))
    return F.broadcast(rows) if sum(len(t.split()) for _, t, _ in texts) <= BROADCAST_WORDS else rows


def spans(runs: DataFrame, licenses: DataFrame, key: list[str]) -> DataFrame:
    """Verified spans (key, label, exact, first_word, last_word, score) of license texts.

    `runs` has the runs of all documents. A phrase needs all its words on one
    diagonal. A notice needs most of its words, within about its own length."""
    hits = runs.join(licenses, F.col("hash") == F.col("of_hash")).withColumn("diagonal", F.col("place") - F.col("at"))
    text = ["license", "label", "exact", "length"]
    # Votes are places in the license text, so there are at most as many as it has words.
    diagonals = hits.groupBy(*key, *text, "diagonal").agg(
        F.collect_set("at").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"))
    along = Window.partitionBy(*key, "license").orderBy("diagonal")
    start = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    merged = (diagonals.withColumn("start", start.cast("int")).withColumn("span", F.sum("start").over(along))
              .groupBy(*key, *text, "span").agg(F.flatten(F.collect_list("votes")).alias("votes"),
                                                F.min("first").alias("first_word"), (F.max("last") + RUN - 1).alias("last_word")))
    held = F.array_distinct(F.flatten(F.transform("votes", lambda at: F.sequence(at, at + RUN - 1))))
    score = F.size(held) / F.col("length")
    long = F.col("last_word") - F.col("first_word") + 1 > F.col("length") / COVERAGE + DRIFT
    return (merged.withColumn("score", score).where(F.when(F.col("exact"), score == 1).otherwise((score >= COVERAGE) & ~long))
            .select(*key, "label", "exact", "first_word", "last_word", "score"))


def find_licenses(documents: DataFrame, phrases: dict[str, list[str]] = PHRASES, notices: dict[str, list[str]] = NOTICES,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, spans) of every document; places count words from 0.

    A null text has no words. Rows that repeat an id are told apart by their
    text, and equal rows get equal results. Other columns are left out. License
    texts of fewer than three words are never found."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("found"))
    key = ["doc_id", "text_hash"]
    # Equal rows would vote twice, but votes are sets of places: once is enough.
    runs = rows.select(*key, F.posexplode(_runs(F.col("found"))).alias("place", "hash"))
    found = (spans(runs, license_runs(documents.sparkSession, phrases, notices), key)
             .groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text"))
             .agg(F.sort_array(F.collect_list(F.struct("first_word", "last_word", "label", "exact", "score"))).alias("spans")))
    counted = rows.select(*key, F.greatest(F.size("found"), F.lit(0)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text"))
    return counted.join(found, same, "left").select("doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"))
