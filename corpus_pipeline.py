"""From raw documents to packed training tokens.

Documents without a recognisable language go, one document of each
near-duplicate group stays, benchmark passages are cut out, sources are mixed to
target weights and the rest is packed as token ids. Each stage is stored before
the next one reads it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicast.llm import decontamination, language, mixing, packing, simhash
from civicast.llm.common import new_folder, settle
from civicast.sources.tables import scan_source

# Least share of known words, against the share that is usual in the predicted language.
LEAST_FAMILIARITY = 0.5
# The id after the last of the packing vocabulary.
END_OF_TEXT = 50256


def _with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the text and, where the table has it, its length."""
    replaced = documents.withColumn("text", text)
    if "n_chars" in documents.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast("long"))
    return replaced


def recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose words are those of a language that the classifier knows, however long they are."""
    found = language.predictor(spark, language.fit(docs))("text")
    return docs.where((found.lang_pred != language.UNKNOWN) & (found.familiarity >= LEAST_FAMILIARITY))


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Give every row an id of its own.

    The first row of an id keeps it. Further rows of that id, and rows without
    one, get new ids above all others."""
    repeated = settle(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).count()
                      .where("count > 1").select("_id"))
    missing = docs.where("doc_id is null")
    if repeated.isEmpty() and missing.isEmpty():
        return docs
    same = docs["doc_id"] == repeated["_id"]
    top = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    # A row travels as one value, so that its columns may have any names.
    rows = settle(missing.unionByName(docs.join(repeated, same, "left_semi"))
                  .select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")))
    first = rows.where("row.doc_id is not null").groupBy("row.doc_id").agg(F.min("place").alias("first")).select("first")
    new = F.when(F.col("first").isNull(), F.col("place") + top + 1).otherwise(F.col("row.doc_id"))
    numbered = rows.join(first, F.col("place") == F.col("first"), "left").select(
        *[new.alias(c) if c == "doc_id" else F.col(f"row.`{c}`") for c in docs.columns])
    return docs.where("doc_id is not null").join(repeated, same, "left_anti").unionByName(numbered)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    A document delivered twice is a group as well. Later stages join on the ids, each of which is one row's."""
    docs = with_own_ids(docs)
    groups = simhash.near_duplicates(docs, words=3, radius=3)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the passages out that documents share with the benchmark; drop what is left empty."""
    found = decontamination.find_contamination(docs, scan_source(spark, data_dir, "benchmark"), window=10)
    hit = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("hit"), "spans")
    cut = F.when(F.col("hit").isNull(), F.col("row.text")).otherwise(
        decontamination.without_spans(F.col("row.text"), F.col("spans")))
    rows = docs.select(F.struct("*").alias("row")).join(hit, F.col("row.doc_id") == F.col("hit"), "left")
    kept = rows.withColumn("cut", cut).where("hit is null or trim(cut) != ''")
    whole = kept.select(*[F.col("cut").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
    return _with_text(whole, F.col("text"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source what its weight asks for; repeats are rows of their own."""
    taken = mixing.take(docs, mixing.mix(docs, mixing.repeating_weights))
    return _with_text(taken, F.col("text")).select(docs.columns)


def packed_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in rows of 2,048."""
    return packing.pack_tokens(docs, packing.default_vocabulary(), END_OF_TEXT)


STAGES = [
    ("language", recognised_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mix", mixed_sources),
    ("tokens", packed_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; return the packed tokens."""
    folder = new_folder(spark, "corpus")
    docs = scan_source(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
