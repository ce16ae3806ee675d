"""Queries over the text tables of a data folder, one per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicast.llm import (chat, decontamination, language, licenses, mixing, packing, pii, quality, resharding, simhash, warc,
                          whitening)
from civicast.llm.common import new_folder
from civicast.sources.tables import scan_source

# Shards before and after resharding.
SHARDS = 24
# The id after the last of the packing vocabulary.
END_OF_TEXT = 50256
# Start of the crawl, 2024-01-01, in seconds since 1970.
CRAWL_START = 1704067200


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document.

    Counts and `base_sha256` cover identifiers in plain spelling; `spans` adds
    the disguised ones, counted in `n_disguised`."""
    found = pii.find_personal_data(scan_source(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s.disguised)
    count = lambda kind: F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS),
                        F.sha2(pii.joined_spans(plain), 256).alias("base_sha256"),
                        pii.joined_spans(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s.disguised)).cast("long").alias("n_disguised"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as chat examples and digest what is read back from them.

    Per conversation: its number of turns, a digest of roles and texts, length
    and digest of the text that is trained on, and characters written."""
    said = chat.read_back(chat.prefix_target_examples(conversations))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return said.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("replies").cast("long").alias("loss_chars"),
                       F.sha2(F.col("replies"), 256).alias("loss_sha256"), "formatted_chars")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (hex) and near-duplicate component of every document."""
    found = simhash.near_duplicates(scan_source(spark, data_dir, "documents"), words=3, radius=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document: words covered and items found."""
    found = decontamination.find_contamination(scan_source(spark, data_dir, "documents"),
                                               scan_source(spark, data_dir, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.last_word - s.first_word + 1)
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, picked by a checksum of the id, is held out
    from training; `held_out` marks it."""
    documents = scan_source(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(documents.where(~held_out))
    return language.predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and quality verdict of every document, learned from the labelled ones."""
    documents = scan_source(spark, data_dir, "documents")
    return quality.score(documents, quality.fit(documents, scan_source(spark, data_dir, "labels")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from every document."""
    mixed = mixing.mix(scan_source(spark, data_dir, "documents"), mixing.repeating_weights)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard all documents from shards by source, of which one is far larger, to 24 of equal bytes.

    The changed shards are written and the result is read from their files."""
    documents = scan_source(spark, data_dir, "documents").select("doc_id", "text", "source")
    old = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(SHARDS)).cast("int")
    moves, capacity, changed = resharding.plan(documents, old, SHARDS, SHARDS)
    assigned = resharding.assign(documents, moves, capacity, old)
    stored = resharding.rewrite(assigned, changed, new_folder(spark, "shards"))
    everything = stored.unionByName(assigned.where(~F.col("shard").isin(changed))) if len(changed) < SHARDS else stored
    return everything.select("doc_id", resharding.stored_size("text").alias("size"),
                             F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                             F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids, packed into rows of 2,048."""
    return packing.pack_tokens(scan_source(spark, data_dir, "documents"), packing.default_vocabulary(), END_OF_TEXT)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, and list the captures read back in order of URL and time.

    Pages are numbered as fetched, one a second; that gives the capture times."""
    pages = scan_source(spark, data_dir, "pages").withColumn("captured_at", F.timestamp_seconds(CRAWL_START + F.col("page_id")))
    path = new_folder(spark, "warc")
    warc.write_archives(pages, path)
    return warc.capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "key_range")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings whitened along their 32 leading components, one row per vector and component.

    `explained` is the component's share of the variance, `identity_error` how
    far the covariance of the whitened vectors is from the identity."""
    vectors = scan_source(spark, data_dir, "embeddings").select("vec_id", whitening.fixed_point("embedding").alias("vector"))
    model = whitening.fit(vectors, components=32)
    explained, n, error = [], 0, 0.0
    if model:
        explained, n = [float(e / model.trace) for e in model.eigenvalues], model.n
        error = whitening.identity_error(vectors, model)
    rows = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(F.lit(explained).cast("array<double>"), "place").alias("explained"), F.lit(error).alias("identity_error"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License texts in every document.

    Base columns cover the short statements that name a license; `labels` and
    `score` also the notices that are quoted with small changes."""
    found = licenses.find_licenses(scan_source(spark, data_dir, "documents"))
    phrases = F.filter("spans", lambda s: s.exact)
    starts = F.transform(phrases, lambda s: s.first_word.cast("long"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s.score)), F.lit(0.0)).alias("score"))
