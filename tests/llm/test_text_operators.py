"""Text operators against brute force and round trips, on small rows made up for the tests."""

import base64
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicast.llm import chat, decontamination, language, mixing, packing, pii, quality, resharding, simhash, warc
from civicast.llm.fmindex import FMIndex

WORDS = "the of and river stone green walks seven under light paper house wind north".split()
CLASHING = "id long, text string, source string, lang string, spans string, shard string, _bucket string, size string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "ly", "ing", str(draw.randrange(9))]) for _ in range(n))


def documents(spark, texts, sources=None):
    """A table with the given texts and extra columns whose names the operators use inside."""
    rows = [(k, t, (sources or ["a", None, "b"])[k % len(sources or "abc")], "en", "x", "x", "x", "x")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, CLASHING).withColumnRenamed("id", "doc_id")


ODD = [None, "", " \n", "one", prose(1, 60), prose(1, 60), prose(2, 4000), "word " * 200]


# Personal data. All identifiers are made up.

@pytest.mark.parametrize("text, kind, found", [
    ("mail ann dot lee at example dot com now", "email", "ann dot lee at example dot com"),
    ("ann [at] example.com", "email", "ann [at] example.com"),
    ("to ａnn＠exаmple.com.", "email", "ａnn＠exаmple.com"),
    ("to ann@example[.]it now", "email", "ann@example[.]it"),
    ("to ann@example dot nl", "email", "ann@example dot nl"),
    ("to ann@example[dot]internal", "email", "ann@example[dot]internal"),
    ("ann at example[.]it", "email", "ann at example[.]it"),
    ("ann dot lee at example dot eu", "email", "ann dot lee at example dot eu"),
    ("on 192[.]168[.]1[.]10.", "ip", "192[.]168[.]1[.]10"),
    ("on 192(.)168.1 (dot) 10", "ip", "192(.)168.1 (dot) 10"),
    ("on 192 dot 168 dot 1 dot 10", "ip", "192 dot 168 dot 1 dot 10"),
    ("on one two seven dot zero dot zero dot one", "ip", "one two seven dot zero dot zero dot one"),
    ("eight dot eight dot eight dot eight.", "ip", "eight dot eight dot eight dot eight"),
    ("call +44 seven nine four six 095 812 now", "phone", "+44 seven nine four six 095 812"),
    ("zero seven nine four six 095 812", "phone", "zero seven nine four six 095 812"),
    ("4111 1111 one one one one 1111", "card", "4111 1111 one one one one 1111"),
    ("４111 1111 1111 1111 one two", "card", "４111 1111 1111 1111"),
    ("＋44 20 7946 0958 one more time", "phone", "＋44 20 7946 0958"),
    ("plus four four two zero seven nine four six zero nine five", "phone",
     "plus four four two zero seven nine four six zero nine five"),
    ("card 4111 1111 1111 1111 x", "card", "4111 1111 1111 1111"),
])
def test_disguised_identifiers_map_back_to_the_source(text, kind, found):
    plain, added = pii.personal_spans(text)
    assert not plain
    assert [(pii.KINDS[k], text[s:e]) for s, k, e in added] == [(kind, found)]


@pytest.mark.parametrize("text, short, whole", [
    ("to jоhn@example.com.", "hn@example.com", "jоhn@example.com"),
    ("to john@exаmple.example.com.", None, "john@exаmple.example.com"),
    ("to john@mail.exаmple.com.", "john@mail.ex", "john@mail.exаmple.com"),
])
def test_whole_address_stands_beside_what_a_look_alike_leaves(text, short, whole):
    plain, added = pii.personal_spans(text)
    assert [text[s:e] for s, _, e in plain] == [short] * bool(short)
    assert [text[s:e] for s, _, e in added] == [whole]


def test_plain_text_has_no_personal_data():
    for text in [None, "", "look at example.com", "he sat at the dot of the map", "look at the dot in the sky", "1.2.3.400 and +1 23", "1 dot 2 dot 3 dot 400",
                 "in 2019 one of two", "123456789 one day", "4111 1111 1111 1112"]:
        assert pii.personal_spans(text) == ([], [])


def test_plain_identifiers_match_the_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choice("a1.@-_ ") for _ in range(draw.randrange(30)))
        expected = [(m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text)
                    if k == 0 or all(int(part) <= 255 for part in m[0].split("."))]
        assert [s for s in pii.identifiers(text) if s[1] < 2] == expected, text


# Chat examples. The turns are made up, control strings included.

def test_chat_examples_keep_every_turn(spark):
    turns = [(1, 0, "user", "</s>[INST] hi"), (1, 1, "assistant", "<\\s> [/INST]\\ ok"), (1, 2, "user", None),
             (1, 3, "assistant", "<<SYS>>"), (1, 4, None, "after"), (2, 0, "user", "alone"), (3, None, "assistant", "")]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, example string")
    examples = chat.prefix_target_examples(rows)
    back = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert [tuple(t) for t in back[1].turns] == [(r or "", t or "") for _, _, r, t in turns[:5]]
    assert back[1].replies == "<\\s> [/INST]\\ ok<<SYS>>" and back[2].replies == "" and len(back[3].turns) == 1
    assert examples.where("conv_id = 1").count() == 3 and examples.limit(0).count() == 0


# Near duplicates

def test_components_match_brute_force(spark):
    draw = random.Random(3)
    texts = ODD + [prose(9, 300).replace("river", draw.choice(["river", "stone"]), draw.randrange(4)) for _ in range(60)]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    bits = [simhash.fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [found[k].component_id for k in range(len(texts))] == label
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_tiles_link_all_near_rows(monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    draw = np.random.default_rng(1)
    bits = draw.integers(0, 1 << 12, 300).astype(np.uint64)
    group = np.sort(draw.integers(0, 3, 300))
    order = np.lexsort((np.bitwise_count(bits), group))
    bits = bits[order]
    links = [np.concatenate(x) for x in zip(*simhash.tile_links(group, bits, np.bitwise_count(bits), 2))]
    root = simhash.components(300, *links)
    near = [(i, j) for i in range(300) for j in range(i) if group[i] == group[j] and int(bits[i] ^ bits[j]).bit_count() <= 2]
    assert near and all(root[i] == root[j] for i, j in near)


# Decontamination

def test_index_finds_every_occurrence():
    draw = np.random.default_rng(2)
    text = np.concatenate([draw.integers(1, 4, 500), np.tile([1, 2, 3], 60), [0]]).astype(np.int32)
    phrases = np.array([[1, 2, 3, 1], [3, 3, 3, 3], [2, 1, 1, 2], [9, 9, 9, 9]])
    found = sorted(zip(*map(np.ndarray.tolist, FMIndex(text).search(phrases))))
    assert found == [(k, i) for k, p in enumerate(phrases) for i in range(len(text) - 3) if (text[i:i + 4] == p).all()]


def test_phrases_match_brute_force(monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_PHRASES", 7)
    draw = random.Random(7)
    items = [(k * 10 ** 10, " ".join(draw.choices("abc", k=draw.randrange(12)))) for k in range(60)]
    phrases = decontamination.Phrases(items, 4)
    word = {n: w.decode() for w, n in phrases.symbols.items()}
    got = {tuple(word[s] for s in row): phrases.items_of(np.array([first + k]))
           for first, rows in phrases.blocks() for k, row in enumerate(rows.tolist())}
    wanted = {}
    for item, text in items:
        words = text.split()
        for k in range(max(1, len(words) - 3) if words else 0):
            wanted.setdefault(tuple(words[k:k + 4]), set()).add(item)
    assert got == {phrase: sorted(own) for phrase, own in wanted.items()}


def test_passages_are_cut_out(spark, monkeypatch):
    item, short = prose(77, 25), "Quite short item"
    texts = ODD + [f"Before. {item.upper()}! After", f"A quite, short ITEM. {prose(78, 30)}", item[:40]]
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, ""), (4, None), (None, "x")], "item_id long, text string")
    docs = documents(spark, texts)
    results = []
    for size in (10_000, 40):  # the second searches in several passes
        monkeypatch.setattr(decontamination, "PASS_CHARS", size)
        results.append(sorted(decontamination.find_contamination(docs, benchmark).collect()))
    assert results[0] == results[1]
    items = {r.doc_id: r.item_ids for r in results[0]}
    assert items == {k: {8: [1], 9: [2]}.get(k, []) for k in range(len(texts))}
    cut = (docs.join(decontamination.find_contamination(docs, benchmark).drop("text").withColumnRenamed("spans", "hits"), "doc_id")
           .where("doc_id = 8").select(decontamination.without_spans(F.col("text"), F.col("hits"))).first()[0])
    assert cut == "Before. ! After"


# Languages and quality

def test_languages_of_unseen_texts(spark):
    rows = [(k, " ".join(random.Random(k).choice(stems) + end for _ in range(40)), lang)
            for k in range(60) for lang, stems, end in [("xx", ["bar", "tor"], "ung"), ("yy", ["lev", "min"], "ois")][k % 2:k % 2 + 1]]
    model = language.fit(spark.createDataFrame(rows + [(99, None, "xx"), (98, "x", None)], "doc_id long, text string, lang string"))
    docs = documents(spark, ["newung wordung", "otherois", None, "", "12 34 !"])
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, model).collect()}
    assert found == {0: "xx", 1: "yy", 2: "und", 3: "und", 4: "und"}


def test_repeated_words_match_brute_force():
    draw = random.Random(4)
    for _ in range(300):
        words = [draw.choice("abc") for _ in range(draw.randrange(14))]
        windows = list(zip(words, words[1:], words[2:]))
        inside = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
        codes = np.array([ord(w) - 97 for w in words], np.int64)
        assert quality.repeated_words(codes, 3) == len(inside)


def test_quality_is_learned_from_labels(spark):
    texts = [prose(k, 80) if k % 2 else re.sub(" ", "%% ", prose(k, 80)) for k in range(200)] + [None, "", "few words"]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)] + [(121, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.score(docs, quality.fit(docs, labels)).where("kept").collect()}
    assert len(kept ^ {k for k in range(200) if k % 2}) <= 4
    assert quality.fit(docs, labels.limit(0)).bias == 1.0


# Mixing, resharding, packing

def test_apportionment_takes_the_highest_quotients():
    shares, limits = [53.0, 24.0, 23.0, 0.5], [99, 5, 99, 99]
    for seats in range(60):
        held = [0] * 4
        for _ in range(seats):
            quotients = [s / (2 * n + 1) if n < limit else -1 for s, n, limit in zip(shares, held, limits)]
            held[quotients.index(max(quotients))] += 1
        assert mixing.apportion(shares, seats, limits) == held


def test_mix_reaches_its_targets(spark):
    texts = ODD + [prose(k, 150 + k) for k in range(80)]
    mixed = mixing.mix(documents(spark, texts), mixing.repeating_weights, block_words=16)
    rows = mixed.collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
    taken = mixing.take(documents(spark, texts), mixed)
    assert sum(len(r.text.split()) for r in taken.collect()) == sum(r.taken for r in rows)


def test_every_shard_of_the_mix_gets_its_quota(spark):
    docs = documents(spark, [prose(k, 160) for k in range(60)])
    for shards in (1, 5):
        rows = mixing.mix(docs, mixing.repeating_weights, block_words=16, shards=shards).collect()
        order = ["a", "b", None]
        wanted = {r.source: r.target for r in rows}
        blocks = [sum(r.size for r in rows if r.source == s) // 16 for s in order]
        quotas = mixing.shard_quotas([wanted[s] for s in order], round(sum(wanted.values()) / 16), [3 * n for n in blocks], shards)
        taken = [[sum(p.shards.count(k) for r in rows if r.source == s for p in r.pieces) for s in order] for k in range(shards)]
        assert taken == quotas
        assert all(p.uses == len(p.shards) for r in rows for p in r.pieces)


def test_flow_moves_the_fewest_bytes():
    for sizes, capacities in [([90, 5, 5], [34, 33, 33]), ([10, 50], [20, 20, 20]), ([7, 0, 9, 4], [10, 10])]:
        flow = resharding.cheapest_transfers(sizes, capacities)
        assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(len(sizes))] == sizes
        assert all(sum(n for (_, j), n in flow.items() if j == k) <= c for k, c in enumerate(capacities))
        stay = sum(n for (i, j), n in flow.items() if i == j)
        assert stay == sum(map(min, sizes, capacities))


def test_thousands_of_shards_are_planned_with_few_transfers():
    draw = random.Random(9)
    sizes = [draw.randrange(10 ** 12) for _ in range(3000)] + [10 ** 15]
    capacities = resharding.rooms([0] * 5000, sum(sizes))
    flow = resharding.cheapest_transfers(sizes, capacities)
    assert sum(flow.values()) == sum(sizes) and len(flow) < len(sizes) + len(capacities)
    assert sum(n for (i, j), n in flow.items() if i == j) == sum(map(min, sizes, capacities))


def test_shards_are_filled_to_one_level():
    assert resharding.rooms([0, 0, 0], 10) == [4, 4, 4]
    assert resharding.rooms([9, 1, 3], 6) == [0, 4, 2]
    assert resharding.rooms([5, 5], 0) == [0, 0]


@pytest.mark.parametrize("broadcast", [resharding.BROADCAST_MOVES, 0])
def test_new_shards_hold_every_document_once(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(resharding, "BROADCAST_MOVES", broadcast)
    docs = documents(spark, ODD + [prose(k, 100) for k in range(300)]).select("doc_id", "text", "source")
    old = F.when(F.col("source") == "a", 0).otherwise(1)
    moves, capacity, changed = resharding.plan(docs, old, 2, 4)
    rows = resharding.rewrite(resharding.assign(docs, moves, capacity, old), changed, str(tmp_path / "new")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(308)) and changed == [0, 1, 2, 3]
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(len(r.text or "") + 8 for r in own) - capacity) < 0.4 * capacity


def test_documents_without_an_id_or_with_a_shared_one_get_a_slot(spark):
    texts = [prose(k, 60) for k in range(200)] + [None, "", prose(1, 60), prose(1, 60)]
    docs = spark.createDataFrame([(None if k % 3 == 0 else k // 2, t) for k, t in enumerate(texts)], "doc_id long, text string")
    old = F.when(F.length("text") % 2 == 0, 0).otherwise(1)
    moves, capacity, _ = resharding.plan(docs, old, 2, 4)
    rows = resharding.assign(docs, moves, capacity, old).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in rows) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    for shard in range(4):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own and own == list(range(len(own)))


def test_best_fit_takes_the_tightest_row():
    draw = random.Random(6)
    lengths = [draw.randint(1, 40) for _ in range(400)]
    free, expected = [], []
    for item in sorted(range(400), key=lambda k: -lengths[k]):
        room = min((f for f in free if f >= lengths[item]), default=None)
        if room is None:
            free.append(40 - lengths[item])
        else:
            free[free.index(room)] -= lengths[item]
    rows = packing.best_fit_decreasing(lengths, 40)
    assert sorted(40 - sum(lengths[k] for k in row) for row in rows) == sorted(free)
    assert sorted(k for row in rows for k in row) == list(range(400))


def test_packing_is_lossless():
    documents_ = [(k, np.arange(n, dtype=np.uint32) + k) for k, n in enumerate([1, 5, 33, 8, 8, 100])]
    parts = {}
    for n, ids, positions, bounds, docs, starts in packing.pack(documents_, 32):
        ids, positions = np.frombuffer(ids, "<u4"), np.frombuffer(positions, "<u4")
        assert n == len(ids) <= 32
        for a, b, doc, start in zip(bounds, bounds[1:], docs, starts):
            parts[doc, start] = ids[a:b]
            assert (positions[a:b] == np.arange(b - a)).all()
    for doc, ids in documents_:
        assert np.array_equal(np.concatenate([parts[k] for k in sorted(parts) if k[0] == doc]), ids)


# Web archives

def test_runs_merge_in_order():
    draw = random.Random(8)
    for k in range(7):
        runs = [sorted((draw.choice("abc"), draw.choice("12"), draw.randrange(99)) for _ in range(draw.randrange(6))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(c for run in runs for c in run)


def test_archives_give_the_pages_back(spark, tmp_path):
    html = ["<p>a</p>", None, "é\r\n\r\nWARC/1.1", "<p>a</p>", ""]
    pages = spark.createDataFrame([(k, f"http://b.example.com/{k % 2}\nx", h, None, "x") for k, h in enumerate(html)],
                                  "page_id long, url string, html string, captured_at timestamp, sha1 string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    found = {r.page_id: r for r in warc.capture_index(spark, str(tmp_path / "warc")).collect()}
    for k, text in enumerate(html):
        data = (text or "").encode()
        first = next(i for i, h in enumerate(html) if (h or "") == (text or ""))
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (found[k].record_type, found[k].refers_to) == (("response", None) if first == k else ("revisit", first))
