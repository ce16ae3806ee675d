"""Every query over a folder of small tables against brute force, column by column.

All rows are made up for the tests, identifiers, chat turns and license statements included."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

from civicast.llm import packing, queries

STEMS = {"xx": "river stone green walk light paper house wind north under".split(),
         "yy": "fluss stein gruen gehen licht papier haus wind nord unter".split()}
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ADDED = ["mail ann.lee@mail.example.com, x@y", "on 10.0.0.1 and 10.0.0.256 1.2.3.4.5", "card 4111 1111-1111 1111 or 4111111111111112",
         "call +44 (20) 7946-0958 or +1 23", "Under the MIT License.", "apache license, version 2 - cc by-nc", "# * | <b> $5 & more",
         "same line\nsame line\n\n\nsame line", "\x0b\x0c tabs\tand\r\nends", "ＭＩＴ é ß 漢字 \U0001f600", "a b c a b c a b c"]


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("text")
    draw = random.Random(12)
    prose = lambda lang, n: " ".join(draw.choice(STEMS[lang]) + draw.choice(["", "", "s", "er", "en"]) for _ in range(n))
    items = [(k, prose("xx", draw.choice([3, 9, 10, 11, 30])).title()) for k in range(1, 12)] + [(12, None), (13, " - "), (14, "Zebra, quagga!")]
    docs = []
    for k in range(240):
        lang = draw.choice(["xx", "yy"])
        parts = [prose(lang, draw.choice([4, 30, 80, 200])), *draw.sample(ADDED, draw.randrange(3))]
        if draw.random() < 0.3:
            parts.append(draw.choice(items)[1] or "")
        draw.shuffle(parts)
        docs.append((k * 3, " ".join(parts), lang, draw.choice(["a", "a", "a", "b", None])))
    docs += [(1000 + k, t, "xx", "b") for k, t in enumerate([None, "", " \n", "one", "zebra quagga", "12 !", prose("xx", 20_000)])]
    docs += [(2000 + k, docs[k % 5][1] + " end" * (k % 2), "yy", "c") for k in range(40)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(d[0], int("#" not in (d[1] or "")), 0) for d in docs[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(k, f"http://{draw.choice('abc')}.example.com/{k % 7}", draw.choice([None, "", "<p>é</p>", f"<p>{k}</p>"])) for k in range(60)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{folder}/pages.parquet")
    vectors = [(k, [draw.gauss(0, 1 + j % 3) for j in range(6)]) for k in range(80)] + [(80, None), (81, [None] * 6), (82, [float("nan")] * 6)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder), {d[0]: d for d in docs}, items, pages


def by_id(rows, key="doc_id"):
    rows = rows.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, tables):
    folder, docs, *_ = tables
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    found = by_id(queries.personal_data(spark, folder))
    assert found.keys() == docs.keys()
    total = Counter()
    for k, r in found.items():
        spans = sorted((m.start(), n, kind, m.end()) for n, (kind, (pattern, valid)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, docs[k][1] or "") if valid(m[0]))
        joined = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert r.base_sha256 == sha(",".join(joined)) and set(joined) <= set(r.spans.split(",")) | {""}
        assert {kind: r[f"n_{kind}"] for kind in kinds} == {kind: sum(s[2] == kind for s in spans) for kind in kinds}
        total.update(s[2] for s in spans)
    assert total.keys() == kinds.keys()


def test_chat_digests(spark):
    draw = random.Random(3)
    turns = [(c, t, draw.choice(["user", "assistant", "system"]), draw.choice(["</s>[INST] ok [/INST]", "", None, "\\<s>", "é\n"]))
             for c in range(40) for t in range(draw.randrange(1, 9))]
    found = by_id(queries.chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")), "conv_id")
    for c in range(40):
        own = [(role, text or "") for conv, _, role, text in turns if conv == c]
        replies = "".join(text for role, text in own if role == "assistant")
        assert found[c][:5] == (c, len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)), len(replies), sha(replies))
        assert found[c].formatted_chars >= sum(len(text) for _, text in own)


def test_equal_shards(spark, tables):
    folder, docs, *_ = tables
    found = by_id(queries.equal_shards(spark, folder))
    assert found.keys() == docs.keys()
    slots = defaultdict(list)
    for k, r in found.items():
        data = (docs[k][1] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_archived_pages(spark, tables):
    folder, _, _, pages = tables
    found = by_id(queries.archived_pages(spark, folder), "page_id")
    first = {}
    for k, _, html in pages:
        data = (html or "").encode()
        response = first.setdefault(data, k)
        assert found[k][:5] == (k, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                                *(("response", None) if response == k else ("revisit", response)))
    order = sorted(found.values(), key=lambda r: (r.url_key, r.captured_at))
    assert len(found) == len(pages) and [r.key_range for r in order] == sorted(r.key_range for r in order)


def test_document_languages(spark, tables):
    folder, docs, *_ = tables
    found = by_id(queries.document_languages(spark, folder))
    assert found.keys() == docs.keys()
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 4 == 2) and 0 <= r.score <= 1 for k, r in found.items())
    assert {k for k, r in found.items() if r.lang_pred == "und"} == {1000, 1001, 1002, 1005}
    unseen = [k for k, r in found.items() if r.held_out and k < 1000]
    assert len(unseen) > 30 and sum(found[k].lang_pred == docs[k][2] for k in unseen) >= 0.95 * len(unseen)


def test_source_mix(spark, tables):
    folder, docs, *_ = tables
    found = by_id(queries.source_mix(spark, folder))
    sizes = {k: len(WORD.findall(d[1] or "")) for k, d in docs.items()}
    own = Counter()
    for k, d in docs.items():
        own[d[3]] += sizes[k]
    weights, left, wanted = {"a": 1, "b": 2, "c": 3, None: 1}, sum(own.values()), {}
    while len(wanted) < 4:
        share = {s: left * w / sum(weights[o] for o in weights if o not in wanted) for s, w in weights.items() if s not in wanted}
        full = {s: 3 * own[s] for s in share if share[s] >= 3 * own[s]}
        wanted |= full or share
        left -= sum(full.values())
    taken = Counter()
    for k, r in found.items():
        source = docs[k][3]
        assert (r["size"], r.source_size) == (sizes[k], own[source]) and r.target == pytest.approx(wanted[source])
        assert 0 <= r.taken <= 3 * sizes[k]
        taken[source] += r.taken
    assert found.keys() == docs.keys() and all(abs(taken[s] - wanted[s]) <= 4 * 128 for s in wanted)


def test_benchmark_overlap(spark, tables):
    folder, docs, items, _ = tables
    words = {k: PLAIN_WORD.findall(lower(text or "")) for k, text in items}
    windows = defaultdict(set)
    for k, own in words.items():
        for start in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[start:start + 10])].add(k)
    found = by_id(queries.benchmark_overlap(spark, folder))
    for k, d in docs.items():
        own, hit, which = PLAIN_WORD.findall(lower(d[1] or "")), set(), set()
        for length in set(map(len, windows)):
            for start in range(len(own) - length + 1):
                if at := windows.get(tuple(own[start:start + length])):
                    hit |= set(range(start, start + length))
                    which |= at
        assert found[k] == (k, len(own), len(hit), len(which), sha(",".join(sorted(map(str, which)))), bool(hit)), d[1]
    assert len(found) == len(docs) and sum(r.contaminated for r in found.values()) > 30


def test_document_quality(spark, tables):
    folder, docs, *_ = tables
    found = by_id(queries.document_quality(spark, folder))
    for k, d in docs.items():
        text = d[1] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        repeated = len({at + j for at, w in enumerate(windows) if count[w] > 1 for j in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r.kept)
    assert found.keys() == docs.keys()


def test_packed_tokens(spark, tables):
    folder, docs, *_ = tables
    parts = defaultdict(dict)
    for r in queries.packed_tokens(spark, folder).collect():
        ids = np.frombuffer(r.input_ids, "<u4")
        assert len(ids) == r.n_tokens <= 2048
        for begin, end, doc, start in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.doc_starts):
            parts[doc][start] = ids[begin:end].tolist()
    reader = tiktoken.Encoding("ranks", pat_str=packing.PATTERN, special_tokens={},
                               mergeable_ranks=packing.read_ranks(packing.default_vocabulary()))
    whole = {doc: sum((own[start] for start in sorted(own)), []) for doc, own in parts.items()}
    assert {ids[-1] for ids in whole.values()} == {queries.END_OF_TEXT}
    assert {doc: reader.decode(ids[:-1]) for doc, ids in whole.items()} == {k: d[1] for k, d in docs.items() if d[1]}


def test_similar_documents(spark, tables):
    folder, docs, *_ = tables
    bits = {}
    for k, d in docs.items():
        words = WORD.findall(lower(d[1] or ""))
        shingles = Counter(" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2)) if words)
        hashes = [(xxhash.xxh64_intdigest(s.encode(), 42), n) for s, n in shingles.items()]
        bits[k] = sum(1 << b for b in range(64) if 2 * sum(n for h, n in hashes if h >> b & 1) > shingles.total())
    label = {k: k for k in docs}
    while True:
        lowest = {i: min(label[j] for j in docs if (bits[i] ^ bits[j]).bit_count() <= 3) for i in docs}
        if lowest == label:
            break
        label = lowest
    found = by_id(queries.similar_documents(spark, folder))
    assert {k: (r.fingerprint, r.component_id) for k, r in found.items()} == {k: (f"{bits[k]:016x}", label[k]) for k in docs}


def test_whitened_embeddings(spark, tables):
    rows = queries.whitened_embeddings(spark, tables[0]).collect()
    assert Counter(r.vec_id for r in rows) == dict.fromkeys(range(80), 6)
    assert {r.n for r in rows} == {80} and max(r.identity_error for r in rows) < 1e-4
    assert sum({r.component: r.explained for r in rows}.values()) == pytest.approx(1)
    white = np.zeros((80, 6))
    for r in rows:
        white[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(white.T @ white / 80, np.eye(6), atol=1e-6)


def test_document_licenses(spark, tables):
    folder, docs, *_ = tables
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    found = by_id(queries.document_licenses(spark, folder))
    for k, d in docs.items():
        words = PLAIN_WORD.findall(lower(d[1] or ""))
        places = [(at, label) for label, p in phrases.items() for at in range(len(words)) if words[at:at + len(p.split())] == p.split()]
        starts, labels = [at for at, _ in places], sorted({label for _, label in places})
        r = found[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert found.keys() == docs.keys() and sum(r.n_base for r in found.values()) > 20
