"""Corpus operators against brute-force versions on small rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketlens.llm import (
    chat_repair, decontamination, fingerprints, near_duplicates, packing, quality, repeated_text, token_codec,
    token_files, tokens, url_rules, warc,
)

WORDS = "alpha beta gamma delta épsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
DOCS = "doc_id long, text string, score string, hits int"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Documents with copies, near copies, shared passages, NULLs, repeats and clashing columns."""
    rng = random.Random(5)
    base, passage = prose(rng, 120), prose(rng, 45)
    near = base.split()
    near[60] = "changed"
    rows = [(i, prose(rng, rng.randrange(1, 90))) for i in range(12)]
    rows += [(20, base), (21, base), (22, " ".join(near)), (23, prose(rng, 30) + passage + prose(rng, 20))]
    rows += [(24, prose(rng, 9) + passage), (30, None), (31, ""), (32, " \n"), (33, "one"), (33, "one"), (None, base + " é"), (34, "a  b" * 300)]
    return [(*row, "clash", 7) for row in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_contamination_matches_all_windows(spark, docs, no_docs, texts) -> None:
    shared = texts[12][1].split()
    items = [(1, " ".join(shared[5:25])), (2, "ONE"), (2, shared[0] + "!"), (3, None), (4, ""), (None, " ".join(shared[40:52]))]
    rx = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = rx.findall((text or "").lower())
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(item)
    want = []
    for doc_id, text, *_ in texts:
        words = rx.findall((text or "").lower())
        hit, ids = set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= {str(x) for x in of if x is not None}
        want.append((doc_id, len(words), len(hit), sorted(ids)))
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (2_000_000, 50):  # one pass, and one for each item
        found = decontamination.find_contamination(docs, table, block_bytes=block).collect()
        got = [(r["doc_id"], r["n_words"], sum(s["end"] - s["first"] for s in r["hits"]), r["items"]) for r in found]
        assert sorted(got, key=str) == sorted(want, key=str)
        assert {r["score"] for r in found} == {"clash"}
    assert decontamination.contamination_report(no_docs, table).count() == 0
    assert decontamination.contamination_report(docs, table.limit(0)).where("contaminated").count() == 0


def test_archives_round_trip(spark, scratch) -> None:
    big = "x" * 17_000_000  # its gzip length has a top byte other than zero
    pages = [(1, "http://a.example/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "v", "b"), (5, "v", "b"), (None, "w", "b"), (6, "z", big)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch + "/a", archive_bytes=200)
    rows = {(r["page_id"], r["url"]): r for r in warc.read_archives(spark, scratch + "/a").collect()}
    assert rows[2, None]["payload"] == "<p>é</p>".encode() and rows[1, "http://a.example/%0D%0Ax"]["refers_to"] == 2
    assert (rows[3, "u"]["refers_to"], rows[4, "u"]["record_type"], rows[None, "w"]["refers_to"]) == (4, "response", 5)
    assert len(rows[6, "z"]["payload"]) == rows[6, "z"]["payload_bytes"] == len(big)
    assert warc.read_archives(spark, scratch + "/a").count() == len(pages)


def test_responses_and_revisits_match_all_pages(spark, scratch) -> None:
    rng = random.Random(4)
    pages = [(i, f"http://x/{i}", rng.choice([None, "", "a", "é", "b" * 50, "c" * 50])) for i in rng.sample(range(1000), 120)]
    newest = {h or "": max(i for i, _, other in pages if (other or "") == (h or "")) for _, _, h in pages}
    for least in (0, 10):
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/{least}", least_bytes=least)
        got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, f"{scratch}/{least}").collect()}
        for i, _, html in pages:
            size, first = len((html or "").encode()), newest[html or ""]
            assert got[i] == (("revisit", first, size) if i != first and size >= least else ("response", None, size))


def test_ordinary_archives_are_read(spark, scratch) -> None:
    def record(kind: str, block: bytes, *fields: str) -> bytes:
        head = "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", *fields, f"Content-Length: {len(block)}"])
        return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = b"HTTP/1.1 200 OK\r\nServer: made up\r\n\r\n"
    archive = b"".join([
        record("warcinfo", b"software: made up\r\n"),
        record("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "WARC-Block-Digest: md5:unknown"),
        record("response", http + b"<p>\r\n\r\n</p>", "WARC-Target-URI: http://a.example/"),
        record("revisit", http, "WARC-Refers-To: <urn:uuid:response>", "WARC-Payload-Digest: sha1:ABC"),
    ])
    os.makedirs(f"{scratch}/web")
    with open(f"{scratch}/web/a.warc.gz", "wb") as file:
        file.write(archive)
    page, again = warc.read_archives(spark, f"{scratch}/web").collect()
    assert (page.record_id, page.page_id, page.url, page.payload) == ("<urn:uuid:response>", None, "http://a.example/", b"<p>\r\n\r\n</p>")
    assert (page.payload_bytes, page.payload_digest) == (11, warc.base32_sha1(page.payload))
    assert (again.record_type, again.refers_to_id, again.payload_digest, again.payload) == ("revisit", "<urn:uuid:response>", "ABC", None)
    assert warc.read_archives(spark, f"{scratch}/web").where("page_id is not null").count() == 0


def test_damaged_archive_is_refused() -> None:
    record = warc.Record(1, "u", "response", None, warc.base32_sha1(b"abc"), 3, b"abc")
    member = warc.write_record(record, "2024-01-01T00:00:00Z")
    read = record._replace(record_id="<urn:page:1>")
    assert list(warc.read_records(member + member)) == [read, read]
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(member[:-9]))
    with pytest.raises(ValueError, match="payload digest"):
        list(warc.read_records(warc.write_record(record._replace(payload=b"abd"), "")))


@pytest.mark.parametrize("group_spans", [50_000, 1])
def test_repeats_match_all_windows(docs, no_docs, texts, monkeypatch, group_spans) -> None:
    length = 200
    plain = repeated_text.find_repeats
    monkeypatch.setattr(repeated_text, "find_repeats", lambda d, n: plain(d, n, group_spans))
    data = [(t[1] or "").encode() for t in texts]
    counts = Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))
    want = []
    for (doc_id, *_), x in zip(texts, data):
        covered = {j for i in range(len(x) - length + 1) if counts[x[i : i + length]] > 1 for j in range(i, i + length)}
        want.append((doc_id, len(x), bytes(b for i, b in enumerate(x) if i not in covered)))
    got = repeated_text.remove_repeats(docs)
    assert got.columns == ["doc_id", "score", "hits", "n_bytes", "removed", "kept"]
    assert sorted(((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got.collect()), key=str) == sorted(want, key=str)
    assert sum(len(x) - len(w[2]) for x, w in zip(data, want)) > 400
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_fingerprints_list_differing_paragraphs(docs, no_docs, texts) -> None:
    rng = random.Random(1)
    a = [prose(rng, 6) for _ in range(400)]
    b = [*a[:100], *(prose(rng, 6) for _ in range(300)), a[0]]
    x, y = (fingerprints.paragraph_digests("\n".join(t).encode()) for t in (a, b))
    assert fingerprints.differing(x, y) == (set(x.tolist()) - set(y.tolist()), set(y.tolist()) - set(x.tolist()))
    assert fingerprints.likeness(x, x) == 1 and fingerprints.likeness(x[:0], x[:0]) == 1 and fingerprints.likeness(x, x[:0]) == 0
    short = fingerprints.paragraph_digests(b"a. b. a. c. \n" * 50)  # made up of very short paragraphs
    assert len(set(short.tolist())) == len(short) and fingerprints.likeness(short, x) == 0
    order = sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or ""))
    want = []
    for i, (doc_id, text, *_) in enumerate(order):
        text, following = text or "", order[(i + 1) % len(order)][1] or ""
        half = len(text) // 2
        want.append((doc_id, len(text), hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()))
    rows = fingerprints.fingerprint_edits(docs).collect()
    assert sorted(((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in rows), key=str) == sorted(want, key=str)
    assert len({r["fingerprint"] for r in rows if r["doc_id"] in (20, 21)}) == 1
    assert all(0 <= r[c] <= 1 for r in rows for c in ("near_edited", "near_next"))
    assert fingerprints.fingerprint_edits(no_docs).count() == 0


def _plain_ids(texts: list[tuple]) -> list[tuple]:
    with open(tokens.tokenizer_file(), encoding="utf-8") as file:
        plain = tokens.Tokenizer.from_str(file.read())
    return [(t[0], plain.encode(t[1] or "", add_special_tokens=False).ids) for t in texts]


needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizer
def test_words_encode_like_whole_texts() -> None:
    with open(tokens.tokenizer_file(), encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    parts = [" ", "  ", "\n", "\t", "a", "don't", "'s", "...", "12", "²", "<|endoftext|>", "日本", "👍", "　"]
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        assert encoder.encode(text) == array("I", encoder.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@needs_tokenizer
def test_names_of_special_tokens_become_these() -> None:
    with open(tokens.tokenizer_file(), encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    assert array("I", encoder.encode("a <|endoftext|> b")).tolist() == [64, 220, 50256, 275]
    for text in ("<|endoftext|>", "so<|endoftext|>so", " <|endoftext|><|endoftext|>\n", "x  <|endoftext|>'s"):
        assert [(1, array("I", encoder.encode(text)).tolist())] == _plain_ids([(1, text)])


@needs_tokenizer
def test_packing_places_every_token_once(docs, no_docs, texts) -> None:
    rows = packing.pack_documents(docs, capacity=64).collect()
    by_doc = Counter()
    for r in rows:
        by_doc[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"]
    want = Counter()
    for doc_id, ids in _plain_ids(texts):
        want[doc_id] += len(ids) + 1
    assert by_doc == want
    # Of documents with an id of their own, the pieces in order give the ids of the plain library call.
    pieces = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: r["start"]):
        pieces[r["doc_id"]] += r["ids"]
    times = Counter(t[0] for t in texts)
    assert all(pieces[i] == array("I", [*ids, 0]).tobytes() for i, ids in _plain_ids(texts) if times[i] == 1)
    sequences = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sum(sequences[r["sequence_id"]])
        sequences[r["sequence_id"]].append(r["length"])
    assert max(map(sum, sequences.values())) <= 64
    assert packing.pack_documents(no_docs).count() == 0


@needs_tokenizer
def test_token_files_round_trip(spark, docs, no_docs, texts, scratch) -> None:
    token_files.write_token_files(docs, scratch + "/t", segment_tokens=500)
    got = sorted((r["start"], r["doc_id"], r["n_tokens"], bytes(r["ids"])) for r in token_files.read_token_files(spark, scratch + "/t").collect() if r["doc_id"] is not None)
    want = sorted((i, array("I", [*ids, 2]).tobytes()) for i, ids in _plain_ids(texts) if i is not None)
    assert sorted((i, ids) for _, i, _, ids in got) == want
    assert [x[1] for x in got] == sorted(x[1] for x in got)
    assert all(b[0] == a[0] + a[2] for a, b in zip(got, got[1:]))
    token_files.write_token_files(no_docs, scratch + "/none")
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0


def test_token_codec_decodes_any_blocks() -> None:
    ids = np.minimum(np.random.default_rng(2).zipf(1.3, 70_000), 50_000).astype("<u4")
    data = token_codec.encode_segment([1, None], [69_999, 1], ids)
    segment = token_codec.Segment(data + b"\n")
    assert (segment.decode() == ids).all() and (segment.decode(1, 3) == ids[token_codec.BLOCK : 3 * token_codec.BLOCK]).all()
    assert segment.documents() == [(1, 69_999), (None, 1)]
    broken = bytearray(data)
    broken[-30_000] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_codec.Segment(bytes(broken)).decode()


def test_chat_repair_is_cheapest_legal() -> None:
    assert chat_repair.repair([("user", "a"), ("user", "b"), ("assistant", None)]) == ([("user", "a\nb"), ("assistant", "")], 1)
    assert chat_repair.repair([("assistant", "x")])[1] == 2
    rng = random.Random(4)
    for _ in range(300):
        turns = [(rng.choice(["system", "user", "assistant", None]), str(i)) for i in range(rng.randrange(1, 8))]
        out, _ = chat_repair.repair(turns)
        roles = [None, *(t.role for t in out)]
        assert all(b in chat_repair.FOLLOWS[a] for a, b in zip(roles, roles[1:]))
        assert "".join(t.text for t in out).replace("\n", "") == "".join(t[1] for t in turns)


def test_conversations_are_formatted_whole(spark) -> None:
    # Made-up chat turns, some repeated, misplaced or without a conversation.
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a<|end|>"), (1, 1, "user", "a<|end|>"), (None, 1, "user", "x"), (None, 1, "user", "y"), (2, None, None, None)]
    got = {(r["conv_id"], r["rendered"]) for r in chat_repair.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (1, "<|user|>\na< |end|><|end|>\n<|assistant|>\nb<|end|>\n") in got and len(got) == 4


def test_quality_on_held_out_texts(spark, no_docs) -> None:
    rng = random.Random(6)
    rows = [(i, prose(rng, 60) if i % 4 else " ".join(w.upper() + "!!" for w in prose(rng, 60).split())) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scored = {r["doc_id"]: r for r in quality.score_quality(docs, model).collect()}
    assert sum(scored[i]["predicted"] == (i % 4 > 0) for i in range(300, 400)) >= 95
    assert scored[900]["score"] == scored[901]["score"] and len(scored) == 402
    alone = quality.fit_quality(docs, labels.where("quality = 1"))
    assert 0.9 < quality.score_quality(docs, alone).first()["score"] < 1
    assert quality.score_quality(no_docs, model).count() == 0


def test_quality_of_long_texts_does_not_fade() -> None:
    rng = random.Random(8)
    good, bad = prose(rng, 3000).encode(), prose(rng, 3000).upper().encode()
    score = quality.QualityModel(good, bad, 10.0, 0.0).scorer()
    short, long = (prose(rng, n).upper().encode() for n in (150, 15_000))
    assert score(long) < 0.5 and 0.5 - score(long) > 0.8 * (0.5 - score(short))


def test_quality_trains_on_one_text_of_each_id(spark) -> None:
    rng = random.Random(9)
    rows = [(i, prose(rng, 60)) for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    repeated = rows + [(3, "z" + prose(rng, 60)) for _ in range(30)]
    once, often = (quality.fit_quality(spark.createDataFrame(x, "doc_id long, text string"), labels) for x in (rows, repeated))
    assert once == often


@pytest.mark.parametrize("key_digits", [8, 1, 0])  # with few digits, most rules share a URL's short prefix
def test_url_rules(spark, key_digits) -> None:
    rules = url_rules.rule_table(spark, [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")])
    urls = {
        "http://A.Example.ORG/es/1?x=/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en": ("example.org", "/en", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/#/": ("x.com", "/de/", "com/de/", "block"),
        "http://org": ("org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(0, next(iter(urls)))], "page_id long, url string")
    got = url_rules.judge_urls(pages, rules, key_digits=key_digits).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == list(urls.values())[r["page_id"]]
    assert {r["verdict"] for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_near_duplicates_match_all_pairs(docs, no_docs, texts) -> None:
    sets = []
    for _, text, *_ in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    names = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    want = [(t[0], len(s), names[g], t[0] == names[g]) for t, s, g in zip(texts, sets, group)]
    got = [(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs, 2).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    left = near_duplicates.distinct_documents(docs, 2)
    assert left.columns == docs.columns
    assert left.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_near_duplicates_within_a_large_template_group(spark, monkeypatch) -> None:
    monkeypatch.setattr(near_duplicates, "BLOCK", 20_000)  # so that groups have several blocks
    # Made-up texts on one template are 0.73 alike; the two of each planted pair are 0.82 alike.
    template = " ".join(f"t{i}" for i in range(300))
    rows = []
    for i in range(1500):
        shared = i // 2 if i < 300 else i
        rows.append((i, " ".join([template, *(f"s{shared}x{k}" for k in range(20)), *(f"o{i}x{k}" for k in range(36))])))
    keys = [near_duplicates.min_hash_pairs(near_duplicates.shingle_set(text.encode(), 1)) for _, text in rows[:300]]
    half = near_duplicates.COLLECTION
    meet = [all(any(x == y for x, y in zip(a[part], b[part])) for part in (slice(half), slice(half, None))) for a, b in zip(keys[::2], keys[1::2])]
    assert sum(meet) >= 0.99 * len(meet)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, 1).collect()}
    assert got == {i: i - i % 2 if i < 300 and meet[i // 2] else i for i in range(1500)}
