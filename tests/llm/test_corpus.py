"""Sharding, packing, decontamination, classifiers and URL filters."""

from __future__ import annotations

import os
import zlib
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heplens.llm import decontamination, language, packing, quality, sharding, url_filters
from heplens.llm.text import text_chunks
from tests.llm.samples import frame, odd_documents, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_shards_are_numbered_without_gaps_and_move_only_to_the_new_one(spark):
    rows = [(i, f"text {i}") for i in range(3000)] + [(1, "text 1"), (None, None)]
    got = sharding.assign_shards(frame(spark, rows), [1.0, 1.0, 2.0]).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 3)
        assert r.doc_id is None or r.text_crc32 == zlib.crc32(f"text {r.doc_id}".encode())
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.4 < len(slots[2]) / len(rows) < 0.6
    assert sharding.assign_shards(frame(spark, []), [1.0]).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the word tokenizer file in TOKENIZER_DIR")
def test_packing_is_an_exact_round_trip(spark):
    docs = list(dict(odd_documents()).items())
    pieces = packing.pack_documents(frame(spark, docs), TOKENIZER, with_ids=True).collect()
    whole = Tokenizer.from_file(TOKENIZER)
    for doc, text in docs:
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = [i for p in own for i in p.ids]
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert all(p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4")) for p in own)
    windows = {}
    for p in pieces:
        windows.setdefault((p.sequence_id, p.tier), []).append((p.offset, p.length))
    padding = 0
    for (_, tier), parts in windows.items():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= tier
        padding += tier - ends[-1]
    assert padding <= 256 * 8  # one short window for each task
    assert packing.pack_documents(frame(spark, []), TOKENIZER).count() == 0


ITEMS = [(1, prose(70, 25)), (2, prose(71, 10)), (3, "only Four words here"), (4, None), (5, "--"), (2, prose(71, 10))]


def contaminated():
    long = prose(70, 25).split()
    return odd_documents() + [
        (30, prose(80, 20) + " " + " ".join(long[3:18]) + " " + prose(81, 20)), (31, " ".join(long[:9])),
        (32, "so ONLY four, words; here and only four words here"), (33, prose(71, 10).upper())]


@pytest.mark.parametrize("shard_words", [decontamination.SHARD_WORDS, 20])
def test_contamination_matches_brute_force(spark, monkeypatch, shard_words):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)

    def words(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return "".join(c if c > "\x7f" or c.isalnum() else " " for c in lower).split(" ")

    windows = {}
    for item, text in ITEMS:
        w = [x for x in words(text) if x]
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    want = []
    for doc, text in contaminated():
        w = [x for x in words(text) if x]
        hit, found = set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        want.append((doc, len(w), len(hit), sorted(found)))
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    got = decontamination.find_contamination(frame(spark, contaminated()), items).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in got) == sorted(want)
    clean = decontamination.find_contamination(frame(spark, contaminated()), items, with_text=True)
    texts = {r.doc_id: r.clean_text for r in clean.collect()}
    assert [w for w in words(texts[30]) if w] == [w for w in words(prose(80, 20) + " " + prose(81, 20)) if w]
    assert texts[7] == dict(contaminated())[7]


def test_quality_trees_learn_and_score_odd_texts(spark):
    good = [(i, prose(i, 60)) for i in range(300)]
    bad = [(1000 + i, " | ".join(prose(i, 60).upper().split())) for i in range(300)]
    docs = frame(spark, good + bad + odd_documents())
    labels = spark.createDataFrame([(i, 1) for i in range(200)] + [(1000 + i, 0) for i in range(200)] + [(7, None)],
                                   "doc_id bigint, quality int")
    got = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    held_out = [(r.doc_id < 1000) == (r.predicted == 1) for r in got if r.doc_id >= 200 and r.doc_id % 1000 >= 200]
    assert np.mean(held_out) > 0.98 and all(0 <= r.score <= 1 for r in got)
    blank = quality.fit_quality(docs, labels.where("false"))
    assert {r.score for r in quality.score_quality(docs, blank).collect()} == {0.5}


def test_language_of_held_out_and_odd_texts(spark):
    other = str.maketrans("aeiouklmn", "ýøæåüqjwz")
    rows = [(i, prose(i, 30), "aa") for i in range(120)] + [
        (200 + i, prose(i, 30).translate(other), "bb") for i in range(120)] + [(500, "x", None)]
    docs = frame(spark, rows, "doc_id bigint, text string, lang string")
    model = language.fit_language(docs.where("doc_id % 100 < 80"))
    got = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if lang)
    odd = language.identify_language(frame(spark, odd_documents()), model)
    unknown = {r.doc_id for r in odd.where("lang_pred = 'und'").collect()}
    assert unknown == {12, 13, 14, 16, 17, 18}
    assert docs.where(language.language_of(F.col("text"), model) == "bb").count() == 120


def test_captures_see_only_entries_active_at_their_time(spark):
    def day(n):
        return datetime(2025, 1 + n // 28, 1 + n % 28)

    events = spark.createDataFrame(
        [("bad.example", "ads", "add", day(10)), ("bad.example", "ads", "remove", day(50)),
         ("bad.example", "ads", "add", day(90)), ("bad.example", "ads", "add", day(90)),
         ("host.example/page", "spam", "add", day(5)), (None, "x", "add", day(1)), ("other.example", "x", "add", None)],
        "entry string, category string, action string, dated_at timestamp")
    urls = {"http://www.BAD.example:80/a?b": [(9, 0), (10, 1), (49, 1), (50, 0), (89, 0), (90, 1), (200, 1)],
            "https://notbad.example/": [(20, 0)], "https://host.example/page#top": [(4, 0), (5, 1)],
            "https://host.example/": [(20, 0)], "nonsense": [(20, 0)], None: [(20, 0)], "http://other.example": [(20, 0)]}
    rows = [(i, url, day(n), bool(b)) for i, (url, n, b) in enumerate(
        (url, n, b) for url, cases in urls.items() for n, b in cases)] + [(99, "http://bad.example", None, False)]
    captures = spark.createDataFrame([r[:3] for r in rows], "page_id bigint, url string, fetched_at timestamp")
    got = {r.page_id: r.blocked for r in url_filters.filter_captures(captures, events).collect()}
    assert got == {r[0]: r[3] for r in rows}
    assert not any(r.blocked for r in url_filters.filter_captures(captures, events.where("false")).collect())


def test_repeated_additions_leave_the_first_date(spark):
    days = [(1, "add"), (10, "add"), (20, "remove"), (20, "add"), (21, "remove"), (25, "add")]
    events = spark.createDataFrame([("a.example", None, action, datetime(2025, 1, d)) for d, action in days],
                                   "entry string, category string, action string, dated_at timestamp")
    captures = spark.createDataFrame([(d, "http://a.example/x", datetime(2025, 1, d)) for d in (12, 20, 26)],
                                     "page_id bigint, url string, fetched_at timestamp")
    got = {r.page_id: r.listed_at for r in url_filters.filter_captures(captures, events).collect()}
    assert got == {12: datetime(2025, 1, 1), 20: None, 26: datetime(2025, 1, 25)}


def test_many_short_texts_come_in_bounded_chunks(spark):
    batch = pa.RecordBatch.from_arrays([pa.array([None, b"", b"x"] * 20_000, pa.binary())], ["text"])
    for chunk in text_chunks([batch, batch], **language.CHUNK):
        assert 0 < len(chunk.bounds) - 1 <= language.CHUNK["max_rows"]
    assert sum(len(c.bounds) - 1 for c in text_chunks([batch, batch], max_rows=1000)) == 120_000


def test_listed_pages_keep_the_case_of_their_path(spark):
    events = spark.sql("select 'Host.Example/Some/Page' as entry, 'spam' as category, 'add' as action, "
                       "timestamp'2025-01-01' as dated_at union all select 'BAD.example', 'ads', 'add', timestamp'2025-01-01'")
    urls = ["https://HOST.example/Some/Page?q", "https://host.example/some/page", "http://www.bad.example/A"]
    captures = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").selectExpr(
        "*", "timestamp'2025-02-01' as fetched_at")
    got = {r.page_id: r.entry for r in url_filters.filter_captures(captures, events).collect()}
    assert got == {0: "host.example/Some/Page", 1: None, 2: "bad.example"}
