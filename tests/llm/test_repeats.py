"""Repeat removal against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np

from heplens.llm import repeats
from heplens.llm.passages import remove_repeated_passages
from heplens.llm.suffixes import remove_repeated_bytes, suffix_order
from tests.llm.samples import frame, odd_documents


def kept_bytes(rows, length):
    least = {}
    for doc, text in rows:
        for i in range(len(text) - length + 1):
            key = text[i:i + length]
            least[key] = min(least.get(key, doc), doc)
    out = []
    for doc, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if least[text[i:i + length]] < doc:
                gone[i:i + length] = True
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
        out.append((doc, len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone])))
    return sorted(out)


def test_repeated_bytes_match_brute_force(spark):
    docs = odd_documents()
    got = remove_repeated_bytes(frame(spark, docs), 50).collect()
    want = kept_bytes([(d, (t or "").encode()) for d, t in docs], 50)
    assert sorted((*r[:4], bytes(r[4])) for r in got) == want


def test_larger_corpora_have_more_parts(spark, monkeypatch):
    docs = odd_documents()
    monkeypatch.setattr(repeats, "PART_BYTES", sum(len((t or "").encode()) for _, t in docs) // 40)
    got = remove_repeated_bytes(frame(spark, docs), 50).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == kept_bytes([(d, (t or "").encode()) for d, t in docs], 50)


def test_whole_characters_stay_valid(spark):
    rows = [(1, "a" + "€" * 30), (2, "bc" + "€" * 30 + "é")]
    got = {r.doc_id: bytes(r.kept).decode() for r in remove_repeated_bytes(frame(spark, rows), 50, True).collect()}
    assert got[1] == rows[0][1] and set(got[2]) <= set("bc€é") and got[2].startswith("bc")


def test_repeated_passages_match_brute_force(spark):
    docs = odd_documents()
    words = [(d, (t or "").encode().split()) for d, t in docs]
    count = Counter(tuple(w[i:i + 35]) for _, w in words for i in range(len(w) - 34))
    want = []
    for doc, w in words:
        gone = [any(count[tuple(w[j:j + 35])] > 1 for j in range(max(0, i - 34), min(i, len(w) - 35) + 1))
                for i in range(len(w))]
        want.append((doc, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g)))
    got = remove_repeated_passages(frame(spark, docs), 35).collect()
    assert sorted((*r[:3], bytes(r[3])) for r in got) == sorted(want)


def test_null_ids_and_empty_tables(spark):
    docs = odd_documents()[:3] + [(None, odd_documents()[0][1])]
    got = {r.doc_id: r.n_removed for r in remove_repeated_bytes(frame(spark, docs)).collect()}
    assert got[None] == 0 and got[3] == 0 and got[5] > 0
    assert remove_repeated_bytes(frame(spark, [])).count() == 0
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def test_two_stage_sorting_orders_suffixes():
    rng = np.random.default_rng(3)
    text = np.concatenate([rng.integers(97, 100, 400, np.uint8), np.full(40, 98, np.uint8), np.zeros(32, np.uint8)])
    wanted = np.sort(rng.choice(430, 200, replace=False))
    order = suffix_order(text, wanted, 16)
    keys = [text[i:i + 16].tobytes() for i in order]
    assert sorted(order.tolist()) == wanted.tolist() and keys == sorted(keys)
