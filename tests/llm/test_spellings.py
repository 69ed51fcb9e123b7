"""Spelling variants against brute force over all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heplens.llm import spellings
from tests.llm.samples import frame, odd_documents


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in best.items() if words[f] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@settings(max_examples=150, deadline=None)
@given(st.sets(st.text("abé", min_size=1, max_size=6), min_size=2, max_size=40))
def test_scan_finds_every_pair_one_edit_apart(words):
    words = sorted(words)
    first, second = spellings.near_pairs(words, words)
    assert sorted(zip(first.tolist(), second.tolist())) == [
        (i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b)]


@pytest.mark.parametrize("group_words", [spellings.GROUP_WORDS, 3])
def test_variants_match_brute_force(spark, monkeypatch, group_words):
    monkeypatch.setattr(spellings, "GROUP_WORDS", group_words)
    # Misspellings made up for the test: chains of forms, ties, insertions at either end, a very long word.
    counts = {"separate": 700, "seperate": 100, "seperrate": 20, "seperratte": 5, "separat": 9, "sseparate": 9,
              "lantern": 30, "lanterm": 6, "lanterne": 30, "Lantern": 5, "éclairs": 25, "eclairs": 5, "Éclairs": 5,
              "short": 50, "seldom": 4, "y" * 5000: 40, "y" * 4999: 5, "aaaaaa": 25, "aaaaaaa": 5, "baaaaa": 5}
    texts = [f"{w}, 1{w}" if n % 2 == 0 else w for w, n in counts.items() for _ in range(n // 2 if n % 2 == 0 else n)]
    texts += [t for _, t in odd_documents()]
    got = spellings.group_spellings(frame(spark, list(enumerate(texts)))).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(texts)


def test_no_words_give_no_rows(spark):
    assert spellings.group_spellings(frame(spark, [])).count() == 0
    assert spellings.group_spellings(frame(spark, [(1, None), (2, "a b c")])).count() == 0
