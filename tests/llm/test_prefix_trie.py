"""The conversation trie against brute force over all prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from heplens.llm import prefix_trie


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    rows = []
    for path in sorted(members, key=len, reverse=True):
        ids = members[path]
        leaves[path] = leaves[path] or 1
        saved[path] += (len(ids) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(path))
        rows.append((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path], leaves[path],
                     saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Chat turns made up for the test: shared beginnings, a large group of copies, blanks and a very long one."""
    rng = random.Random(3)
    turns = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("", "what  now\n?"), ("user", "hello there ")]
    made = {c: [rng.choice(turns) for _ in range(rng.randint(1, 4))] for c in range(300)}
    made |= {c: [turns[0], turns[1], turns[3]] for c in range(1000, 1400)}
    made[5000] = made[5001] = [rng.choice(turns) for _ in range(600)]
    made[5002] = made[5000] + [turns[0]]
    return made | {7: [], 8: []}


@pytest.mark.parametrize("splitter_turns, piece_ids", [(256, 1 << 15), (2, 3)])
def test_trie_matches_brute_force(spark, monkeypatch, splitter_turns, piece_ids):
    monkeypatch.setattr(prefix_trie, "SPLITTER_TURNS", splitter_turns)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", piece_ids)
    made = made_up_conversations()
    rows = [(c, t or None, r or None, x or None, "clash") for c, turns in made.items() for t, (r, x) in enumerate(turns)]
    rows.append((None, 0, "user", "without a conversation", "clash"))
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, path string")
    everyone = spark.createDataFrame([(c, "clash") for c in made], "conv_id bigint, turn string")
    got = prefix_trie.build_prefix_trie(turns, everyone).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected(made)


def test_small_inputs(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    assert prefix_trie.build_prefix_trie(spark.createDataFrame([], schema)).count() == 0
    # Null numbers come first; equal rows are repeated turns.
    turns = spark.createDataFrame([(1, 5, "user", "b"), (1, None, "user", "a"), (1, 5, "user", "b"), (2, 0, "user", "a")],
                                  schema)
    got = sorted(map(tuple, prefix_trie.build_prefix_trie(turns).collect()), key=lambda r: r[:2])
    assert got == expected({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "a")]})
