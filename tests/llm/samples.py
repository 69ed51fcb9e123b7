"""Small invented corpora and helpers for the corpus operator tests."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta", "sé", "Vo") for b in ("n", "rr", "st", "l", "x,", "d.")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Copies, near copies, shared passages, periodic text, nulls, blanks, ties and one long text."""
    base, shared = prose(1, 120), prose(2, 60)
    near = base.split()
    near[50] = "changed"
    return [
        (5, base), (3, base), (9, " ".join(near)), (4, prose(3, 40) + " " + shared + " " + prose(4, 40)),
        (8, shared), (7, prose(5, 30) + "\n" + shared), (10, "one two three"), (11, "ONE  two\tthree"), (12, None),
        (13, ""), (14, " \n "), (15, "ab cd " * 60), (16, "€" * 40), (17, "€" * 40 + "!"), (18, "12 34 !!"),
        (19, prose(6, 20_000) + " " + shared), (20, "x"), (2, "x" * 200), (21, "Ünï ςΣ ½ <|endoftext|> don't 42"),
        (5, base),
    ]


def frame(spark, rows, schema="doc_id bigint, text string"):
    """Also carries columns with names the operators use inside."""
    df = spark.createDataFrame(rows, schema)
    for name in ("id", "part", "bucket", "component", "_bucket", "label"):
        if name not in df.columns:
            df = df.selectExpr("*", f"'clash' AS {name}")
    return df
