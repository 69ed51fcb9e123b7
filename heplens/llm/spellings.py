"""Grouping spelling variants: frequent words one edit apart, and the form that most writers use."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heplens.llm.text import ship_package
from heplens.sources.tables import stage_table

MIN_LETTERS = 6
MIN_COUNT = 5
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 5
# Groups of more words are cut into groups that agree in more letters.
GROUP_WORDS = 10_000
# Words of the groups that one task call compares.
BUCKET_WORDS = 50_000
FAR = 2  # any distance beyond one edit


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Words of whole texts and how often they occur: (word, n).

    A word is a maximal run of Latin letters (A-Z, a-z and U+00C0 to U+00FF), A-Z lower-cased.
    """
    runs = F.explode(F.regexp_extract_all(text_col, F.lit(f"([A-Za-zÀ-ÿ]{{{min_letters},}})"), F.lit(1)))
    return (docs.select(runs.alias("run"))
            .groupBy(F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _letters(words: list[str], width: int) -> np.ndarray:
    """The words as rows of code points, with a blank before and at least three behind each."""
    rows = np.zeros((len(words), width + 4), np.uint32)
    given = np.array(words)
    rows[:, 1:1 + given.itemsize // 4] = given.view(np.uint32).reshape(len(words), -1)
    return rows


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first letters each row of ``a`` shares with ``b``; all columns if they are equal."""
    differs = a[:, 1:] != b[..., 1:]
    return np.where(differs.any(1), differs.argmax(1), differs.shape[1])


def near_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all ``words[i]`` and ``others[j]`` that are exactly one edit apart.

    ``words`` are sorted and distinct, and are all among the ``others``.  They are scanned like a tree.  For the first
    letters of a word, one row of the edit matrix is kept for each of the others that may still match, and only the
    three cells around the diagonal.  The next word takes over the rows of the letters it shares with this one.  Where
    nothing but the word itself is left within one edit, all words that share these letters are skipped.
    """
    size, other_size = np.array([*map(len, words)]), np.array([*map(len, others)])
    width = int(other_size.max())
    letters, other_letters = _letters(words, width), _letters(others, width)
    start = min(int(_shared(other_letters, letters[0]).min()), len(words[0]))
    common = [start, *_shared(letters[1:], letters[:-1]).tolist()]
    # Cells: the first letters of the scanned word against one less, as many, and one more of the other words.
    rows = {start: (np.arange(len(others)), np.tile(np.uint8([1 if start else FAR, 0, 1]), (len(others), 1)))}
    found, i = [np.zeros((2, 0), np.int64)], 0
    while i < len(words):
        depth = common[i]
        while depth < size[i]:
            active, before = rows[depth]
            now = before + (other_letters[active, depth:depth + 3] != letters[i, depth + 1])
            np.minimum(now[:, :2], before[:, 1:] + 1, out=now[:, :2])
            np.minimum(now[:, 1], now[:, 0] + 1, out=now[:, 1])
            np.minimum(now[:, 2], now[:, 1] + 1, out=now[:, 2])
            close = np.flatnonzero(now.min(1) < FAR)
            depth += 1
            if len(close) < 2:
                break
            rows[depth] = active[close], now[close]
        else:
            active, last = rows[depth]
            longer = other_size[active] - size[i] + 1
            fits = np.flatnonzero((longer >= 0) & (longer <= 2))
            near = active[fits[last[fits, longer[fits]] == 1]]
            found.append(np.stack([np.full(len(near), i), near]))
            depth += 1
        i += 1
        while i < len(words) and common[i] >= depth:
            i += 1
    first, second = np.concatenate(found, axis=1)
    return first, second


def _compare_groups(table: pa.Table) -> pa.Table:
    """Near words within each group of a bucket: (word, near, near_n).

    A group's pairs have one of its shorter words at least, so only these are scanned.
    """
    table = table.sort_by([("group", "ascending"), ("longer", "ascending"), ("scanned", "ascending")])
    group, scanned = table["group"].to_numpy(), table["scanned"].to_pylist()
    shorter = ~table["longer"].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    scans = np.add.reduceat(shorter, edges[:-1], dtype=np.int64) if len(group) else []
    found = [np.zeros((2, 0), np.int64)]
    for a, b, n in zip(edges[:-1].tolist(), edges[1:].tolist(), scans):
        if n and b - a > 1:
            pairs = np.stack(near_pairs(scanned[a:a + n], scanned[a:b])) + a
            found += [pairs, pairs[::-1, pairs[1] >= a + n]]
    word, near = map(pa.array, np.concatenate(found, axis=1))
    return pa.table([table["word"].take(word), table["word"].take(near), table["n"].take(near)], ["word", "near", "near_n"])


def _narrowed(words: DataFrame) -> DataFrame:
    """Each word in groups that agree in more of their first or last letters.

    ``open`` letters of the shorter word of a pair are not known to agree.  One edit leaves the first or the last
    half of them as they are, so every near pair meets in one of the two groups.
    """
    half = F.floor(F.col("open") / 2).cast("int")
    sides = F.explode(F.array(F.struct((F.col("first") + half).alias("first"), F.col("last")),
                              F.struct(F.col("first"), (F.col("last") + half).alias("last"))))
    cut = words.select("word", "n", "short", sides.alias("s")).select("word", "n", "short", "s.*")
    agreed = F.concat_ws("\n", F.substring("word", F.lit(1), F.col("first")), F.right("word", F.col("last")))
    return cut.withColumns({"open": F.col("short") - F.col("first") - F.col("last"),
                            "group": F.xxhash64("short", "first", "last", agreed)})


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words (word, n) that differ by one inserted, deleted or replaced letter: (word, near, near_n)."""
    ship_package(words.sparkSession)
    size = F.length("word")
    # A pair meets under the length of its shorter word.
    left = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("short")).withColumns(
        {"first": F.lit(0), "last": F.lit(0), "open": F.col("short")})
    ready, rows = [], 0
    while left is not None:
        cut = stage_table(_narrowed(left), "word-groups")
        sizes = cut.groupBy("group", "open").count()
        total = sizes.agg(F.sum("count"), F.count_if((F.col("count") > GROUP_WORDS) & (F.col("open") > 1))).first()
        rows += total[0] or 0
        left = None
        if total[1]:
            large = sizes.where((F.col("count") > GROUP_WORDS) & (F.col("open") > 1)).select("group")
            left, cut = cut.join(large, "group", "left_semi"), cut.join(large, "group", "left_anti")
        longer = (F.length("word") > F.col("short")).alias("longer")
        ready.append(cut.select("group", "word", "n", longer, F.when(F.col("last") > F.col("first"), F.reverse("word"))
                                .otherwise(F.col("word")).alias("scanned")))
    together = ready[0]
    for more in ready[1:]:
        together = together.unionAll(more)
    bucket = F.pmod("group", F.lit(rows // BUCKET_WORDS + 1))
    return together.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(
        _compare_groups, "word string, near string, near_n bigint").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms, from (word, form): (word, root).

    Counts grow by ``FORM_RATIO`` along a chain, so chains are short; each round doubles the steps taken.
    """
    roots = stage_table(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stage_table(roots.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every frequent word with the form it is probably a variant of: (word, form, root, n, n_near, form_n).

    Words have at least ``MIN_LETTERS`` letters and ``MIN_COUNT`` occurrences ``n``; ``n_near`` of the others are one
    edit away.  ``form`` is the most frequent of these (of equals, the first in code-point order) if it is at least
    ``FORM_RATIO`` times as frequent as the word, else null; ``form_n`` is its count.  ``root`` follows forms to the
    last one; a word without a form is its own root.

    Null, empty and wordless texts add nothing, repeated rows count each time, and an empty table gives an empty
    result.  Very long texts and words are read whole.
    """
    words = stage_table(count_words(docs, text_col), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely: Column = -F.col("best.less") >= FORM_RATIO * F.col("n")
    judged = stage_table(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
