"""Finding and removing passages of evaluation items in training documents."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heplens.llm.automaton import SuffixAutomaton
from heplens.llm.text import (ALPHANUMERIC, LOWER_VALUES, TextChunk, id_and_text, merge_spans, span_hashes,
                              text_chunks, word_bounds)
from heplens.sources.tables import stage_table

# Items of one automaton; its size bounds what is broadcast and what each
# Python worker holds (about 100 MB).
SHARD_WORDS = 200_000

# ``hits`` are pairs of word numbers (first, one past the last) while passes go on.
BETWEEN = "id bigint, text binary, hits array<int>, items array<string>"
RESULT = "doc_id bigint, n_words bigint, n_hit bigint, items array<string>"
RESULT_WITH_TEXT = RESULT + ", clean_text string"


class ItemMatcher:
    """Finds windows of consecutive item words in documents."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        texts = [text for _, text in items]
        bounds = np.cumsum([0, *map(len, texts)])
        chunk = TextChunk(None, np.frombuffer(b"".join(texts), np.uint8), bounds)
        starts, ends = word_bounds(chunk, ALPHANUMERIC)
        self.vocabulary, ids = np.unique(span_hashes(chunk.buf, starts, ends, LOWER_VALUES), return_inverse=True)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.vocabulary >> np.uint64(48)] = True
        doc = chunk.doc_of(starts)
        pairs = ids[:-1] * len(self.vocabulary) + ids[1:]
        self.pairs = np.unique(pairs[doc[:-1] == doc[1:]])
        sequences = np.split(ids, np.searchsorted(doc, np.arange(1, len(items))))

        self.automaton = SuffixAutomaton()
        for words in sequences:
            self.automaton.add(words.tolist())
        # Windows by the state that holds them: {state: {length: item ids}}.
        self.windows: dict[int, dict[int, set[str]]] = {}
        self.shortest = window
        for (item, _), words in zip(items, sequences):
            size = min(window, len(words))
            if size:
                self.shortest = min(self.shortest, size)
                for state, length in self.automaton.matches(words.tolist()):
                    if length >= size:
                        while self.automaton.length[self.automaton.link[state]] >= size:
                            state = self.automaton.link[state]
                        self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def _ids(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary numbers of word hashes, -1 for words of no item."""
        ids = np.full(len(hashes), -1, np.int64)
        if len(self.vocabulary):
            likely = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
            at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
            same = self.vocabulary[at] == hashes[likely]
            ids[likely[same]] = at[same]
        return ids

    def hits(self, hashes: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, one past the last, item ids) of every window found.

        A window can only lie in a run of words whose neighbouring pairs all
        occur in items; the automaton reads those runs alone.
        """
        ids = self._ids(hashes)
        known = np.flatnonzero(ids >= 0)
        if not len(known):
            return
        joined = (known[1:] == known[:-1] + 1) & (doc[known[1:]] == doc[known[:-1]])
        pairs = ids[known[:-1]] * len(self.vocabulary) + ids[known[1:]]
        joined[joined] = np.isin(pairs[joined], self.pairs)
        first = np.concatenate([[0], np.flatnonzero(~joined) + 1])
        sizes = np.diff(np.concatenate([first, [len(known)]]))
        automaton = self.automaton
        for at, size in zip(known[first[sizes >= self.shortest]].tolist(), sizes[sizes >= self.shortest].tolist()):
            for end, (state, length) in enumerate(automaton.matches(ids[at:at + size].tolist()), at + 1):
                while state > 0:
                    for n, items in self.windows.get(state, {}).items():
                        if n <= length:
                            yield end - n, end, items
                    state = automaton.link[state]


_built: dict[str, ItemMatcher] = {}


def _find_task(batches: Iterable[pa.RecordBatch], key: str, items: list, window: int, last: bool,
               with_text: bool) -> Iterator[pa.RecordBatch]:
    if key not in _built:  # one matcher for each Python worker, kept between tasks
        _built.clear()
        _built[key] = ItemMatcher(items, window)
    for chunk in text_chunks(batches):
        starts, ends = word_bounds(chunk, ALPHANUMERIC)
        bounds = np.searchsorted(starts, chunk.bounds)
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        hits: dict[int, list[int]] = {}
        found: dict[int, set[str]] = {}
        if "hits" in chunk.table.column_names:
            for i, (before, names) in enumerate(zip(chunk.table["hits"].to_pylist(), chunk.table["items"].to_pylist())):
                if before:
                    hits[i], found[i] = before, set(names)
        for first, end, names in _built[key].hits(span_hashes(chunk.buf, starts, ends, LOWER_VALUES), doc):
            i = int(doc[first])
            hits.setdefault(i, []).extend((first - int(bounds[i]), end - int(bounds[i])))
            found.setdefault(i, set()).update(names)
        rows = len(bounds) - 1
        names = pa.array([sorted(found.get(i, ())) for i in range(rows)], pa.list_(pa.string()))
        if not last:
            yield pa.RecordBatch.from_arrays(
                [chunk.table["id"].combine_chunks(), chunk.table["text"].combine_chunks(),
                 pa.array([hits.get(i, []) for i in range(rows)], pa.list_(pa.int32())), names],
                ["id", "text", "hits", "items"])
            continue
        spans = {i: merge_spans(np.array(x[::2]), np.array(x[1::2])) for i, x in hits.items()}
        n_hit = np.zeros(rows, np.int64)
        for i, (a, b) in spans.items():
            n_hit[i] = (b - a).sum()
        columns = [chunk.table["id"].combine_chunks(), pa.array(np.diff(bounds)), pa.array(n_hit), names]
        if with_text:
            texts = [chunk.buf[a:b].tobytes() for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:])]
            for i, (a, b) in spans.items():
                edges = np.stack([starts[a + bounds[i]], ends[b - 1 + bounds[i]]], 1).ravel() - chunk.bounds[i]
                edges = [0, *edges.tolist(), len(texts[i])]
                texts[i] = b"".join(texts[i][x:y] for x, y in zip(edges[::2], edges[1::2]))
            columns.append(pa.array(texts, pa.binary()).cast(pa.string()))
        names = [part.split()[0] for part in (RESULT_WITH_TEXT if with_text else RESULT).split(", ")]
        yield pa.RecordBatch.from_arrays(columns, names)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, with_text: bool = False,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: its words, those inside item windows, and the items found.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A window is ``window`` consecutive words of an item; a shorter item is one
    window.  ``with_text`` adds the text without the hit passages (from the
    first to the last hit word of each).

    A generalised suffix automaton of the items travels with the tasks, which
    stream the documents through it; nothing is shuffled.  Items of more than
    ``SHARD_WORDS`` words are dealt to several automata, each a pass of its own
    over a stored intermediate result.

    Null and empty texts have no words; items without words match nothing, and
    an item without an id is cut but not listed.  Repeated rows each get a row.
    Without items nothing is found; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id_col).cast("string").alias("item"),
                         F.col(item_text_col).cast("binary").alias("words")).where("words is not null")
    # Two bytes make at most one word with its separator.
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    shards = max(1, math.ceil(total / 2 / SHARD_WORDS))
    rows = id_and_text(docs, id_col, text_col)
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("words"), F.lit(shards)) == shard).collect()
        sent = spark.sparkContext.broadcast([(r["item"] or "", bytes(r["words"])) for r in part])
        key, last = uuid.uuid4().hex, shard == shards - 1

        def task(batches, sent=sent, key=key, last=last):
            return _find_task(batches, key, sent.value, window, last, with_text)

        rows = rows.mapInArrow(task, (RESULT_WITH_TEXT if with_text else RESULT) if last else BETWEEN)
        if not last:
            rows = stage_table(rows, "contamination")
    return rows.withColumn("items", F.array_remove("items", ""))
