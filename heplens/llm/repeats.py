"""Finding passages that occur again elsewhere in a corpus, whatever their place and length.

Two texts that share a window of fixed length also share the window's anchor,
the n-gram with the smallest hash in it.  Neighbouring windows with one anchor
form a run.  The corpus is dealt into parts of whole documents; the parts send
the anchors of their runs, and then the text of runs whose anchor occurs
again, to buckets by anchor.  Each bucket compares runs exactly and answers
with the repeated spans.  All messages between parts and buckets are
compressed arrays, and a part sends each anchor and each distinct run once, so
a passage in a third of all documents makes no bucket large.

A part is loaded whole by one task, so the number of parts grows with the text:
they hold ``PART_BYTES`` on average, or less, however large the corpus is.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heplens.llm.text import BYTE_VALUES, TextChunk, id_and_text, merge_spans, mix, span_hashes, text_chunks

MESSAGES = "bucket int, part int, data binary"
PART_BYTES = 32 << 20
# A bucket's runs are compared shelf by shelf: anchors' ranges within the
# bucket, as many together as hold about SHELF_BYTES.
SHELVES = 64
SHELF_BYTES = 2 << 20
PIECE_BYTES = 1 << 19


@dataclass
class Entries:
    """Runs that met in a bucket: ``text[bounds[i]:bounds[i + 1]]`` is run ``i``, of document ``ids[i]``.

    ``copies`` is 2 where the run's part holds the same run more than once.
    """

    ids: np.ndarray
    copies: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


@dataclass
class Search:
    """What a repeated passage is.

    ``runs`` cuts a chunk into (anchor, start, end, periodic) arrays; a
    periodic run holds its anchor more than once, so windows in it may repeat
    each other, which matters with ``anywhere``.  ``compare`` takes
    ``Entries`` and returns repeated spans as (entry, start, end) arrays, with
    positions in the entry.  With ``anywhere``, repeats within a document
    count and all occurrences are spans; else only occurrences that have one
    in a document with a smaller id.
    """

    runs: Callable[[TextChunk], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    compare: Callable[[Entries], tuple[np.ndarray, np.ndarray, np.ndarray]]
    anywhere: bool


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchor_runs(hashes: np.ndarray, width: int, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: (anchor, first window, last window).

    Window ``i`` covers ``hashes[i:i + width]``.  ``bounds`` has for each
    document its first window and one past its last; all others, which cross
    documents, belong to no run.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    lowest = sliding_minimum(hashes, width)
    inside = np.zeros(len(lowest) + 1, np.int8)
    full = bounds[:, 1] > bounds[:, 0]
    np.add.at(inside, bounds[full, 0], 1)
    np.add.at(inside, bounds[full, 1], -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    change = lowest[1:] != lowest[:-1]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= change | ~inside[:-1]
    stops[:-1] &= change | ~inside[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    return mix(lowest[first]), first, last


def repeats_anchor(hashes: np.ndarray, width: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the smallest hash of each run stands more than once in it."""
    if not len(first):
        return np.zeros(0, bool)
    values, bounds = _gather(hashes, first, last + width)
    lowest = np.minimum.reduceat(values, bounds[:-1])
    return np.add.reduceat(values == np.repeat(lowest, np.diff(bounds)), bounds[:-1], dtype=np.int64) > 1


def _pack(data) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(pickle.dumps(data, protocol=5))


def _unpack(data: bytes):
    return pickle.loads(zstandard.ZstdDecompressor().decompress(data))


def _messages(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary()))],
                    ["bucket", "part", "data"])


def _gather(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans' values one after another, and their bounds there."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    return buf[np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])], bounds


def _bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range begins among sorted anchors."""
    return np.searchsorted(keys >> np.uint64(32), (np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
                           // np.uint64(buckets))


class _Part:
    """A part's documents in a fixed order (by id), with their runs and the runs' hashes."""

    def __init__(self, table: pa.Table, search: Search):
        self.part = table["part"][0].as_py()
        table = table.sort_by([("id", "ascending"), ("mark", "ascending")]).combine_chunks()
        self.chunk = next(text_chunks(table.to_batches(), max_bytes=1 << 62))
        known = self.chunk.table["id"].is_valid().to_numpy()
        self.ids = self.chunk.table["id"].fill_null(0).to_numpy()
        found, offset = [], 0
        for piece in text_chunks(table.slice(0, int(known.sum())).to_batches(), max_bytes=PIECE_BYTES):
            keys, starts, ends, periodic = search.runs(piece)
            found.append((keys, starts + offset, ends + offset, span_hashes(piece.buf, starts, ends, BYTE_VALUES),
                          periodic))
            offset += len(piece.buf)
        self.keys, self.starts, self.ends, self.contents, self.periodic = (
            np.concatenate([*(f[i] for f in found), np.zeros(0, kind)])
            for i, kind in enumerate((np.uint64, np.int64, np.int64, np.uint64, bool)))


def _ask(table: pa.Table, search: Search, buckets: int) -> pa.Table:
    """Send each anchor of the part once, in order, as differences."""
    part = _Part(table, search)
    keys = np.unique(part.keys)
    edges = _bucket_edges(keys, buckets)
    return _messages([(b, part.part, _pack(np.diff(keys[edges[b]:edges[b + 1]] >> np.uint64(16), prepend=np.uint64(0))))
                      for b in np.flatnonzero(np.diff(edges)).tolist()])


def _answer(table: pa.Table) -> pa.Table:
    """Tell each part which of its anchors another part has, as bits in the order asked."""
    asked = [np.cumsum(_unpack(data)) for data in table["data"].to_pylist()]
    every = np.sort(np.concatenate(asked))
    again = every[1:][every[1:] == every[:-1]]
    rows = []
    for bucket, part, keys in zip(table["bucket"].to_pylist(), table["part"].to_pylist(), asked):
        at = np.searchsorted(again, keys)
        shared = at < len(again)
        shared[shared] = again[at[shared]] == keys[shared]
        if shared.any():
            rows.append((bucket, part, _pack(np.packbits(shared))))
    return _messages(rows)


def _send(table: pa.Table, answers: pa.Table, search: Search, buckets: int) -> pa.Table:
    """Send the distinct runs whose anchor occurs again; settle copies within the part at once."""
    if not table.num_rows:
        return _messages([])
    part = _Part(table, search)
    keys, place, count = np.unique(part.keys, return_inverse=True, return_counts=True)
    edges = _bucket_edges(keys, buckets)
    shared = count > 1
    shared[place[part.periodic.astype(bool)]] = True
    for bucket, data in zip(answers["bucket"].to_pylist(), answers["data"].to_pylist()):
        size = edges[bucket + 1] - edges[bucket]
        shared[edges[bucket]:edges[bucket + 1]] |= np.unpackbits(_unpack(data), count=size).astype(bool)
    chosen = np.flatnonzero(shared[place])
    starts, ends, keys = part.starts[chosen], part.ends[chosen], part.keys[chosen]
    if not len(chosen):
        return _messages([])
    doc = part.chunk.doc_of(starts)
    ids = part.ids[doc]
    content = part.contents[chosen]
    order = np.lexsort((starts, content))
    first = np.concatenate([[True], content[order][1:] != content[order][:-1]])
    group = np.cumsum(first) - 1
    lead = order[np.flatnonzero(first)][group]
    copies = np.bincount(group)[group]
    settled, sent = np.zeros(len(order), bool), np.zeros(len(order), bool)
    settled[order] = copies > 1 if search.anywhere else ids[order] > ids[lead]
    sent[order] = first if search.anywhere else ids[order] == ids[lead]
    several = np.zeros(len(order), np.int8)
    several[order] = np.minimum(copies, 2)

    begin = starts - part.chunk.bounds[doc]
    rows = []
    if settled.any():
        rows.append((part.part % buckets, part.part, _pack(
            {"spans": (doc[settled].astype(np.int32), begin[settled], (begin + ends - starts)[settled])})))
    by_key = np.flatnonzero(sent)[np.argsort(keys[sent], kind="stable")]
    edges = _bucket_edges(keys[by_key], buckets)
    for bucket in np.flatnonzero(np.diff(edges)).tolist():
        own = by_key[edges[bucket]:edges[bucket + 1]]
        text, bounds = _gather(part.chunk.buf, starts[own], ends[own])
        rows.append((bucket, part.part, _pack(
            {"shelf": ((keys[own] >> np.uint64(32)) * np.uint64(buckets) % np.uint64(1 << 32)
                       * np.uint64(SHELVES) >> np.uint64(32)).astype(np.uint8), "ids": ids[own], "doc": doc[own].astype(np.int32), "begin": begin[own].astype(np.int32),
             "copies": several[own], "size": np.diff(bounds).astype(np.int32), "text": text})))
    return _messages(rows)


def _compare(table: pa.Table, search: Search) -> pa.Table:
    """Compare the runs of a bucket and send each part its repeated spans."""
    messages = [_unpack(data) for data in table["data"].to_pylist()]
    parts = table["part"].to_pylist()
    rows = [(0, part, _pack(m["spans"])) for part, m in zip(parts, messages) if "spans" in m]
    runs = [(part, m) for part, m in zip(parts, messages) if "text" in m]
    if runs:
        shelf, ids, copies, doc, begin, size, text = (
            np.concatenate([m[name] for _, m in runs])
            for name in ("shelf", "ids", "copies", "doc", "begin", "size", "text"))
        ends = np.cumsum(size, dtype=np.int64)
        filled = np.cumsum(np.bincount(shelf, size, SHELVES)) // SHELF_BYTES
        found = []
        for level in np.unique(filled[shelf]):
            own = np.flatnonzero(filled[shelf] == level)
            entry, start, end = search.compare(
                Entries(ids[own], copies[own], *_gather(text, (ends - size)[own], ends[own])))
            found.append((own[entry], start, end))
        entry, start, end = (np.concatenate([f[i] for f in found]) for i in range(3))
        order = np.argsort(entry, kind="stable")
        entry, start, end = entry[order], start[order] + begin[entry[order]], end[order] + begin[entry[order]]
        edges = np.searchsorted(entry, np.cumsum([0, *(len(m["ids"]) for _, m in runs)]))
        for (part, _), a, b in zip(runs, edges[:-1].tolist(), edges[1:].tolist()):
            if a < b:
                rows.append((0, part, _pack((doc[entry[a:b]], start[a:b], end[a:b]))))
    return _messages(rows)


def _finish(table: pa.Table, found: pa.Table, finish: Callable, names: list[str]) -> pa.Table:
    """Hand every document's text and merged spans to ``finish`` and collect its rows."""
    order = table.sort_by([("id", "ascending"), ("mark", "ascending")])
    spans = [_unpack(data) for data in found["data"].to_pylist()]
    doc, start, end = (np.concatenate([s[i] for s in spans] or [np.zeros(0, np.int64)]).astype(np.int64) for i in range(3))
    by_doc = np.argsort(doc, kind="stable")
    doc, start, end = doc[by_doc], start[by_doc], end[by_doc]
    edges = np.searchsorted(doc, np.arange(table.num_rows + 1)).tolist()
    rows = [finish(text.as_py() or b"", *merge_spans(start[a:b], end[a:b]))
            for text, a, b in zip(order["text"], edges[:-1], edges[1:])]
    return pa.table([order["id"].combine_chunks(), *(pa.array(c) for c in zip(*rows))], ["doc_id", *names])


def remove_repeats(docs: DataFrame, search: Search, finish: Callable, schema: str, id_col: str,
                   text_col: str) -> DataFrame:
    """One row per document: its id and what ``finish(text, span starts, span ends)`` returns.

    Rows with a null id take no part in the search and stay whole.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    texts = (texts.withColumn("mark", F.xxhash64("id", "text"))
             .withColumn("part", F.pmod("mark", F.lit(buckets)).cast("int")))
    names = [part.split()[0] for part in schema.split(", ")]

    def ask(table):
        return _ask(table, search, buckets)

    def send(table, answers):
        return _send(table, answers, search, buckets)

    def compare(table):
        return _compare(table, search)

    def done(table, found):
        return _finish(table, found, finish, names)

    parts = texts.groupBy("part")
    answers = parts.applyInArrow(ask, MESSAGES).groupBy("bucket").applyInArrow(_answer, MESSAGES)
    runs = parts.cogroup(answers.groupBy("part")).applyInArrow(send, MESSAGES)
    found = runs.groupBy("bucket").applyInArrow(compare, MESSAGES)
    return parts.cogroup(found.groupBy("part")).applyInArrow(done, "doc_id bigint, " + schema)
