"""Whole-text helpers for operators that work on document bytes inside Spark tasks.

Texts reach Python as binary columns in Arrow batches.  The helpers regroup a
task's batches into chunks of bounded size and describe words by NumPy arrays,
so that one vectorised call handles many documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 1 << 14


@dataclass
class TextChunk:
    """Some documents of a task: their rows, and their texts as one byte buffer.

    Document ``i`` is ``buf[bounds[i]:bounds[i + 1]]``; a null text is empty.
    """

    table: pa.Table
    buf: np.ndarray
    bounds: np.ndarray

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


def ship_package(spark: SparkSession) -> None:
    """On a local master, put this package on the Python workers' path.

    On a cluster the package is installed on the executors or shipped with
    ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        parts = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
        if root not in parts:
            sc.environment["PYTHONPATH"] = os.pathsep.join([root, *parts])


def as_bytes(text: str) -> Column:
    return F.col(text).cast("binary")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents as (id, text) with the text as UTF-8 bytes."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("bigint").alias("id"), as_bytes(text_col).alias("text"))


def _offsets(array: pa.Array) -> np.ndarray:
    if array.buffers()[1] is None:
        return np.zeros(len(array) + 1, np.int64)
    kind = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    raw = np.frombuffer(array.buffers()[1], kind)
    return raw[array.offset:array.offset + len(array) + 1].astype(np.int64)


def _chunk(parts: list[pa.RecordBatch], column: str) -> TextChunk:
    table = pa.Table.from_batches(parts).combine_chunks()
    array = table.column(column).chunk(0)
    offsets = _offsets(array)
    data = array.buffers()[2]
    whole = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return TextChunk(table, whole[offsets[0]:offsets[-1]], offsets - offsets[0])


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS) -> Iterator[TextChunk]:
    """Regroup batches so that each chunk holds at most ``max_bytes`` of text, or one longer document.

    No chunk has more than ``max_rows`` documents, however short they are.
    """
    parts, size, rows = [], 0, 0
    for batch in batches:
        offsets = _offsets(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes - size, side="right")) - 1
            end = min(end, start + max_rows - rows)
            if end <= start and parts:
                yield _chunk(parts, column)
                parts, size, rows = [], 0, 0
                continue
            end = max(end, start + 1)
            parts.append(batch.slice(start, end - start))
            size += int(offsets[end] - offsets[start])
            rows += end - start
            start = end
    if parts:
        yield _chunk(parts, column)


# Byte classes of words.  Every byte above 0x7F belongs to a word, so classes
# of single bytes describe the patterns on UTF-8 text exactly.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def word_bounds(chunk: TextChunk, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of all words; words never cross documents."""
    inside = is_word[chunk.buf]
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = chunk.bounds[:-1][chunk.bounds[:-1] < chunk.bounds[1:]]
    begins[full] = inside[full]
    last = chunk.bounds[1:][chunk.bounds[:-1] < chunk.bounds[1:]] - 1
    stops[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finisher of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = _byte_values(False)
LOWER_VALUES = _byte_values(True)


def _grown(name: str, factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor`` modulo 2^64, kept between calls."""
    have = _powers[name]
    while len(have) < n:
        step = np.uint64(pow(factor, len(have), 1 << 64))
        have = np.concatenate([have, have * step])
    _powers[name] = have
    return have[:n]


def span_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans: equal bytes give equal hashes wherever they stand."""
    n = len(buf)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[buf] * _grown("up", _BASE, n), out=sums[1:])
    down = _grown("down", pow(_BASE, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` consecutive word hashes, one per window start."""
    count = max(len(words) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + words[i:i + count]
    return mix(out)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite overlapping and touching spans."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    first = np.flatnonzero(new)
    return starts[first], reach[np.concatenate([first[1:] - 1, [len(reach) - 1]])]
