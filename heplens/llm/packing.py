"""Packing token sequences of documents into context windows of several lengths."""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from heplens.llm.text import id_and_text

TIERS = (256, 512, 1024, 2048, 4096)
BUFFER_TOKENS = 1 << 20
CACHED_WORDS = 300_000
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, tier int, step_group bigint")
PIECES_WITH_IDS = PIECES + ", ids array<int>"

# The tokenizer's own split into words, applied after lower-casing.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
LATIN = regex.compile(r"[!-~À-ÖØ-öø-ÿ]+")


class WordIds(dict):
    """Token ids (little-endian uint32 bytes) of white-space separated words.

    A lower-casing word tokenizer drops white space and never merges across
    it, so a text's ids are its words' ids in order.  Words made of Latin-1
    letters and ASCII are split by ``WORD`` and looked up in the vocabulary
    part by part; all others pass through the whole tokenizer.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.whole = Tokenizer.from_str(spec)
        self.model = self.whole.model
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, raw: bytes) -> bytes:
        if raw.isalpha():  # ASCII letters alone
            ids = self.part_ids(raw.lower().decode())
        elif "<|" in (word := raw.decode("utf-8", "replace")) or not LATIN.fullmatch(word):
            ids = self.as_bytes(self.whole.encode(word, add_special_tokens=False).ids)
        else:
            parts = WORD.findall(word.lower())
            if len(parts) > 1:
                ids = b"".join([self[part.encode()] for part in parts])
            else:
                ids = self.part_ids(self.byte_level.pre_tokenize_str(parts[0])[0][0])
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[raw] = ids
        return ids

    def part_ids(self, part: str) -> bytes:
        return self.as_bytes([token.id for token in self.model.tokenize(part)])

    @staticmethod
    def as_bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def text_ids(self, text: bytes | None, end_id: int) -> np.ndarray:
        text = text or b""
        if b"<|" not in text:  # lower case could turn such a text into a special token's
            text = text.lower()
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())) + end_id.to_bytes(4, "little"), "<u4")


_loaded: dict[str, WordIds] = {}


def _word_ids(spec: str) -> WordIds:
    """One tokenizer for each Python worker, kept between tasks."""
    if spec not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded.clear()
        _loaded[spec] = WordIds(spec)
    return _loaded[spec]


class Shelf:
    """Pieces waiting for a window, ordered by length."""

    def __init__(self):
        self.lengths: list[tuple[int, int]] = []
        self.pieces: dict[int, tuple] = {}
        self.tokens = 0
        self.next = 0

    def put(self, piece: tuple) -> None:
        """A piece: (document's number, start, end)."""
        insort(self.lengths, (piece[2] - piece[1], self.next))
        self.pieces[self.next] = piece
        self.next += 1
        self.tokens += piece[2] - piece[1]

    def take(self, room: int) -> tuple | None:
        """The longest piece that fits into ``room``; if none does, the head of the shortest."""
        at = bisect_right(self.lengths, (room, self.next)) - 1
        if at < 0 and not self.lengths:
            return None
        length, key = self.lengths.pop(max(at, 0))
        doc, start, end = self.pieces.pop(key)
        self.tokens -= length
        if at < 0:
            self.put((doc, start + room, end))
            end = start + room
        return doc, start, end


def pack_shelf(shelf: Shelf, tiers: tuple[int, ...], last: bool) -> Iterator[tuple[int, list[tuple]]]:
    """Fill windows from the longest tier down and yield (tier, pieces).

    A window of a tier opens with the longest waiting piece that fits it, and
    shorter pieces fill its gap; only a gap that no whole piece fits takes the
    head of a longer one.  Tiers take turns by how many tokens wait in their
    range, and a full longest window always goes first.  ``last`` also empties
    the shelf: what is left fills the longest tiers it can fill, and the rest,
    shorter than the shortest tier, makes one padded window.
    """
    while shelf.tokens >= tiers[-1] or last and shelf.tokens:
        longest = shelf.lengths[-1][0]
        tier = next((t for t in tiers if t >= longest), tiers[-1])
        while tier > shelf.tokens and tier > tiers[0]:
            tier = tiers[tiers.index(tier) - 1]
        room, pieces = tier, []
        while room and (piece := shelf.take(room)):
            pieces.append(piece)
            room -= piece[2] - piece[1]
        yield tier, pieces


def _pack_task(batches: Iterable[pa.RecordBatch], spec: str, end_id: int, tiers: tuple[int, ...],
               step_tokens: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    words, shelf = _word_ids(spec), Shelf()
    names = [part.split()[0] for part in (PIECES_WITH_IDS if with_ids else PIECES).split(", ")]
    types = [pa.int64()] * 7 + [pa.int32(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
    base = TaskContext.get().partitionId() << 36
    docs: dict[int, list] = {}  # number -> [doc_id, ids, tokens not yet packed]
    count, sequence, step = 0, 0, base

    def packed(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal sequence, step
        rows = []
        windows = sorted(pack_shelf(shelf, tiers, last), key=lambda window: -window[0])
        steps = max(1, round(sum(tier for tier, _ in windows) / step_tokens))
        for turn, (tier, pieces) in enumerate(windows):
            offset = 0
            for number, start, end in pieces:
                doc = docs[number]
                ids = doc[1][start:end]
                row = (doc[0], start, end - start, zlib.crc32(ids), len(doc[1]), base + sequence, offset, tier,
                       step + turn % steps)
                rows.append((*row, ids.astype(np.int32)) if with_ids else row)
                offset += end - start
                doc[2] -= end - start
                if not doc[2]:
                    del docs[number]
            sequence += 1
        step += steps
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = words.text_ids(text.as_py(), end_id)
            docs[count] = [doc_id, ids, len(ids)]
            for start in range(0, len(ids), tiers[-1]):
                shelf.put((count, start, min(start + tiers[-1], len(ids))))
            count += 1
            if shelf.tokens >= BUFFER_TOKENS:
                yield from packed(False)
    yield from packed(True)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = 1 << 18, with_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole documents and pack them into windows of the tiers' lengths.

    Documents longer than the longest tier are cut into its windows; the others
    go to the shortest tier that holds them.  Each task packs the documents it
    reads, about a million tokens at a time, so nothing is shuffled and no task
    holds more than that and one document.  A task's last window, shorter than
    the shortest tier, is the only padded one.

    One row per piece: its document, its place there (``start``, ``length``),
    the CRC-32 of its ids, the document's token count with the end id, its
    window (``sequence_id``, ``offset``, ``tier``) and ``step_group``, windows
    of one training step: windows are dealt to steps of about ``step_tokens``
    from the longest down, so every step gets its share of each tier.
    ``with_ids`` adds the ids.  ``tokenizer_path`` is a lower-casing word
    tokenizer file; it is read here and sent along with the tasks.

    A null or empty text has the end id alone.  Repeated rows are packed each
    for itself; a null id stays null.  An empty table gives an empty result.
    """
    tiers = tuple(sorted(tiers))
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def task(batches):
        return _pack_task(batches, spec.value, end_id, tiers, step_tokens, with_ids)

    return id_and_text(docs, id_col, text_col).mapInArrow(task, PIECES_WITH_IDS if with_ids else PIECES)


def padding_share(pieces: DataFrame) -> DataFrame:
    """Tokens and padding by tier."""
    windows = pieces.groupBy("tier", "sequence_id").agg(F.sum("length").alias("tokens"))
    return windows.groupBy("tier").agg(F.count("*").alias("windows"), F.sum("tokens").alias("tokens"),
                                       F.sum(F.col("tier") - F.col("tokens")).alias("padding"))
