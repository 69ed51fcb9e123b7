"""Removing repeated byte strings with suffix arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from heplens.llm.repeats import Entries, Search, anchor_runs, remove_repeats
from heplens.llm.text import BYTE_VALUES, TextChunk, span_hashes

GRAM = 16
FACTOR = 0x9E3779B97F4A7C15
CLEANED = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def _words_at(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as numbers that sort like the bytes."""
    eight = np.lib.stride_tricks.sliding_window_view(text, 8)[at]
    return np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64)


def sort_directly(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes that start ``at`` in order of their first ``depth`` bytes.

    Only suffixes that are still tied are compared eight bytes further on.
    """
    rank = np.zeros(len(at), np.int64)
    tied = np.arange(len(at))
    for offset in range(0, depth, 8):
        if not len(tied):
            break
        word = _words_at(text, at[tied] + offset)
        order = np.lexsort((word, rank[tied]))
        tied, word = tied[order], word[order]
        old = rank[tied]
        new_group = np.concatenate([[True], old[1:] != old[:-1]])
        new = new_group | np.concatenate([[True], word[1:] != word[:-1]])
        place = np.arange(len(tied))
        group_start = np.maximum.accumulate(np.where(new_group, place, 0))
        start = np.maximum.accumulate(np.where(new, place, 0))
        rank[tied] = old + start - group_start
        alone = new & np.concatenate([new[1:], [True]])
        tied = tied[~alone]
    return at[np.argsort(rank, kind="stable")]


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` suffixes in order of at least their first ``depth`` bytes, sorted in two stages.

    Suffixes smaller than their successor (the suffix one byte later) are
    sorted directly.  Every other one follows its successor in the order, so a
    scan of the buckets of first bytes, from small to large, puts it in place:
    behind the larger suffixes found before it, ahead of its bucket's directly
    sorted ones.  ``text`` ends with at least ``depth`` + 8 bytes of padding,
    in which no wanted suffix starts.
    """
    n = len(text)
    step = np.flatnonzero(text[1:] != text[:-1])
    run = np.searchsorted(step, np.arange(n))
    larger = np.zeros(n, bool)
    inner = run < len(step)
    larger[inner] = (text[step] > text[np.minimum(step + 1, n - 1)])[run[inner]]
    # A suffix to be placed needs its successors up to the next directly sorted one.
    direct_next = np.minimum.accumulate(np.where(larger, n - 1, np.arange(n))[::-1])[::-1]
    cover = np.zeros(n + 1, np.int32)
    np.add.at(cover, wanted, 1)
    np.add.at(cover, direct_next[wanted] + 1, -1)
    needed = np.cumsum(cover[:-1]) > 0

    direct = sort_directly(text, np.flatnonzero(needed & ~larger), depth)
    edges = np.searchsorted(text[direct], np.arange(257))
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[needed[before] & larger[before]]
        first = text[before]
        for byte in np.unique(first).tolist():
            placed[byte].append(before[first == byte])

    order = []
    for byte in range(256):
        wave = 0
        while wave < len(placed[byte]):  # a bucket can add to itself where a byte repeats
            induce(placed[byte][wave])
            wave += 1
        own = direct[edges[byte]:edges[byte + 1]]
        if len(own):
            induce(own)
        order += [*placed[byte], own]
    order = np.concatenate(order)
    is_wanted = np.zeros(n, bool)
    is_wanted[wanted] = True
    return order[is_wanted[order]]


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix after the first shares its first ``length`` bytes with the one before it."""
    same = np.ones(max(len(order) - 1, 0), bool)
    for offset in [*range(0, length - 7, 8), length - 8]:
        at = np.flatnonzero(same)
        same[at] = _words_at(text, order[at] + offset) == _words_at(text, order[at + 1] + offset)
    return same


def byte_search(length: int) -> Search:
    """Strings of ``length`` bytes that also start in a document with a smaller id."""
    width = length - GRAM + 1

    def runs(chunk: TextChunk):
        grams = BYTE_VALUES[chunk.buf]
        for step in (1, 2, 4, 8):
            grams = grams[:-step] * np.uint64(pow(FACTOR, step, 1 << 64)) + grams[step:]
        windows = np.stack([chunk.bounds[:-1], np.maximum(chunk.bounds[1:] - length + 1, chunk.bounds[:-1])], 1)
        keys, first, last = anchor_runs(grams, width, windows)
        return keys, first, last + length, np.zeros(len(first), bool)

    def compare(entries: Entries):
        bounds, ids = entries.bounds, entries.ids
        content = span_hashes(entries.text, bounds[:-1], bounds[1:], BYTE_VALUES)
        _, lead, same = np.unique(content, return_index=True, return_inverse=True)
        smallest = np.full(len(lead), np.iinfo(np.int64).max)
        np.minimum.at(smallest, same, ids)
        # One copy of each distinct run is sorted.
        size = np.diff(bounds)[lead]
        at = np.concatenate([[0], np.cumsum(size)])
        text = entries.text[np.repeat(bounds[lead] - at[:-1], size) + np.arange(at[-1])]
        text = np.concatenate([text, np.zeros(length + 16, np.uint8)])
        windows = size - length + 1
        run = np.repeat(np.arange(len(lead)), windows)
        wanted = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows) + at[run]
        order = suffix_order(text, wanted, length)
        owner = np.searchsorted(at, order, side="right") - 1
        first = np.flatnonzero(np.concatenate([[True], ~shares_prefix(text, order, length)]))
        least = np.minimum.reduceat(smallest[owner], first)
        again = np.zeros(len(text), bool)
        again[order] = np.repeat(least, np.diff([*first, len(order)])) < smallest[owner]
        # Spans of repeated windows, run by run.
        flags = again[wanted]
        edge = np.concatenate([[True], run[1:] != run[:-1]])
        begins = np.flatnonzero(flags & (edge | ~np.concatenate([[False], flags[:-1]])))
        stops = np.flatnonzero(flags & (np.concatenate([edge[1:], [True]]) | ~np.concatenate([flags[1:], [False]])))
        span_run = run[begins]
        span_start, span_end = wanted[begins] - at[span_run], wanted[stops] - at[span_run] + length
        # An entry has its run's spans, or is repeated whole if a smaller document has the run.
        whole = np.flatnonzero(ids > smallest[same])
        rest = np.flatnonzero(ids == smallest[same])
        low, high = np.searchsorted(span_run, same[rest]), np.searchsorted(span_run, same[rest], side="right")
        entry = np.repeat(rest, high - low)
        pick = np.arange(len(entry)) - np.repeat(np.cumsum(high - low) - (high - low) - low, high - low)
        return (np.concatenate([whole, entry]), np.concatenate([np.zeros(len(whole), np.int64), span_start[pick]]),
                np.concatenate([np.diff(bounds)[whole], span_end[pick]]))

    return Search(runs, compare, anywhere=False)


def cut_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, bytes]:
    edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(text)]
    kept = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])
    return len(text), len(text) - len(kept), len(starts), kept


def cut_characters(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, bytes]:
    """Like ``cut_spans``, also dropping characters that a span cuts through."""
    edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(text)]
    kept = "".join([text[a:b].decode("utf-8", "ignore") for a, b in zip(edges[::2], edges[1::2])]).encode()
    return len(text), len(text) - len(kept), len(starts), kept


def remove_repeated_bytes(docs: DataFrame, length: int = 50, whole_characters: bool = False, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts in a document with a smaller id.

    The first document with a passage keeps it; strings are judged on the
    input.  Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs)
    and ``kept``, the remaining bytes.  A cut can fall inside a character; with
    ``whole_characters`` such characters go too, so that ``kept`` is UTF-8.

    Null texts are empty.  Rows that share an id never remove each other's
    text.  Rows with a null id are neither searched nor cut.  An empty table
    gives an empty result.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    finish = cut_characters if whole_characters else cut_spans
    return remove_repeats(docs, byte_search(length), finish, CLEANED, id_col, text_col)
