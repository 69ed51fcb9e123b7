"""Removing repeated word passages with suffix automata."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from heplens.llm.automaton import SuffixAutomaton
from heplens.llm.repeats import Entries, Search, anchor_runs, remove_repeats, repeats_anchor
from heplens.llm.text import BYTE_VALUES, NOT_SPACE, TextChunk, span_hashes, window_hashes, word_bounds

GRAM = 5
CLEANED = "n_words bigint, n_removed bigint, kept binary"


def passage_search(length: int) -> Search:
    """Passages of ``length`` words that also start anywhere else."""

    def runs(chunk: TextChunk):
        starts, ends = word_bounds(chunk, NOT_SPACE)
        bounds = np.searchsorted(starts, chunk.bounds)
        windows = np.stack([bounds[:-1], np.maximum(bounds[1:] - length + 1, bounds[:-1])], 1)
        grams = window_hashes(span_hashes(chunk.buf, starts, ends, BYTE_VALUES), GRAM)
        keys, first, last = anchor_runs(grams, length - GRAM + 1, windows)
        periodic = repeats_anchor(grams, length - GRAM + 1, first, last)
        return keys, starts[first], ends[last + length - 1], periodic

    def compare(entries: Entries):
        """Build the automaton of the bucket's runs and stream them through it."""
        chunk = TextChunk(None, entries.text, entries.bounds)
        starts, ends = word_bounds(chunk, NOT_SPACE)
        bounds = np.searchsorted(starts, entries.bounds)
        _, words = np.unique(span_hashes(entries.text, starts, ends, BYTE_VALUES), return_inverse=True)
        sequences: dict[bytes, list[int]] = {}
        for entry, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            sequences.setdefault(words[a:b].tobytes(), []).append(entry)
        automaton = SuffixAutomaton()
        for entries_of in sequences.values():
            a, b = bounds[entries_of[0]], bounds[entries_of[0] + 1]
            automaton.add(words[a:b].tolist(), int(entries.copies[entries_of].sum()))
        count, link, size = automaton.occurrences(), automaton.link, automaton.length
        spans = []
        for entries_of in sequences.values():
            a, b = int(bounds[entries_of[0]]), int(bounds[entries_of[0] + 1])
            found: list[list[int]] = []  # first and last words, as yet in the sequence's first entry
            for last, (state, matched) in enumerate(automaton.matches(words[a:b].tolist()), a):
                if matched >= length:
                    while size[link[state]] >= length:
                        state = link[state]
                    if count[state] > 1:
                        if found and last - length <= found[-1][1]:
                            found[-1][1] = last
                        else:
                            found.append([last - length + 1, last])
            for first, last in found:
                spans += [(entry, starts[first + bounds[entry] - a] - entries.bounds[entry],
                           ends[last + bounds[entry] - a] - entries.bounds[entry]) for entry in entries_of]
        return tuple(np.array(spans, np.int64).reshape(-1, 3).T)

    return Search(runs, compare, anywhere=True)


def cut_words(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, bytes]:
    """Drop the words inside the spans, which begin and end with a word."""
    edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(text)]
    kept = [word for a, b in zip(edges[::2], edges[1::2]) for word in text[a:b].split()]
    removed = sum(len(text[a:b].split()) for a, b in zip(edges[1:-1:2], edges[2::2]))
    return len(kept) + removed, removed, b" ".join(kept)


def remove_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word of a passage of ``length`` words that also starts anywhere else.

    All occurrences go, also within one document; passages are judged on the
    input.  Words are runs of anything but ASCII white space.  The automata
    travel to no other task: documents' runs come to the shard that can hold a
    match, so neither side is ever sent to all.  Returns doc_id, n_words,
    n_removed and ``kept``, the remaining words joined by one space, in UTF-8.

    Null texts have no words.  Repeated rows repeat each other.  Rows with a
    null id are neither searched nor cut.  An empty table gives an empty result.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM}")
    return remove_repeats(docs, passage_search(length), cut_words, CLEANED, id_col, text_col)
