"""A suffix automaton over several word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """All substrings of several word sequences, grown one word at a time."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [0]

    def _state(self, length: int, link: int, step: dict[int, int]) -> int:
        self.next.append(step)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached from ``state`` by ``word``, holding exactly the strings one longer."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: Iterable[int], copies: int = 1) -> None:
        """Add a sequence that occurs ``copies`` times."""
        last = 0
        for word in words:
            last = self.extend(last, word)
            self.ends[last] += copies

    def occurrences(self) -> list[int]:
        """How often the strings of each state occur in all sequences."""
        counts = self.ends.copy()
        for state in sorted(range(1, len(counts)), key=self.length.__getitem__, reverse=True):
            counts[self.link[state]] += counts[state]
        return counts

    def extend(self, last: int, word: int) -> int:
        """Append ``word`` after the sequence that ends in state ``last`` (0: a new sequence)."""
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest suffix that occurs in the sequences."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length
