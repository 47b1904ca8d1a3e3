"""A generalised suffix automaton over word codes of a set of items."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class SuffixAutomaton:
    """Tells, while words stream by, which stretches of the items they repeat.

    ``items`` are (name, word hashes) pairs. A window is ``size`` consecutive
    words of an item; an item with fewer words is one window.
    """

    def __init__(self, items: Iterable[tuple[str | None, np.ndarray]], size: int):
        items = [(name, words) for name, words in items if len(words)]
        self.size = size
        self.vocabulary = np.unique(np.concatenate([w for _, w in items] or [np.zeros(0, np.uint64)]))
        coded = [(name, np.searchsorted(self.vocabulary, words)) for name, words in items]
        self.shortest = min([size, *(len(w) for _, w in items)])
        self.pairs = np.unique(np.concatenate([self._pair(w) for _, w in coded] or [np.zeros(0, np.int64)]))
        self.follow: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in coded:
            last = 0
            for code in words.tolist():
                last = self._extend(last, code)
        # Names by the state of a whole window, and by (state, length) of an item shorter than a window.
        self.names: dict[int, set] = {}
        self.whole: dict[int, dict[int, set]] = {}
        for name, words in coded:
            state = 0
            for k, code in enumerate(words.tolist(), 1):
                state = self.follow[state][code]
                if k >= size:
                    self.names.setdefault(self._window(state), set()).add(name)
            if len(words) < size:
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(name)

    def _pair(self, codes: np.ndarray) -> np.ndarray:
        return codes[:-1].astype(np.int64) * len(self.vocabulary) + codes[1:]

    def _add(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.follow.append(follow)
        return len(self.length) - 1

    def _split(self, state: int, code: int) -> int:
        """The state of exactly ``state``'s longest string plus ``code``."""
        old = self.follow[state][code]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._add(self.length[state] + 1, self.link[old], dict(self.follow[old]))
        self.link[old] = new
        while state >= 0 and self.follow[state].get(code) == old:
            self.follow[state][code] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, code: int) -> int:
        if code in self.follow[last]:
            return self._split(last, code)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.follow[last]:
            self.follow[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def _window(self, state: int) -> int:
        """The state of the last ``size`` words of what led to ``state``."""
        while self.length[self.link[state]] >= self.size:
            state = self.link[state]
        return state

    def stretches(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Word codes, and the stretches (first, end) long enough to hold a
        window whose neighbouring words are neighbours in some item too."""
        if not len(self.vocabulary) or not len(words):
            return np.zeros(0, np.int64), []
        codes = np.searchsorted(self.vocabulary, words)
        codes[codes == len(self.vocabulary)] = 0
        known = self.vocabulary[codes] == words
        joined = np.zeros(len(words), bool)  # to the word before
        joined[1:] = known[1:] & known[:-1] & (rows[1:] == rows[:-1])
        at = np.flatnonzero(joined)
        if len(at):
            pair = codes[at - 1].astype(np.int64) * len(self.vocabulary) + codes[at]
            place = np.minimum(np.searchsorted(self.pairs, pair), max(len(self.pairs) - 1, 0))
            joined[at] = (self.pairs[place] == pair) if len(self.pairs) else False
        firsts = np.flatnonzero(known & ~joined)
        breaks = np.flatnonzero(~joined)
        ends = np.append(breaks, len(words))[np.searchsorted(breaks, firsts, "right")]
        long = ends - firsts >= self.shortest
        return codes, list(zip(firsts[long].tolist(), ends[long].tolist()))

    def matches(self, codes: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words inside windows, merged, and the items' names."""
        state = matched = 0
        spans: list[tuple[int, int]] = []
        names: set = set()
        for end, code in enumerate(codes, 1):
            while state and code not in self.follow[state]:
                state = self.link[state]
                matched = self.length[state]
            if code in self.follow[state]:
                state, matched = self.follow[state][code], matched + 1
            longest = 0
            if matched >= self.size:
                longest = self.size
                names |= self.names[self._window(state)]
            if self.whole:
                above = state
                while above > 0:
                    for length, found in self.whole.get(above, {}).items():
                        if length <= matched:
                            names |= found
                            longest = max(longest, length)
                    above = self.link[above]
            if longest:
                first = end - longest
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, end))
        return spans, names
