"""Sorted runs of text suffixes: front coding, and merging without rereading.

A run holds suffixes of one length in order. It is front-coded: for each one,
how many bytes it shares with the one before, and the bytes after those.
Runs merge in a loser tree. Every run's head carries the length of the prefix
it shares with the last suffix put out; of two heads with different lengths
the longer one comes first, so known prefixes are never compared again, and
only on equal lengths are the bytes behind them looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_code(suffixes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Code sorted suffixes, one per row of bytes."""
    n, length = suffixes.shape
    shared = np.zeros(n, np.uint8)
    if n > 1:
        differ = suffixes[1:] != suffixes[:-1]
        shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    return shared, suffixes[np.arange(length) >= shared[:, None]].tobytes()


class Run:
    """Reads one front-coded run; ties are ordered by ``extra``, which is
    ascending within equal suffixes."""

    __slots__ = ("shared", "rest", "extra", "length", "at", "place", "suffix", "common", "tie")

    def __init__(self, shared: bytes, rest: bytes, extra: list, length: int):
        self.shared, self.rest, self.extra, self.length = shared, rest, extra, length
        self.at, self.place, self.suffix, self.common = -1, 0, b"", 0
        self.step()

    def step(self) -> bool:
        """Move to the next suffix; ``common`` is what it shares with the last."""
        self.at += 1
        if self.at == len(self.shared):
            self.common = -1  # after everything else
            return False
        common = self.common = self.shared[self.at]
        end = self.place + self.length - common
        self.suffix = self.suffix[:common] + self.rest[self.place:end]
        self.place, self.tie = end, self.extra[self.at]
        return True


def first_difference(a: bytes, b: bytes, start: int) -> int:
    differ = int.from_bytes(a[start:]) ^ int.from_bytes(b[start:])
    return len(a) - (differ.bit_length() + 7) // 8


def play(a: Run, b: Run) -> tuple[Run, Run]:
    """Winner and loser of two heads whose prefixes refer to the same suffix."""
    if a.common != b.common:
        return (a, b) if a.common > b.common else (b, a)
    if a.common < 0:
        return a, b
    common = first_difference(a.suffix, b.suffix, a.common)
    if common == a.length:
        if b.tie < a.tie:
            a, b = b, a
    elif b.suffix[common] < a.suffix[common]:
        a, b = b, a
    b.common = common
    return a, b


def merge(runs: list[Run]) -> Iterator[tuple[int, object]]:
    """All suffixes in order: the length shared with the one before, and the
    suffix's ``extra``."""
    size = 1
    while size < len(runs):
        size *= 2
    runs = runs + [Run(b"", b"", [], 0) for _ in range(size - len(runs))]
    losers: list[Run | None] = [None] * size
    leaf = {id(run): size + i for i, run in enumerate(runs)}
    for run in runs:
        run.common = min(run.common, 0)

    level = runs
    width = size
    while width > 1:
        width //= 2
        winners = []
        for i in range(width):
            won, losers[width + i] = play(level[2 * i], level[2 * i + 1])
            winners.append(won)
        level = winners
    winner = level[0]
    while winner.common >= 0:
        yield winner.common, winner.tie
        node = leaf[id(winner)] // 2
        winner.step()
        while node:
            other = losers[node]
            if winner.common > other.common:
                pass
            elif winner.common < other.common:
                winner, losers[node] = other, winner
            else:
                winner, losers[node] = play(winner, other)
            node //= 2
