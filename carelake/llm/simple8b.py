"""Word-aligned packing of token ids (Simple-8b with escapes).

Every 64-bit word holds a 4-bit selector and as many ids as fit into the other
60 bits at one width: 60 ids of 1 bit, 30 of 2, ... 1 of 60. Ids go in frames
of ``FRAME``; each frame starts on a new word, and the words' frame offsets
are kept, so any frame decodes on its own. A slot of all ones is an escape:
the id is taken from the escape list. This keeps a few large ids from widening
all their neighbours.
"""

from __future__ import annotations

import numpy as np

FRAME = 4096
SLOTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE_BITS = 15


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack unsigned 32-bit ids; returns words, frame offsets and escapes."""
    n = len(ids)
    frames = -(-n // FRAME)
    stride = FRAME + int(SLOTS[0])
    values = np.zeros((frames, stride), np.uint64)
    flat = np.zeros(frames * FRAME, np.uint64)
    flat[:n] = ids
    values[:, :FRAME] = flat.reshape(frames, FRAME)
    values = values.reshape(-1)
    escaped = values >= np.uint64((1 << ESCAPE_BITS) - 1)
    width = np.where(escaped, 1, np.ceil(np.log2(values.astype(np.float64) + 2))).astype(np.int8)
    width[values == 0] = 1
    at = np.arange(len(values))
    width[at % stride >= FRAME] = 0
    width[(at % stride) + (at // stride) * FRAME >= n] = 0

    take = np.ones(len(values), np.int64)
    for slots in SLOTS[::-1][1:]:
        wide = np.concatenate([[0], np.cumsum(width > 60 // slots, dtype=np.int32)])
        fits = wide[slots:] == wide[:-slots]
        take[:len(fits)][fits] = slots
    follow = (at + take).tolist()
    starts, first_words = [], []
    for frame in range(frames):
        first_words.append(len(starts))
        place, end = frame * stride, frame * stride + min(FRAME, n - frame * FRAME)
        while place < end:
            starts.append(place)
            place = follow[place]
    starts = np.array(starts, np.int64)
    words = np.zeros(len(starts), np.uint64)
    taken = take[starts]
    for selector, slots in enumerate(SLOTS):
        mine = np.flatnonzero(taken == slots)
        if len(mine):
            bits = 60 // int(slots)
            cells = starts[mine][:, None] + np.arange(slots)
            codes = np.where(escaped[cells], np.uint64((1 << bits) - 1), values[cells]) << (np.arange(slots, dtype=np.uint64) * np.uint64(bits))
            words[mine] = np.bitwise_or.reduce(codes, axis=1) | np.uint64(selector << 60)
    return words, np.array(first_words, np.int32), values[escaped].astype(np.uint32)


def decode(words: np.ndarray, first_words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The n ids that ``encode`` packed, all words of one width at a time."""
    out = np.zeros(n, np.uint32)
    if not n:
        return out
    selectors = (words >> np.uint64(60)).astype(np.int64)
    sizes = SLOTS[selectors]
    before = np.cumsum(sizes) - sizes
    frame = np.repeat(np.arange(len(first_words)), np.diff(np.append(first_words, len(words))))
    base = before - before[first_words][frame] + frame * FRAME
    limit = np.minimum((frame + 1) * FRAME, n)
    escape = np.zeros(n, bool)
    for selector, slots in enumerate(SLOTS):
        mine = np.flatnonzero(selectors == selector)
        if len(mine):
            bits = 60 // int(slots)
            ones = np.uint64((1 << bits) - 1)
            codes = (words[mine][:, None] >> (np.arange(slots, dtype=np.uint64) * np.uint64(bits))) & ones
            cells = base[mine][:, None] + np.arange(slots)
            real = cells < limit[mine][:, None]
            out[cells[real]] = codes[real]
            escape[cells[real]] = codes[real] == ones
    out[escape] = escapes
    return out
