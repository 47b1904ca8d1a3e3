"""Token ids of whole text columns with a stored tokenizer.

A byte-level BPE tokenizer first splits a text into pieces (a word with the
blank before it, a number, punctuation, white space) and then encodes every
piece on its own. Most pieces recur, so they are found and hashed with numpy
and only pieces not met before go to the ``tokenizers`` library. Tokenizers of
any other make, and texts that contain a special token's own string, go to the
library whole. The ids are the library's in every case.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from carelake.llm.textbytes import buffers, hash_between, prefix_sums

# Pieces remembered per worker process; past this the memory starts anew.
REMEMBERED = 1 << 21

OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that stand as pieces of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def tokenizer_file(folder: str | None, name: str) -> str:
    """A tokenizer's path; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str):
    """Read a tokenizer file on the driver and broadcast it (a few MB, fixed)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@functools.lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    import unicodedata

    kinds = np.fromiter((("L", "N").index(c) + 1 if (c := unicodedata.category(chr(i))[0]) in "LN" else OTHER
                         for i in range(0x110000)), np.uint8, 0x110000)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one printable character:
    itself where Latin-1 prints it, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b if b in printable else next(spare)) for b in range(256)}


def piece_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of all rows start, given code points and row bounds."""
    n = len(codes)
    kinds = character_classes()[codes]
    row_start = np.zeros(n + 1, bool)
    row_start[offsets] = True
    start = row_start[:n].copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before other text is a piece of its own; a blank
    # there belongs to the piece that follows.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~row_start[1:n])
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    quotes = np.flatnonzero((codes[:-1] == 39) & start[:-1] & (kinds[1:] == LETTER) & ~row_start[1:n])
    for q in quotes:
        row_end = offsets[np.searchsorted(offsets, q, "right")]
        after = "".join(map(chr, codes[q + 1:min(q + 3, row_end)]))
        ending = next((e for e in ENDINGS if after.startswith(e)), None)
        if ending:
            start[q + 1] = False
            if q + 1 + len(ending) < n:
                start[q + 1 + len(ending)] = True
    return np.flatnonzero(start)


class Encoder:
    """Encodes text columns; one per worker process."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        made = json.loads(definition)
        split = made.get("pre_tokenizer") or {}
        self.special = [t["content"] for t in made.get("added_tokens", [])]
        self.by_piece = (made["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space", True) and not made.get("normalizer"))
        self.letters = byte_letters()
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.bounds = np.zeros(1, np.int64)
        self.order = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, and the rows' bounds in them. Null is empty."""
        data, offsets = buffers(texts)
        raw = data.tobytes()
        if not self.by_piece or any(s.encode() in raw for s in self.special):
            found = self.tokenizer.encode_batch([t or "" for t in texts.to_pylist()], add_special_tokens=False)
            sizes = np.fromiter((len(e.ids) for e in found), np.int64, len(found))
            flat = np.fromiter((i for e in found for i in e.ids), np.int32, int(sizes.sum()))
            return flat, np.concatenate([[0], np.cumsum(sizes)])
        if not raw:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        text = raw.decode("utf-8")
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(codes) < len(data):
            before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            offsets = before[offsets]
        starts = piece_starts(codes, offsets)
        ends = np.append(starts[1:], len(codes))
        keys = hash_between(prefix_sums(codes.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(1)), starts, ends)
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        place = self.places(distinct, text, starts[first], ends[first])[which]
        sizes = self.bounds[place + 1] - self.bounds[place]
        after = np.cumsum(sizes)
        flat = self.ids[np.repeat(self.bounds[place] - after + sizes, sizes) + np.arange(after[-1])]
        return flat, np.concatenate([[0], after])[np.searchsorted(starts, offsets)]

    def places(self, keys: np.ndarray, text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of these distinct pieces are kept; new pieces are encoded."""
        if len(self.keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        if len(new):
            encode = self.tokenizer.model.tokenize
            found = [[t.id for t in encode(text[s:e].encode().decode("latin-1").translate(self.letters))]
                     for s, e in zip(starts[new].tolist(), ends[new].tolist())]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            order = np.arange(len(self.order), len(self.order) + len(new))
            self.ids = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), np.int32, int(sizes.sum()))])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
            self.keys, self.order = np.insert(self.keys, at[new], keys[new]), np.insert(self.order, at[new], order)
            at = np.searchsorted(self.keys, keys)
        return self.order[at]


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def append_to_rows(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put one more id after each row's ids."""
    return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))
