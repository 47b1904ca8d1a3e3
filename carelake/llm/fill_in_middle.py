"""Fill-in-the-middle training texts: the middle of a document moved to its end.

A text is cut into prefix, middle and suffix at two places drawn from a hash of
its key, so every run cuts it alike. Prefix-suffix-middle (``psm``) and
suffix-prefix-middle (``spm``) texts carry ``MARKERS`` in front of their parts;
``original`` turns either back into the exact text.

The places are counted in units, characters or words. One row's bytes are
counted in fixed blocks, and a Fenwick tree over the blocks holds the units and
characters in them. A binary-lifting descent finds the block of each cut, and
only that block is then read for the exact place, so the cuts of a very long
text cost little more than one pass over it.

Texts that are null or empty, hold a marker themselves, or are not drawn by
``share`` stay plain; a null text becomes an empty one. Equal keys are cut by
the same hash, a null key as an empty one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.textbytes import NOT_SPACE, buffers, row_blocks

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
BLOCK = 1024


def drawn(key: str, seed: int, number: int) -> Column:
    """The ``number``-th of eight 32-bit numbers that belong to a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def character_starts(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def word_starts(data: np.ndarray) -> np.ndarray:
    """The first byte of every word; a word takes the white space after it along."""
    inside = NOT_SPACE[data]
    return inside & ~np.concatenate([[False], inside[:-1]])


UNITS = {"character": character_starts, "word": word_starts}


class BlockCounts:
    """Units and characters of one text, summed in a Fenwick tree over its blocks."""

    def __init__(self, data: np.ndarray, unit: str):
        self.data, self.starts = data, UNITS[unit]
        blocks = np.arange(0, len(data), BLOCK)
        marks = self.starts(data)
        counts = np.stack([np.add.reduceat(m, blocks, dtype=np.int64) for m in (marks, character_starts(data))], axis=1)
        before = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts, axis=0)])
        node = np.arange(len(blocks) + 1)
        self.tree = before - before[node - (node & -node)]
        self.units, self.characters = (int(n) for n in before[-1])

    def cut(self, units: int) -> tuple[int, int]:
        """The byte and the character at which ``units`` units have ended."""
        if units >= self.units:
            return len(self.data), self.characters
        if not units:
            return 0, 0
        block, characters, left = 0, 0, units
        for step in reversed(range((len(self.tree) - 1).bit_length())):
            ahead = block + (1 << step)
            if ahead < len(self.tree) and self.tree[ahead, 0] <= left:
                block, characters, left = ahead, characters + int(self.tree[ahead, 1]), left - int(self.tree[ahead, 0])
        # The next unit starts in this block; one byte before it tells words apart.
        begin = block * BLOCK
        ahead = min(begin, 1)
        marks = np.flatnonzero(self.starts(self.data[begin - ahead:begin + BLOCK])[ahead:])
        return begin + int(marks[left]), characters + int(np.count_nonzero(character_starts(self.data[begin:begin + int(marks[left])])))


def rearranged(body: np.ndarray, form: str, first: int, second: int, unit: str) -> tuple[bytes, int, int | None, int | None]:
    """The output of one text, its units, and the characters before and in its middle."""
    counts = BlockCounts(body, unit) if len(body) else None
    units = counts.units if counts else 0
    if form == "plain":
        return body.tobytes(), units, None, None
    (a, before), (b, until) = (counts.cut(n) for n in sorted((first % (units + 1), second % (units + 1))))
    parts = {PREFIX: body[:a], MIDDLE: body[a:b], SUFFIX: body[b:]}
    order = (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE)
    return b"".join(x for mark in order for x in (mark.encode(), parts[mark].tobytes())), units, before, until - before


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "character",
                   share: int = 90, spm_share: int = 20, seed: int = 1) -> DataFrame:
    """Per document: the key, ``form`` (psm, spm or plain), ``output``, ``n``
    (its units), ``prefix_chars`` and ``middle_chars`` (null if plain).

    ``share`` percent of the documents are rearranged, ``spm_share`` percent of
    these with the suffix first.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | body.contains(marker)
    form = (F.when((body == "") | marked | (drawn(key, seed, 2) % 100 >= share), "plain")
            .when(drawn(key, seed, 3) % 100 < spm_share, "spm").otherwise("psm"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch):
                data, bounds = buffers(part.column("text"))
                forms, first, second = (part.column(c).to_pylist() for c in ("form", "first", "second"))
                rows = [rearranged(data[bounds[i]:bounds[i + 1]], forms[i], first[i], second[i], unit) for i in range(part.num_rows)]
                output, n, before, middle = zip(*rows)
                yield pa.record_batch([part.column("key"), part.column("form"), pa.array(output, pa.binary()).cast(pa.string()),
                                       pa.array(n, pa.int64()), pa.array(before, pa.int64()), pa.array(middle, pa.int64())],
                                      ["key", "form", "output", "n", "prefix_chars", "middle_chars"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), form.alias("form"), drawn(key, seed, 0).alias("first"), drawn(key, seed, 1).alias("second"), body.alias("text"))
            .mapInArrow(rearrange, f"key {kind}, form string, output string, n long, prefix_chars long, middle_chars long")
            .withColumnRenamed("key", key))


def original(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made from."""
    parts = F.split(F.col(output), "|".join(MARKERS), -1)
    return (F.when(F.col(form) == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(F.col(form) == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
            .otherwise(F.col(output)))
