"""Packing token ids into training windows with little padding.

Every document's ids (with an end id) are first cut into full windows, each a
sequence of its own. What is left of each document stays whole and goes, the
longest first, into the open window that it fills best: a segment tree over
remaining capacities finds the tightest window with room in a few steps.

Pieces are dealt out by a hash of their document and packed in blocks of a
fixed number, so a task's memory is bounded and no task needs the whole
corpus. Null texts count as empty and give a piece with just the end id; rows
with the same key are separate documents; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.textbytes import row_blocks
from carelake.llm.tokens import append_to_rows, encoder, share_tokenizer

PIECES = "key long, start long, length long, ids_crc32 long, doc_tokens long"
# Pieces packed together; more gain next to nothing in padding.
TOGETHER = 1 << 19


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree of counts."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.at: list[list[int]] = [[] for _ in range(self.size)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.at[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room for ``length``."""
        count, node = self.count, length + self.size
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return self.at[room].pop(), room


def best_fit(lengths: Iterable[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its place there; none is over capacity."""
    lengths = np.asarray(lengths, np.int64)
    windows, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, tree = 0, OpenWindows(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        window, room = (length < capacity and tree.take(length)) or (opened, capacity)
        opened += window == opened
        windows[i], places[i] = window, capacity - room
        if room > length:
            tree.put(window, room - length)
    return windows, places


def token_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document's ids into full windows and a rest."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(shared.value)
        for batch in batches:
            for block in row_blocks(batch):
                ids, bounds = append_to_rows(*tool.encode(block.column("text")), end_id)
                ids = ids.astype("<u4")
                sizes = np.diff(bounds)
                pieces = -(-sizes // window)
                row = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(window, sizes[row] - start)
                first = bounds[row] + start
                sums = [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(first.tolist(), length.tolist())]
                yield pa.record_batch([block.column("key").take(pa.array(row)), pa.array(start), pa.array(length),
                                       pa.array(sums, pa.int64()), pa.array(sizes[row])], ["key", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every piece of every document a sequence and an offset there.

    Returns the key, ``start`` and ``length`` (the piece in its document's
    ids), ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            table = pa.Table.from_batches(held).combine_chunks()
            windows, places = best_fit(table.column("length").to_numpy(), window)
            table = table.append_column("sequence_id", pa.array(windows + next_id)).append_column("offset", pa.array(places))
            next_id += int(windows.max()) + 1
            held.clear()
            yield from table.to_batches()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= TOGETHER:
                yield from flush()
        if held:
            yield from flush()

    pieces = token_pieces(docs, tokenizer, window, end_id, key, text)
    return (pieces.repartition("key").mapInArrow(pack, PIECES + ", sequence_id long, offset long")
            .withColumnRenamed("key", key))
