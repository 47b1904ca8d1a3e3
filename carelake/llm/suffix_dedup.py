"""Removing long repeated strings from a corpus with sampled, sorted suffixes.

A byte is removed when it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller key, or earlier in the same one. Strings
never cross documents and are judged on the input. The result is exact up to
collisions of 64-bit hashes.

Sorting the suffix at every byte would move hundreds of times the input, so
suffixes are sampled by content. An anchor is a position whose next ``GRAM``
bytes hash lowest among some ``length - GRAM + 1`` neighbouring positions.
Every string of the wanted length then holds an anchor, and equal strings hold
equal anchors at equal places.

1. Documents are packed into compressed blocks. Each block sorts the suffixes
   at its anchors and sends them to their buckets as front-coded runs, one
   suffix for each different surrounding within the block.
2. Each bucket merges its runs in a loser tree (``suffix_runs``). Equal suffixes
   come out side by side. Where the whole surroundings also agree, all but the
   first are repeats. A suffix that stands alone, or whose surroundings all
   agree, settles every string around its first place as not repeated.
3. What is left are the edges of repeats, where one suffix has several
   surroundings. Blocks send these, each with its bytes, and buckets compare
   the strings through them place by place, the earliest first.
4. Blocks take the answers, mark the bytes and give one row per document.

A suffix with its surroundings is sent once per block, so copies in a third of
a corpus are small where they meet; of a passage shared by otherwise different
documents, a few edges for each document meet. Null texts are empty, null keys
come first. Rows that share a key are separate documents in an arbitrary but
fixed order. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.suffix_runs import Run, front_code, merge
from carelake.llm.textbytes import _BYTE_CODES, BLOCK_BYTES, buffers, hash_between, mix, prefix_sums, row_blocks, rows_of, spans
from carelake.session import new_work_folder

LENGTH = 100
GRAM = 24
PACKED_BYTES = 8 << 20
FIRST_KEY = -(1 << 63)
REPEAT, EDGE = 1, 2


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


class Block:
    """Some documents' bytes in key order, read in parts of bounded size."""

    def __init__(self, row: dict, length: int, gram: int):
        self.keys, self.offsets = row["keys"], np.array(row["offsets"], np.int64)
        self.data = np.frombuffer(zstandard.decompress(row["data"], max_output_size=max(1, int(self.offsets[-1]))), np.uint8)
        self.length, self.gram = length, gram

    def key_at(self, places: np.ndarray) -> np.ndarray:
        keys = np.array([FIRST_KEY if k is None else k for k in self.keys], np.int64)
        return keys[np.searchsorted(self.offsets, places, "right") - 1]

    def parts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        first = 0
        while first < len(self.keys):
            last = int(np.searchsorted(self.offsets, self.offsets[first] + BLOCK_BYTES, "right")) - 1
            last = min(max(last, first + 1), len(self.keys))
            begin = int(self.offsets[first])
            yield begin, self.data[begin:self.offsets[last]], self.offsets[first:last + 1] - begin
            first = last

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All anchors' places, a hash of each one's surroundings, and their
        suffixes' first bytes."""
        width = self.length - self.gram + 1
        found = []
        for begin, data, offsets in self.parts():
            if len(data) < self.length:
                continue
            sums = prefix_sums(_BYTE_CODES[data])
            hashes = hash_between(sums, slice(len(data) - self.gram + 1), slice(self.gram, None))
            rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            least = np.where(rows[self.length - 1:] == rows[:len(data) - self.length + 1], lowest(hashes, width), 0)
            edge = np.zeros(width - 1, np.uint64)
            places = np.flatnonzero(~lowest(~np.concatenate([edge, least, edge]), width) == hashes)
            row = rows[places]
            left, right = np.minimum(places - offsets[row], width - 1), np.minimum(offsets[row + 1] - places, self.length)
            around = hash_between(sums, places - left, places + right) + (left * 1_000_003 + right).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            found.append((places + begin, mix(around), data[places[:, None] + np.arange(self.gram)]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, self.gram), np.uint8)
        return tuple(np.concatenate(x) for x in zip(*found))

    def judged(self, answers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of settled repeats begin (+1) and end (-1), and the edges."""
        places, around, _ = self.anchors()
        _, first, which = np.unique(around, return_index=True, return_inverse=True)
        mark = np.zeros(len(first), np.uint8)
        if len(answers[0]):
            mark[which[np.searchsorted(places, answers[0])]] = answers[1]
        marks = mark[which]
        marks[first[which] != np.arange(len(which))] = REPEAT  # the block itself has it earlier
        change = np.zeros(len(self.data) + 1, np.int32)
        left, right = self.reach(places[marks == REPEAT])
        np.add.at(change, places[marks == REPEAT] - left, 1)
        np.add.at(change, places[marks == REPEAT] + right, -1)
        return change, places[marks == EDGE]

    def reach(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far strings through these anchors go to each side."""
        row = np.searchsorted(self.offsets, places, "right") - 1
        return np.minimum(places - self.offsets[row], self.length - self.gram), np.minimum(self.offsets[row + 1] - places, self.length)

    def surroundings(self, places: np.ndarray) -> np.ndarray:
        """The bytes around these anchors, one row each; zeros beyond a document."""
        left, right = self.reach(places)
        at = np.arange(self.gram - self.length, self.length)
        inside = (at >= -left[:, None]) & (at < right[:, None])
        return np.where(inside, self.data[np.where(inside, places[:, None] + at, 0)], 0).astype(np.uint8)


def pack_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Compressed blocks of whole documents, in key order within the block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in row_blocks(batch, limit=PACKED_BYTES):
                part = part.take(pc.sort_indices(part, [("key", "ascending")], null_placement="at_start"))
                data, offsets = buffers(part.column("text"))
                yield pa.record_batch([pa.array([number]), pa.array([part.column("key").to_pylist()], pa.list_(pa.int64())), pa.array([offsets]),
                                       pa.array([zstandard.compress(data.tobytes(), 3)], pa.binary())], ["block", "keys", "offsets", "data"])
                number += 1

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(pack, "block long, keys array<long>, offsets array<long>, data binary"))


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for _, rows in groupby((row for batch in batches for row in batch.to_pylist()), itemgetter("bucket")):
        yield list(rows)


def answer_rows(found: dict[int, tuple[list, list]], kind: type | str = np.uint8) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(found), pa.int64()), pa.array([np.array(p, "<u4").tobytes() for p, _ in found.values()], pa.binary()),
                            pa.array([np.array(m, kind).tobytes() for _, m in found.values()], pa.binary())], ["block", "places", "marks"])


def merge_suffixes(batches: Iterator[pa.RecordBatch], gram: int) -> Iterator[pa.RecordBatch]:
    """Tell blocks which of their suffixes are repeats, and which are edges."""
    for rows in by_bucket(batches):
        found: dict[int, tuple[list, list]] = {}

        def tell(entry: tuple, mark: int) -> None:
            places, marks = found.setdefault(entry[2], ([], []))
            places.append(entry[3])
            marks.append(mark)

        runs = [Run(r["shared"], r["rest"], list(zip(np.frombuffer(r["around"], "<u8").tolist(), np.frombuffer(r["keys"], "<i8").tolist(), repeat(r["block"]),
                                                     np.frombuffer(r["places"], "<u4").tolist())), gram) for r in rows]
        first = last = None
        for common, entry in merge(runs):
            if common < gram:
                first = last = entry
            elif entry[0] == last[0]:
                tell(entry, REPEAT)
            else:
                if first:
                    tell(first, EDGE)
                    first = None
                tell(entry, EDGE)
                last = entry
        yield answer_rows(found)


def compare_edges(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Tell blocks which bytes at their edges lie in strings that start earlier."""
    back = length - gram
    for rows in by_bucket(batches):
        keys, places, left, right = (np.concatenate([np.frombuffer(r[c], t) for r in rows]) for c, t in (("keys", "<i8"), ("places", "<u4"), ("left", "<u4"), ("right", "<u4")))
        block = np.repeat([r["block"] for r in rows], [len(r["places"]) // 4 for r in rows])
        text = np.concatenate([np.frombuffer(zstandard.decompress(r["rest"]), np.uint8).reshape(-1, back + length) for r in rows])
        order = np.lexsort((places, block, keys))
        places, left, right, block, text = places[order].astype(np.int64), left[order], right[order], block[order], text[order]
        hashes = np.empty((back + 1, len(order)), np.uint64)
        for first in range(0, len(order), 4096):
            part = text[first:first + 4096]
            starts = np.arange(len(part)) * part.shape[1]
            sums = prefix_sums(_BYTE_CODES[part.reshape(-1)])
            for d in range(back + 1):
                hashes[d, first:first + 4096] = hash_between(sums, starts + back - d, starts + back - d + length)
        again = np.zeros((back + 3, len(order)), bool)  # by bytes before the anchor, with an empty row on each side
        for d in range(back + 1):
            whole = np.flatnonzero((left >= d) & (right >= length - d))
            _, first, which = np.unique(hashes[d, whole], return_index=True, return_inverse=True)
            again[d + 1, whole] = first[which] != np.arange(len(whole))
        near, edge = np.nonzero((again[1:] & ~again[:-1]).T)  # each run of neighbouring strings is one span
        _, far = np.nonzero((again[:-1] & ~again[1:]).T)
        found: dict[int, tuple[list, list]] = {}
        for b, start, end in zip(block[near].tolist(), (places[near] - far + 1).tolist(), (places[near] - edge + length).tolist()):
            starts, ends = found.setdefault(b, ([], []))
            starts.append(start)
            ends.append(end)
        yield answer_rows(found, "<u4")


RUNS = "bucket int, block long, around binary, keys binary, places binary, left binary, right binary, shared binary, rest binary"
ARROW_RUNS = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in ("around", "keys", "places", "left", "right", "shared", "rest"))])


def dealt(number: int, block: Block, buckets: int, places: np.ndarray, suffixes: np.ndarray, around: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The block's anchors by bucket: sorted runs of suffixes if ``around`` (a
    hash of each one's surroundings) is given, else edges with their bytes."""
    if around is not None:
        first = np.unique(around, return_index=True)[1]
        places, suffixes, around = places[first], suffixes[first], around[first]
    padded = np.zeros((len(places), -(-suffixes.shape[1] // 8) * 8), np.uint8)
    padded[:, :suffixes.shape[1]] = suffixes
    columns = list(padded.view(">u8").astype(np.uint64).T)
    bucket = np.zeros(len(places), np.uint64)
    for column in columns:
        bucket = mix(bucket + column)
    bucket %= np.uint64(buckets)
    order = np.lexsort((around, *columns[::-1], bucket) if around is not None else (bucket,))
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1).astype(np.uint64))
    keys = block.key_at(places)
    for b in np.flatnonzero(np.diff(bounds)).tolist():
        mine = order[bounds[b]:bounds[b + 1]]
        row = {"bucket": b, "block": number, "keys": keys[mine].astype("<i8").tobytes(), "places": places[mine].astype("<u4").tobytes()}
        if around is not None:
            shared, rest = front_code(suffixes[mine])
            row |= {"around": around[mine].astype("<u8").tobytes(), "shared": shared.tobytes(), "rest": rest}
        else:
            left, right = block.reach(places[mine])
            row |= {"left": left.astype("<u4").tobytes(), "right": right.astype("<u4").tobytes(), "rest": zstandard.compress(block.surroundings(places[mine]).tobytes(), 3)}
        yield pa.RecordBatch.from_pylist([row], schema=ARROW_RUNS)


def send_suffixes(number: int, block: Block, buckets: int) -> Iterator[pa.RecordBatch]:
    places, around, suffixes = block.anchors()
    yield from dealt(number, block, buckets, places, suffixes, around)


def send_edges(number: int, block: Block, buckets: int, answers: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    _, places = block.judged(answers)
    yield from dealt(number, block, buckets, places, block.data[places[:, None] + np.arange(block.gram)], None)


def removed_bytes(block: Block, suffixes: tuple[np.ndarray, np.ndarray], edges: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    change, _ = block.judged(suffixes)
    np.add.at(change, edges[0], 1)
    np.add.at(change, edges[1], -1)
    return np.cumsum(change[:-1]) > 0


def read_answers(rows: list[dict] | None, kind: type | str = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    places, marks = (b"".join(r[c] for r in rows or []) for c in ("places", "marks"))
    return np.frombuffer(places, "<u4").astype(np.int64), np.frombuffer(marks, kind)


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, key: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """One row per document: the key, ``n_bytes``, ``n_removed``, the removed
    ``spans`` (first and end byte, flattened), ``kept_sha256`` and, if wanted,
    the ``kept`` bytes (a span may split a character)."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_work_folder(spark, "suffix_dedup")
    pack_blocks(docs, key, text).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield row, Block(row, length, gram)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in each_block(batches):
            yield from send_suffixes(row["block"], block, buckets)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in each_block(batches):
            yield from send_edges(row["block"], block, buckets, read_answers(row["suffixes"]))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in each_block(batches):
            removed = removed_bytes(block, read_answers(row["suffixes"]), read_answers(row["edges"], "<u4"))
            begin, end, bounds = spans(removed, block.offsets)
            lost = np.stack([begin, end], 1) - np.repeat(block.offsets[rows_of(bounds)][:, None], 2, 1)
            kept = [block.data[a:b][~removed[a:b]].tobytes() for a, b in zip(block.offsets, block.offsets[1:])]
            sizes = np.diff(block.offsets)
            columns = [pa.array(block.keys, pa.int64()), pa.array(sizes), pa.array(sizes - np.array(list(map(len, kept)))),
                       pa.ListArray.from_arrays(pa.array(2 * bounds, pa.int32()), pa.array(lost.reshape(-1))), pa.array([hashlib.sha256(k).hexdigest() for k in kept])]
            names = ["key", "n_bytes", "n_removed", "spans", "kept_sha256"]
            yield pa.record_batch([*columns, pa.array(kept, pa.binary())], [*names, "kept"]) if with_text else pa.record_batch(columns, names)

    def gathered(answers: DataFrame, name: str) -> DataFrame:
        # At most one row for each bucket.
        return answers.groupBy("block").agg(F.collect_list(F.struct("places", "marks")).alias(name))

    def exchange(runs: DataFrame, answer, name: str) -> DataFrame:
        (runs.repartitionById(buckets, "bucket").sortWithinPartitions("bucket")
         .mapInArrow(answer, "block long, places binary, marks binary").write.parquet(f"{folder}/{name}"))
        return gathered(spark.read.parquet(f"{folder}/{name}"), name)

    settled = blocks.join(exchange(blocks.mapInArrow(suffixes, RUNS), lambda rows: merge_suffixes(rows, gram), "suffixes"), "block", "left")
    compared = exchange(settled.mapInArrow(edges, RUNS), lambda rows: compare_edges(rows, length, gram), "edges")
    schema = "key long, n_bytes long, n_removed long, spans array<long>, kept_sha256 string" + ", kept binary" * with_text
    return (settled.join(compared, "block", "left")
            .mapInArrow(finish, schema).withColumnRenamed("key", key))
