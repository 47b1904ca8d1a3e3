"""Finding and removing benchmark items in a corpus.

Texts are compared as words: runs of letters, digits and non-ASCII characters,
with A to Z in lower case. A suffix automaton of the items is broadcast and
every document's words stream through it; where the longest match reaches a
whole window (ten words, or a shorter item in full) those words are hit. The
items are taken in blocks of bounded size, each with an automaton of its own
and one pass over the documents, stored before the next one starts, so a large
benchmark costs passes, not memory.

Null or empty texts have no words and no hits. Items without words match
nothing. Rows that share a key are separate documents. Without items, nothing
is hit; without documents, the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.automaton import SuffixAutomaton
from carelake.llm.textbytes import ALPHANUMERIC, LOWER, buffers, hash_spans, row_blocks, rows_of, spans
from carelake.session import new_work_folder

WINDOW = 10
# Item words per automaton: some 200 MB in each worker.
BLOCK_WORDS = 400_000


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their byte bounds, and the words before each row bound."""
    data, offsets = buffers(texts)
    starts, ends, bounds = spans(ALPHANUMERIC[data], offsets)
    return hash_spans(LOWER[data], starts, ends), starts, ends, bounds


def item_blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """The items' word hashes, block by block, each small enough to broadcast."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch):
                hashes, _, _, bounds = hashed_words(block.column("text"))
                yield pa.record_batch([block.column("name"), pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], ["name", "words"])

    hashed = (items.select(F.col(key).cast("string").alias("name"), F.col(text).alias("text"))
              .mapInArrow(words, "name string, words binary").where(F.length("words") > 0))
    total = hashed.agg(F.coalesce(F.sum(F.length("words")), F.lit(0)) / 8).first()[0]
    count = int(total // BLOCK_WORDS) + 1
    for block in range(count):
        rows = hashed.where(F.pmod(F.xxhash64("words"), F.lit(count)) == block).toLocalIterator()
        yield [(row.name, np.frombuffer(row.words, np.uint64)) for row in rows]


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add to every document what it shares with the items.

    New columns: ``n_words``; ``hits``, the first and the end word of every
    hit span, flattened; ``items``, the sorted names of the items found. They
    replace columns of the same names.
    """
    added = ["n_words", "hits", "items"]
    kept = [c for c in docs.columns if c not in added]
    # Positional names keep any column of the caller out of the way.
    found = docs.select(*(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"))
    at = f"_{kept.index(text)}"
    folder, shared = new_work_folder(docs.sparkSession, "decontamination"), None
    for number, block in enumerate(item_blocks(items, item_key, item_text)):
        if shared:
            found.write.parquet(f"{folder}/{number}")
            found = docs.sparkSession.read.parquet(f"{folder}/{number}")
            shared.destroy()
        shared = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(block, window))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in row_blocks(batch, at):
                    yield _search(part, at, shared.value)

        found = found.mapInArrow(search, found.schema)
    return found.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(kept)), *added)


def _search(part: pa.RecordBatch, text: str, automaton: SuffixAutomaton) -> pa.RecordBatch:
    words, _, _, bounds = hashed_words(part.column(text))
    rows = rows_of(bounds)
    codes, stretches = automaton.stretches(words, rows)
    hits, names = {}, {}
    for first, end in stretches:
        spans_found, names_found = automaton.matches(codes[first:end].tolist())
        if spans_found:
            row = int(rows[first])
            hits.setdefault(row, []).extend((a + first - int(bounds[row]), b + first - int(bounds[row])) for a, b in spans_found)
            names.setdefault(row, set()).update(n for n in names_found if n is not None)
    columns = {name: part.column(name) for name in part.schema.names}
    columns["n_words"] = pa.array(np.diff(bounds))
    if hits:
        old_hits, old_names = columns["hits"].to_pylist(), columns["items"].to_pylist()
        for row, found in hits.items():
            old_hits[row] = merged([*found, *zip(old_hits[row][::2], old_hits[row][1::2])])
            old_names[row] = sorted({*old_names[row], *names[row]})
        columns["hits"], columns["items"] = pa.array(old_hits, pa.list_(pa.int64())), pa.array(old_names, pa.list_(pa.string()))
    return pa.record_batch(list(columns.values()), list(columns))


def merged(found: list[tuple[int, int]]) -> list[int]:
    """The union of spans, in order, flattened."""
    out: list[int] = []
    for first, end in sorted(found):
        if out and first <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [first, end]
    return out


def hit_words() -> F.Column:
    """The number of words in ``hits``."""
    return F.aggregate(F.transform("hits", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)


def remove_items(docs: DataFrame, items: DataFrame, max_share: float = 0.5, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Cut what documents share with the items out of their texts.

    Documents in which more than ``max_share`` of the words are hit go
    altogether. The columns stay as they were.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, text):
                hits = part.column("hits").to_pylist()
                if any(hits):
                    _, starts, ends, bounds = hashed_words(part.column(text))
                    raw, offsets = buffers(part.column(text))
                    raw, texts = raw.tobytes(), part.column(text).to_pylist()
                    for row, found in enumerate(hits):
                        if found:
                            at, pieces = int(offsets[row]), []
                            for first, end in zip(found[::2], found[1::2]):
                                pieces.append(raw[at:starts[bounds[row] + first]])
                                at = int(ends[bounds[row] + end - 1])
                            texts[row] = b"".join([*pieces, raw[at:offsets[row + 1]]]).decode("utf-8")
                    part = part.set_column(part.schema.get_field_index(text), text, pa.array(texts, part.schema.field(text).type))
                yield part

    names, column = docs.columns, text
    text = f"_{names.index(column)}"
    docs = docs.toDF(*(f"_{i}" for i in range(len(names))))
    found = find_items(docs, items, window, text).where(hit_words() <= F.lit(max_share) * F.col("n_words"))
    return found.mapInArrow(cut, found.schema).select(*docs.columns).toDF(*names)
