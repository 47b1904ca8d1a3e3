"""Quality rules: a text's own measures and lines repeated across a host.

Two kinds of rule reject a document:

* its own text is too short or repeats itself (``BASE_RULES``);
* it is depleted: without the lines that many different documents of its host
  share, next to nothing is left.

Lines are compared by a hash of their words in lower case without digits. A
line is counted once per document and host, and the documents behind it must
differ: copies of one document would otherwise make all its lines look like
boilerplate. So documents with most of their words in common lines count once
for each distinct set of such lines, and all others count one by one. Counts
are pre-aggregated and only lines above the limit travel further, so neither a
large host nor a line in every document gathers in one task.

``without_boilerplate`` drops the rejected documents and takes the shared lines
out of the others.

Null or empty texts have no words and fail the length rule. Rows that share a
key are separate documents. A null host is a host of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.textbytes import (LOWER, NOT_SPACE, buffers, hash_spans, hash_windows, mix, row_blocks,
                                    rows_of, spans)
from carelake.session import new_work_folder

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
DIGITS = (np.arange(256) >= 48) & (np.arange(256) < 58)

# A line is boilerplate from this many different documents of one host on.
LINE_DOCUMENTS = 50
# A document is depleted when boilerplate holds this share of its words and
# fewer than MIN_WORDS others remain.
BOILERPLATE_SHARE = 0.8
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def base_failed() -> Column:
    """The document fails on its own text."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def in_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Tie hashes to their rows, so equal values of different rows differ."""
    return mix(values + rows.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, its first position and how often it occurs."""
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[which], count[which]


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of item values for each row."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(sums[bounds])


def normalised_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bounds of each line that is not empty, the lines before each row
    bound, and a hash of each line's letters in order, digits left out."""
    begin, end, bounds = spans(data != 10, offsets)
    letters = np.where(NOT_SPACE[data] & ~DIGITS[data], LOWER[data], 0)
    kept = np.flatnonzero(letters)
    return begin, end, bounds, hash_spans(letters[kept], np.searchsorted(kept, begin), np.searchsorted(kept, end))


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The measures of each text, and its distinct lines: hashes, words in the
    line over all its copies, and the lines before each row bound."""
    data, offsets = buffers(texts)
    starts, ends, bounds = spans(NOT_SPACE[data], offsets)
    rows, n_words = rows_of(bounds), np.diff(bounds)
    characters = NOT_SPACE[data] & ((data & 0xC0) != 0x80)

    at, windows = hash_windows(hash_spans(data, starts, ends), bounds, 3)
    repeated = at[occurrences(in_row(windows, rows[at]))[1] > 1]
    in_repeat = np.zeros(len(starts), bool)
    for k in range(3):
        in_repeat[repeated + k] = True

    begin, end, line_bounds, alike = normalised_lines(data, offsets)
    first_word = np.searchsorted(starts, begin)
    words = np.searchsorted(starts, end) - first_word
    filled = words > 0
    line_rows = rows_of(line_bounds)
    exact = in_row(hash_spans(data, begin, end), line_rows)[filled]
    copies = np.zeros(len(begin), bool)
    copies[filled] = occurrences(exact)[0] != np.arange(len(exact))

    keys = in_row(alike, line_rows)[filled]
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    total = np.bincount(which, weights=words[filled], minlength=len(first)).astype(np.int64)
    order = np.argsort(first)
    at = np.flatnonzero(filled)[first[order]]
    lines = alike[at], total[order], np.searchsorted(at, line_bounds)
    return {"n_words": n_words, "word_chars": per_row(characters, offsets), "n_symbols": per_row(SYMBOLS[data], offsets),
            "n_dup_lines": per_row(copies, line_bounds), "n_repeat_words": per_row(in_repeat, bounds)}, lines


def host_hash(host: str) -> Column:
    return F.coalesce(F.xxhash64(F.col(host)), F.lit(0))


def profiles(docs: DataFrame, host: str, text: str, key: str) -> DataFrame:
    """Measures of every document and the hashes and sizes of its lines."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch):
                found, (hashes, words, bounds) = measure(part.column("text"))
                offsets = pa.array(bounds, pa.int32())
                yield pa.record_batch([part.column("key"), part.column("print"), part.column("host"), *(pa.array(v) for v in found.values()),
                                       pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64))),
                                       pa.ListArray.from_arrays(offsets, pa.array(words.astype(np.int32)))],
                                      ["key", "print", "host", *found, "lines", "line_words"])

    return (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), host_hash(host).alias("host"), F.col(text).alias("text"))
            .mapInArrow(profile, f"key {docs.schema[key].dataType.simpleString()}, print long, host long, {MEASURES}, lines array<long>, line_words array<int>"))


def judge(docs: DataFrame, host: str = "source", text: str = "text", key: str = "doc_id",
          line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """One row per document: the key, ``print`` (a hash of its text), its
    measures, ``base_failed``, ``boilerplate_words`` and ``kept``."""
    return verdicts(docs, host, text, key, line_documents).drop("host", "boilerplate").withColumnRenamed("key", key)


def verdicts(docs: DataFrame, host: str, text: str, key: str, line_documents: int) -> DataFrame:
    """What ``judge`` tells, with the hashes of the host and of the document's
    boilerplate lines (``boilerplate``, null if it has none)."""
    spark = docs.sparkSession
    folder = new_work_folder(spark, "line_profiles")
    profiles(docs, host, text, key).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    profile = spark.read.parquet(folder)

    lines = profile.select("row", "host", "n_words", F.explode(F.arrays_zip("lines", "line_words")).alias("x")).select(
        "row", "n_words", F.xxhash64("host", "x.lines").alias("line"), F.col("x.lines").alias("own"), F.col("x.line_words").alias("words"))
    often = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= line_documents)
    common = lines.join(often, "line")
    speaker = common.groupBy("row").agg(F.when(2 * F.sum("words") > F.first("n_words"), F.bit_xor(F.xxhash64("line")))
                                        .otherwise(F.col("row")).alias("speaker"))
    boilerplate = (common.join(speaker, "row").groupBy("line", "speaker").agg(F.lit(1).alias("one"))
                   .groupBy("line").agg(F.count("one").alias("speakers")).where(F.col("speakers") >= line_documents).select("line"))
    removed = common.join(boilerplate, "line").groupBy("row").agg(F.sum("words").alias("boilerplate_words"), F.collect_list("own").alias("boilerplate"))

    left = F.col("n_words") - F.col("boilerplate_words")
    depleted = (F.col("boilerplate_words") > BOILERPLATE_SHARE * F.col("n_words")) & (left < MIN_WORDS)
    return (profile.drop("lines", "line_words").join(removed, "row", "left").drop("row")
            .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~depleted))


def without_boilerplate(docs: DataFrame, host: str = "source", text: str = "text", key: str = "doc_id",
                        line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """The kept documents, their texts without boilerplate lines.

    The columns stay as they were; texts without such lines are unchanged.
    """
    names = docs.columns
    plain = docs.toDF(*(f"_{i}" for i in range(len(names))))
    own, body, site = (f"_{names.index(c)}" for c in (key, text, host))
    # Rows alike in key, text and host share a verdict.
    found = (verdicts(docs, host, text, key, line_documents).where(~F.col("kept") | F.col("boilerplate").isNotNull())
             .select("key", "print", "host", "kept", "boilerplate").dropDuplicates(["key", "print", "host"]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, body):
                marked = part.column("boilerplate")
                if marked.null_count < part.num_rows:
                    part = part.set_column(part.schema.get_field_index(body), part.schema.field(body), without_lines(part.column(body), marked))
                yield part.drop_columns(["boilerplate"])

    joined = plain.join(found, (F.xxhash64(body) == found["print"]) & (host_hash(site) == found["host"]) & plain[own].eqNullSafe(found["key"]), "left")
    return joined.where(F.coalesce("kept", F.lit(True))).select(*plain.columns, "boilerplate").mapInArrow(cut, plain.schema).toDF(*names)


def without_lines(texts: pa.Array, unwanted: pa.Array) -> pa.Array:
    """The texts without the lines whose hashes are listed for their row."""
    _, _, bounds, alike = normalised_lines(*buffers(texts))
    out = texts.to_pylist()
    for row, hashes in enumerate(unwanted.to_pylist()):
        if hashes:
            stays = iter(~np.isin(alike[bounds[row]:bounds[row + 1]].view(np.int64), hashes))
            out[row] = "\n".join(line for line in out[row].split("\n") if not line or next(stays))
    return pa.array(out, texts.type)
