"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A document is the set of its distinct five-word shingles (white-space words,
A to Z in lower case); with fewer words, the whole sequence is its one shingle.
Two documents are linked when their sets' Jaccard similarity reaches the
threshold, and everything reachable over links is one component.

1. One pass over the texts hashes the shingles and keeps both the smallest and
   the largest hash under each of 144 permutations: 288 unbiased match
   indicators for half the hashing. They form 48 bands of 6, so a pair at 0.75
   is missed with a chance of 1 in 12,000, a pair at 0.8 with 1 in a million.
2. Documents with the same set are linked at once; one of them stands for all.
3. Documents with an equal band meet in a bucket. First each document is
   compared with one other: of the most central members of its buckets, the one
   most like it. That joins nearly all of a large group of copies.
4. Buckets that still hold several components then compare every member outside
   their main component with all members of other components.

Before texts are read, two summaries rule pairs out. The parity of the shingles
in each of 512 cells differs in no more cells than the sets differ in shingles,
so it loses no link; it settles short and middling texts. For long ones, a
sketch of one bit for 256 of the indicators is off at 0.75 once in a billion.

Null or empty texts have no shingles and are linked with nothing. Rows that
share a key are separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.components import connected_components
from carelake.llm.line_quality import in_row
from carelake.llm.textbytes import LOWER, NOT_SPACE, buffers, hash_spans, hash_windows, mix, row_blocks, rows_of, spans
from carelake.session import new_work_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_SIZE = 48, 6
# Equal documents agree on all sketch bits, unrelated ones on half of them.
SKETCH_BITS, LEAST_EQUAL_BITS = 256, 184
PARITY_BITS = 512
PERMUTATIONS = np.random.Generator(np.random.PCG64(8)).integers(0, 1 << 63, BANDS * BAND_SIZE // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array, words_each: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, and those before each row bound."""
    data, offsets = buffers(texts)
    starts, ends, bounds = spans(NOT_SPACE[data], offsets)
    words, rows, sizes = hash_spans(LOWER[data], starts, ends), rows_of(bounds), np.diff(bounds)
    at, hashes = hash_windows(words, bounds, words_each)
    for size in range(1, words_each):
        if (sizes == size).any():
            short, found = hash_windows(words, bounds, size)
            whole = sizes[rows[short]] == size
            at, hashes = np.concatenate([at, short[whole]]), np.concatenate([hashes, found[whole]])
    _, first = np.unique(in_row(hashes, rows[at]), return_index=True)
    row = rows[at[first]]
    order = np.argsort(row, kind="stable")
    return hashes[first[order]], np.searchsorted(row[order], np.arange(len(bounds)))


def bands(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row with shingles its ``BANDS`` band hashes, and its sketch."""
    filled = bounds[:-1][np.diff(bounds) > 0]
    signature = np.empty((2 * len(PERMUTATIONS), len(filled)), np.uint64)
    if len(filled):
        for k, factor in enumerate(PERMUTATIONS):
            permuted = hashes * factor
            signature[k] = np.minimum.reduceat(permuted, filled)
            signature[k + len(PERMUTATIONS)] = np.maximum.reduceat(permuted, filled)
    total = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(filled), 1)
    for k in range(BAND_SIZE):
        total = mix(total + signature.reshape(BANDS, BAND_SIZE, -1)[:, k])
    bits = np.packbits((signature[:SKETCH_BITS] >> np.uint64(32)).astype(np.uint8).T & 1, axis=1)
    return np.ascontiguousarray(total.T), bits.reshape(-1).view(np.int64).reshape(len(filled), SKETCH_BITS // 64)


def parities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row with shingles, whether each cell holds an odd number of them."""
    filled = bounds[:-1][np.diff(bounds) > 0]
    cells = hashes >> np.uint64(64 - PARITY_BITS.bit_length() + 1)
    bits, words = np.uint64(1) << (cells & np.uint64(63)), cells >> np.uint64(6)
    out = np.zeros((len(filled), PARITY_BITS // 64), np.uint64)
    if len(filled):
        for k in range(out.shape[1]):
            out[:, k] = np.bitwise_xor.reduceat(np.where(words == k, bits, np.uint64(0)), filled)
    return out


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: the size and two hashes of its set, its bands and summaries."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch):
                hashes, bounds = shingles(part.column("text"))
                sizes = np.diff(bounds)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)]) for h in (hashes, mix(hashes + np.uint64(1)))]
                same = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                found, sketch = bands(hashes, bounds)
                filled = np.concatenate([[0], np.cumsum(sizes > 0)])
                lists = [pa.ListArray.from_arrays(pa.array(filled * values.shape[1], pa.int32()), pa.array(values.reshape(-1).view(np.int64))) for values in (found, sketch, parities(hashes, bounds))]
                yield pa.record_batch([part.column("key"), part.column("print"), pa.array(sizes), pa.array(same[0]), pa.array(same[1]), *lists],
                                      ["key", "print", "n_shingles", "set_a", "set_b", "bands", "sketch", "parity"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(sign, f"key {kind}, print long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>, parity array<long>")


def similar(pairs: DataFrame, percent: int, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """Keep the pairs (``a``, ``b``, ``text_a``, ``text_b``) that are linked."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text_a"):
                (left, left_bounds), (right, right_bounds) = (shingles(part.column(c), words_each) for c in ("text_a", "text_b"))
                left_rows, right_rows = rows_of(left_bounds), rows_of(right_bounds)
                shared = np.isin(in_row(left, left_rows), in_row(right, right_rows), assume_unique=True)
                common = np.bincount(left_rows[shared], minlength=part.num_rows)
                union = np.diff(left_bounds) + np.diff(right_bounds) - common
                yield part.select(["a", "b"]).filter(pa.array((100 * common >= percent * union) & (common > 0)))

    return pairs.mapInArrow(confirm, "a long, b long")


def unlike_bits(one: str, other: str, bits: int) -> Column:
    """In how many bits two summaries differ."""
    return sum(F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(bits // 64))


def may_link(percent: int) -> Column:
    """Whether the summaries of ``x`` and ``y`` leave a link possible."""
    low, high = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    return ((100 * low >= percent * high)
            & ((100 + percent) * unlike_bits("x.parity", "y.parity", PARITY_BITS) <= (100 - percent) * (low + high))
            & (unlike_bits("x.sketch", "y.sketch", SKETCH_BITS) <= SKETCH_BITS - LEAST_EQUAL_BITS))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: the key, ``print`` (a hash of its text),
    ``n_shingles``, ``component_id`` (the smallest key of its component) and
    ``row``, with ``first_row`` the one row that stands for the component."""
    spark = docs.sparkSession
    folder = new_work_folder(spark, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    plain = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    signed = stored(signatures(plain).withColumn("row", F.monotonically_increasing_id()), "signatures")

    # The first of several equal sets stands for them.
    sets = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("row").alias("one"))
    own = stored(signed.select("row", "set_a", "set_b").join(sets, ["set_a", "set_b"]).select("row", "one"), "equal")
    firsts = signed.join(own.where("row = one").select("row"), "row", "left_semi")

    members = firsts.select("row", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(sizes, "bucket"), "members")
    # The member with most company is the most central one.
    company = members.groupBy("row").agg(F.sum("size").alias("company"))
    nodes = stored(firsts.join(company, "row").select("row", "key", "print", "company", F.col("n_shingles").alias("n"), "sketch", "parity"), "nodes")
    summary = F.struct("n", "sketch", "parity")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{name}_pairs")
        rows = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
        wanted = nodes.join(rows, "row").select("row", F.col("key").alias("own"), F.col("print").alias("own_print"))
        texts = stored(plain.join(wanted, (F.col("print") == F.col("own_print")) & F.col("key").eqNullSafe(F.col("own")))
                       .select("row", "text").dropDuplicates(["row"]), f"{name}_texts")
        with_texts = (pairs.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
                      .join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b"))
        return stored(similar(with_texts, percent), f"{name}_links")

    ranked = members.select("bucket", "row").join(nodes.select("row", "company"), "row")
    centres = ranked.groupBy("bucket").agg(F.max_by("row", F.struct("company", "row")).alias("b"))
    met = members.join(centres, "bucket").where("row != b").select(F.col("row").alias("a"), "b").distinct()
    likely = (met.join(nodes.select(F.col("row").alias("a"), summary.alias("x")), "a").join(nodes.select(F.col("row").alias("b"), summary.alias("y")), "b")
              .where(may_link(percent)).select("a", "b", unlike_bits("x.sketch", "y.sketch", SKETCH_BITS).alias("unlike")))
    links = linked(likely.groupBy("a").agg(F.min_by("b", F.struct("unlike", "b")).alias("b")), "central")
    labels = connected_components(links).withColumnRenamed("node", "row")

    placed = ranked.join(labels, "row", "left").withColumn("component", F.coalesce("component", "row"))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max_by("component", F.struct("company", "row")).alias("main"))
             .where("low != high").select("bucket", "main"))
    open_members = stored(placed.join(mixed, "bucket").join(nodes.drop("company"), "row")
                          .select("bucket", "main", F.struct("row", "component", "n", "sketch", "parity").alias("x")), "open_members")
    outside = open_members.where("x.component != main").select("bucket", F.col("x").alias("y"))
    rest = (open_members.join(outside, "bucket").where((F.col("x.component") != F.col("y.component")) & may_link(percent))
            .select(F.greatest("x.row", "y.row").alias("a"), F.least("x.row", "y.row").alias("b")).distinct())
    labels = connected_components(links.union(linked(rest, "other"))).withColumnRenamed("node", "row")

    shown = (signed.select("key", "print", "n_shingles", "row").join(own, "row", "left").withColumn("one", F.coalesce("one", "row"))
             .join(labels.withColumnRenamed("row", "one"), "one", "left").withColumn("component", F.coalesce("component", "one")))
    heads = shown.groupBy("component").agg(F.min(F.struct("key", "row")).alias("head"))
    return shown.join(heads, "component").select(F.col("key").alias(key), "print", "n_shingles", F.col("head.key").alias("component_id"), "row", F.col("head.row").alias("first_row"))
