"""Documents that share most of their four-word shingles, found by prefixes.

A document is the set of its distinct shingles (white-space words, A to Z in
lower case); with fewer words, the whole sequence is its one shingle. Two
documents are linked when their sets' Jaccard similarity reaches the threshold,
and everything reachable over links is one component. No link is lost.

Shingles are ordered, rare ones first. Two linked documents share ``m``
shingles within the prefixes that are ``m - 1`` longer than needed for a single
match. Each document picks the ``m`` with the lowest estimated cost: a longer
prefix meets more partners, but they have to agree on more before they are
compared. A match also has to stand early enough for both documents' sizes.

* First, shingles with a hash in the lowest fifth stand for all: they are
  counted over all documents and ordered by that count. The few documents that
  have too few of them go on with their lowest other hashes.
* Documents whose prefix reaches a shingle of ``COMMON`` documents or more leave
  that shingle out. Two such documents may share nothing else, so a second
  round counts and orders all shingles of these documents among themselves.
* Large groups are not paired up. Each shingle's documents are compared with
  the one that has the fewest rare shingles, which joins most of a group. After
  that, only documents of different components meet: those outside a shingle's
  largest component with all others, by matching ranges of size.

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
from carelake.llm.near_dedup import shingles, similar
from carelake.llm.textbytes import mix, row_blocks
from carelake.session import new_work_folder

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 85
# The first round looks at this part of all hashes, a little more than a prefix.
SAMPLE = 0.2
COMMON = 64
MATCHES = 1, 2, 4, 8
# Comparing two texts costs as much as reading this many rows of a shingle.
COMPARISON = 32
# Sizes are grouped into ranges of this ratio.
RANGE = 1.04
# Bits that tell most of the texts nobody asks for: 8 MB, however many rows there are.
MARKS = 1 << 26


def shingle_lists(docs: DataFrame, percent: int, sample: float) -> DataFrame:
    """Per row: ``n`` (its shingles), two hashes of the set, ``near`` (the
    sampled shingles) and ``far`` (others in order, where the prefix needs them)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch):
                hashes, bounds = shingles(part.column("text"), SHINGLE_WORDS)
                sizes = np.diff(bounds)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)]) for h in (hashes, mix(hashes + np.uint64(1)))]
                same = [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]
                sampled = hashes >> np.uint64(32) <= np.uint64(int(sample * 0xFFFFFFFF))
                near_bounds = np.concatenate([[0], np.cumsum(sampled)])[bounds]
                missing = np.minimum(sizes, sizes - -(-percent * sizes // 100) + MATCHES[-1]) - np.diff(near_bounds)
                far = [np.zeros(0, np.uint64)] * len(sizes)
                for row in np.flatnonzero(missing > 0):
                    own = slice(bounds[row], bounds[row + 1])
                    far[row] = np.sort(hashes[own][~sampled[own]])[:missing[row]]
                far_bounds = np.concatenate([[0], np.cumsum([len(f) for f in far])])
                lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64)))
                         for at, values in ((near_bounds, hashes[sampled]), (far_bounds, np.concatenate([*far, np.zeros(0, np.uint64)])))]
                yield pa.record_batch([*(part.column(c) for c in part.schema.names if c != "text"), pa.array(sizes), *same, *lists],
                                      [*(c for c in part.schema.names if c != "text"), "n", "set_a", "set_b", "near", "far"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(read, f"{kept}, n long, set_a long, set_b long, near array<long>, far array<long>")


def prefixes(lists: DataFrame, percent: int) -> DataFrame:
    """Per row with shingles that others have: ``n``, ``m`` (the matches it
    asks for) and its prefix's shared shingles ``at`` their places in order."""
    every = (lists.select("row", F.explode("near").alias("shingle"), F.lit(-1).alias("place"))
             .union(lists.select("row", F.posexplode("far").alias("place", "shingle"), F.size("near").alias("before"))
                    .select("row", "shingle", F.col("place") + F.col("before"))))
    often = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    shared = every.join(often, "shingle").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "docs", "shingle"))).alias("shared"),
                                                              F.count_if(F.col("place") < 0).alias("sampled"))
    # Shingles that no other document has come first.
    alone = F.col("near") - F.col("sampled")
    placed = F.transform("shared", lambda s, k: F.struct(F.greatest(s["place"], alone + k).alias("at"), s["docs"].alias("docs"), s["shingle"].alias("shingle")))
    rows = lists.select("row", "n", F.size("near").alias("near")).join(shared, "row").select("row", "n", placed.alias("shared"))
    single = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1

    def choice(m: int) -> Column:
        prefix = F.filter("shared", lambda s: s["at"] < single + (m - 1))
        # Partners of the same size are met only by shingles this early.
        early = F.filter("shared", lambda s: s["at"] < F.col("n") * (100 - percent) / (100 + percent) + m)
        cost = F.aggregate(early, F.lit(0.0), lambda total, s: total + s["docs"] - 1) * (1 + COMPARISON / m)
        return F.when(single + (m - 1) <= F.col("n"), F.struct(cost.alias("cost"), F.lit(m).alias("m"), prefix.alias("prefix")))

    return rows.select("row", "n", F.array_min(F.array(*map(choice, MATCHES))).alias("best")).select("row", "n", "best.m", "best.prefix").where(F.size("prefix") > 0)


def early_enough(a: str, b: str, percent: int) -> Column:
    """A shingle at these places can be among the first matches of a linked pair."""
    both, m = F.col(f"{a}.n") + F.col(f"{b}.n"), F.least(f"{a}.m", f"{b}.m")
    reach = lambda x: (100 + percent) * (F.col(f"{x}.n") - F.col(f"{x}.at") + m - 1) >= percent * both
    return reach(a) & reach(b) & (100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n"))


def matching(pairs: DataFrame) -> DataFrame:
    """Distinct pairs that share as many shingles as they ask for."""
    return (pairs.groupBy(F.greatest("x.row", "y.row").alias("a"), F.least("x.row", "y.row").alias("b"))
            .agg(F.count(F.lit(1)).alias("matches"), F.min(F.least("x.m", "y.m")).alias("m")).where("matches >= m").select("a", "b"))


def size_range(n: Column) -> Column:
    return F.floor(F.log(n) / float(np.log(RANGE))).cast("int")


def across_components(rows: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of rows that share a shingle but no component."""
    placed = rows.join(labels, "row", "left").withColumn("component", F.coalesce("component", "row"))
    largest = (placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("shingle")
               .agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count(F.lit(1)).alias("components")).where("components > 1"))
    mixed = placed.join(largest.drop("components"), "shingle").withColumn("inside", F.col("component") == F.col("largest"))
    # The largest partner for which this place is early enough.
    most = F.least(F.col("n") * 100 / percent, (F.col("n") - F.col("at") + F.col("m") - 1) * (100 + percent) / percent - F.col("n"))
    outside = (mixed.where("not inside").withColumn("least", F.col("n") * percent / 100).withColumn("most", most).where("most >= least")
               .withColumn("sizes", F.explode(F.sequence(size_range(F.col("least") * 0.999), size_range(F.col("most") * 1.001)))))
    x, y = outside.alias("x"), mixed.withColumn("sizes", size_range(F.col("n"))).alias("y")
    return matching(x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.sizes") == F.col("y.sizes")) & (F.col("x.component") != F.col("y.component"))
                           & (F.col("y.inside") | (F.col("x.row") > F.col("y.row"))) & early_enough("x", "y", percent)))


def maybe_among(rows: DataFrame, wanted: DataFrame, column: str, marks: int = MARKS) -> DataFrame:
    """The rows whose ``column`` (a hash) is in ``wanted``'s only column, and a
    few others: what a join would move for nothing is left out before it."""
    mark = lambda name: F.pmod(name, F.lit(marks))
    maps = wanted.select(mark(*wanted.columns).alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    place = F.bitmap_bit_position(mark(column))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (rows.withColumn("bucket", F.bitmap_bucket_number(mark(column))).join(F.broadcast(maps), "bucket")
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: the key, ``n_shingles`` and ``component_id``, the
    smallest key of its component."""
    spark = docs.sparkSession
    folder = new_work_folder(spark, "shingle_join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    plain = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    lists = stored(shingle_lists(plain, percent, SAMPLE).withColumn("row", F.monotonically_increasing_id()), "lists")
    # The first of several equal sets stands for them.
    sets = lists.where("n > 0").groupBy("set_a", "set_b").agg(F.min("row").alias("one"))
    own = stored(lists.select("row", "set_a", "set_b").join(sets, ["set_a", "set_b"]).select("row", "one"), "equal")
    # Written first, so that Spark knows their size: small ones don't make the large side move.
    repeats = stored(own.where("row != one").select("row"), "repeats")

    found = stored(prefixes(lists.join(repeats, "row", "left_anti"), percent), "prefixes")
    # Copies of a text are told apart by their key, which spreads them over the partitions.
    wanted = stored(lists.join(found.select("row"), "row", "left_semi").select("row", "print", F.xxhash64("key").alias("own")), "wanted")
    asked = maybe_among(plain.select("print", F.xxhash64("key").alias("own"), "text"), wanted.select("print"), "print")
    texts = stored(asked.join(wanted, ["print", "own"]).dropDuplicates(["row", "print", "own"]).select("row", "text"), "texts")
    costly = texts.join(found.where(F.exists("prefix", lambda s: s["docs"] >= COMMON)).select("row"), "row", "left_semi")
    again = prefixes(shingle_lists(costly, percent, 1), percent)

    flat = lambda df: df.select("row", "n", "m", F.explode("prefix").alias("s")).select("row", "n", "m", "s.at", "s.docs", "s.shingle")
    rows = stored(flat(found).where(F.col("docs") < COMMON).union(flat(again).withColumn("shingle", F.xxhash64("shingle"))).drop("docs"), "rows")

    def linked(pairs: DataFrame) -> DataFrame:
        with_texts = (pairs.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
                      .join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b"))
        return similar(with_texts, percent, SHINGLE_WORDS)

    # Few rare shingles put a document's shared ones early in its order.
    centre = rows.groupBy("shingle").agg(F.min_by(F.struct("row", "n", "m", "at"), F.struct(F.col("at") / F.col("n"), "row")).alias("y"))
    near_centre = rows.alias("x").join(centre.select("shingle", "y.*").alias("y"), "shingle").where((F.col("x.row") != F.col("y.row")) & early_enough("x", "y", percent))
    first_pairs = stored(matching(near_centre), "first_pairs")
    first_links = stored(linked(first_pairs), "first_links")
    labels = connected_components(first_links).withColumnRenamed("node", "row")
    more_pairs = stored(across_components(rows, labels, percent).join(first_pairs, ["a", "b"], "left_anti"), "more_pairs")
    links = first_links.union(stored(linked(more_pairs), "more_links"))

    components = connected_components(links).select(F.col("node").alias("one"), "component")
    shown = (lists.select("key", "n", "row").join(own, "row", "left").withColumn("one", F.coalesce("one", "row"))
             .join(components, "one", "left").withColumn("component", F.coalesce("component", "one")))
    heads = shown.groupBy("component").agg(F.min("key").alias("head"))
    return shown.join(heads, "component").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.col("head").alias("component_id"))
