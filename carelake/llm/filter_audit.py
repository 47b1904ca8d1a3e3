"""How quality filters act on each other, whatever order they run in.

Five filters judge every document: too few words (A), too few different words
(B), many capitals (C), symbols (D), and a text that a document with a smaller
key holds as well (E). One pass over the texts gives the failures of A to D.
E is a left-semi join of the table with itself on the text's hash, the exact
text and a smaller key. The keys of E are united with the other failures and
added up to one bit combination per document. Everything after that works on
the number of documents of each combination: what each of the 120 orders
removes at each step, what it would have removed anyway, and each filter's
average share (its Shapley value, times 120).

Only texts whose hash occurs twice take part in the self-join, and the smaller
keys come from one row per text. A hash that more than a thousandth of these
documents share is dealt over ``SALTS`` partitions; there are at most a
thousand such hashes, so their list is broadcast.

Null texts count as empty ones, a null part as the empty string. Documents with
equal keys don't repeat each other, and neither does one without a key. Rows
alike in key, text and part share their failures. Documents without a label
are neither good nor toxic. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import new_work_folder

FILTERS = "ABCDE"
SALTS = 64
HOT_SHARE = 1000


def text_failures(text: str) -> Column:
    """The bits of the filters A to D that a text fails."""
    words = F.filter(F.split(F.col(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(F.col(text), "[^A-Z]+", ""))
    failed = (n_words < 200, 100 * n_distinct < 50 * n_words, 100 * capitals > 3 * F.length(text), F.col(text).rlike("[#$%&*|]"))
    return sum((F.when(bad, 1 << i).otherwise(0) for i, bad in enumerate(failed)), F.lit(0))


def repeated_texts(docs: DataFrame) -> DataFrame:
    """The rows whose text a row with a smaller key holds (``key``, ``print``,
    ``text`` and any other columns)."""
    spark = docs.sparkSession
    folder = new_work_folder(spark, "repeated_texts")
    docs.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    # At most HOT_SHARE hashes can each have more than that part of the rows.
    hot = F.broadcast(prints.where(F.col("n") * HOT_SHARE > prints.agg(F.sum("n")).scalar()).select("print", F.lit(SALTS).alias("salts")))

    def dealt(df: DataFrame) -> DataFrame:
        return df.join(hot, "print", "left").withColumn("salt", F.pmod(F.xxhash64("key"), F.coalesce("salts", F.lit(1)))).drop("salts")

    def everywhere(df: DataFrame) -> DataFrame:
        return df.join(hot, "print", "left").withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("salts", F.lit(1)).cast("long") - 1))).drop("salts")

    dealt(docs).join(everywhere(prints.select("print")), ["print", "salt"], "left_semi").write.parquet(f"{folder}/texts")
    again = spark.read.parquet(f"{folder}/texts")
    first = everywhere(again.groupBy("print", "text").agg(F.min("key").alias("key"))).alias("first")
    rows = again.alias("row")
    same = [F.col(f"row.{c}") == F.col(f"first.{c}") for c in ("print", "salt", "text")]
    return rows.join(first, same[0] & same[1] & same[2] & (F.col("first.key") < F.col("row.key")), "left_semi")


def failures(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Rows alike in key, text and part: their number (``rows``) and ``bits``,
    one for each filter that they fail."""
    plain = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    plain = plain.withColumn("print", F.xxhash64("text"))
    own = plain.select("key", "part", "print", text_failures("text").alias("bits"), F.lit(1).alias("rows"))
    repeated = repeated_texts(plain).select("key", "part", "print", F.lit(1 << FILTERS.index("E")).alias("bits"), F.lit(0).alias("rows"))
    return own.union(repeated).groupBy("key", "part", "print").agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows"))


def steps() -> list[tuple]:
    """For each combination of failures, order and step: the step's filter, and
    whether a document is kept, removed there, was removed before though this
    filter fails it too, and fails no other filter."""
    rows = []
    for order in permutations(FILTERS):
        for bits in range(1 << len(FILTERS)):
            gone = False
            for step, name in enumerate(order, 1):
                fails = bool(bits >> FILTERS.index(name) & 1)
                rows.append((bits, "".join(order), step, name, not gone and not fails, not gone and fails, gone and fails, bits == 1 << FILTERS.index(name)))
                gone = gone or fails
    return rows


def audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step, with counts of documents.

    ``labels`` holds the key, ``quality`` and ``toxic``; a document is good or
    toxic if any of its labels says so.
    """
    spark = docs.sparkSession
    known = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    totals = (failures(docs, key, text, part).join(known, "key", "left").groupBy("part", "bits")
              .agg(F.sum("rows").alias("n"), F.sum(F.when(F.col("good"), F.col("rows")).otherwise(0)).alias("good"),
                   F.sum(F.when(F.col("toxic"), F.col("rows")).otherwise(0)).alias("toxic")))
    outcomes = spark.createDataFrame(steps(), "bits int, filter_order string, step int, filter string, stays boolean, leaves boolean, left boolean, alone boolean")
    count = lambda flag, of: F.sum(F.when(flag, F.col(of)).otherwise(0))
    rows = (totals.join(F.broadcast(outcomes), "bits").groupBy("part", "filter_order", "step", "filter")
            .agg(count(F.col("stays"), "n").alias("kept"), count(F.col("leaves"), "n").alias("removed"), count(F.col("left"), "n").alias("redundant"),
                 count(F.col("alone"), "n").alias("unique_fails"), count(F.col("leaves"), "good").alias("good_lost"), count(F.col("leaves"), "toxic").alias("toxic_lost")))
    shares = rows.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return rows.join(shares, ["part", "filter"]).select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
