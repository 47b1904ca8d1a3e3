"""Taking documents out of a table by decisions made elsewhere.

Decisions name a document by its key and a hash of its text (``print``), so
rows that share a key can be told apart. Identical rows share a decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _matches(docs: DataFrame, named: DataFrame, key: str, text: str) -> Column:
    return (F.xxhash64(docs[text]) == named["_print"]) & docs[key].eqNullSafe(named["_key"])


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are not in ``rejected`` (the key and ``print``)."""
    named = rejected.select(F.col(key).alias("_key"), F.col("print").alias("_print"))
    return docs.join(named, _matches(docs, named, key, text), "left_anti")


def one_of_each(docs: DataFrame, groups: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The first document of each group (the key, ``print``, ``row`` and
    ``first_row``, one row per document)."""
    chosen = groups.groupBy(key, "print").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("row") == F.col("first_row")).alias("firsts")).where("firsts < n")
    kept = without(docs, chosen, key, text)
    # Identical rows of which one stays.
    partly = chosen.where("firsts > 0")
    if partly.isEmpty():
        return kept
    named = partly.select(F.col(key).alias("_key"), F.col("print").alias("_print"), "firsts")
    copies = docs.join(named, _matches(docs, named, key, text)).dropDuplicates(["_key", "_print"])
    return kept.union(copies.select(*(docs[c] for c in docs.columns)))
