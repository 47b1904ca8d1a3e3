"""Connected components of a large graph, as joins and grouped minima.

Alternates two steps until nothing changes: every node hands its larger
neighbours, then its smaller ones, over to the smallest node it knows. Edges
never outnumber those at the start, and a component becomes a star around its
smallest node after a number of rounds that grows with the logarithm of its
size. No component is ever gathered in one task; a hub's edges are split by
adaptive execution's skew handling, and each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node in ``edges`` (two columns of
    one type) that is not the smallest of its component; that one names it.

    Null ends and loops are ignored; edges may repeat and point either way.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    stars = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = _fingerprint(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        larger = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Materialised in between: each half step reads its input twice.
        larger = larger.checkpoint()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = smaller.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
