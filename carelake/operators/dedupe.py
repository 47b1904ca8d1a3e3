"""Reducing feeds to one row per key without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of a key together, in as many partitions as
    ``spark.sql.shuffle.partitions`` says.

    Adaptive execution does not merge a given number of partitions. Sorts and
    aggregates above hold a whole partition several times over, so a task's
    memory follows that setting, not the size that merged partitions may have.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def first_in_order(df: DataFrame, keys: list[str], values: list[str], order: Column) -> DataFrame:
    """The first row per key by ``order``, as one aggregate (no window, no sort).

    ``min_by`` keeps a partial aggregate per key on the map side, so a key with
    many rows costs one small record per task in the shuffle.
    """
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), order).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def latest_by_seq(df: DataFrame, keys: list[str], values: list[str], seq: str) -> DataFrame:
    """The highest-``seq`` row per key, whatever order the rows arrived in."""
    picked = F.max_by(F.struct(*[F.col(v) for v in values], F.col(seq)), F.col(seq)).alias("_last")
    return df.groupBy(*keys).agg(picked).select(
        *keys, *[F.col(f"_last.{v}").alias(v) for v in values], F.col(f"_last.{seq}").alias(seq))
