"""Extremes and top-k within groups.

These run on already aggregated rows (one per group and candidate), so a
window partition holds at most the number of candidates of one group, never
fact-table rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column] | str) -> list[Column]:
    if isinstance(names, (str, Column)):
        names = [names]
    return [F.col(n) if isinstance(n, str) else n for n in names]


def rows_at_max(df: DataFrame, group: Sequence[str] | str, value: str) -> DataFrame:
    """Rows whose ``value`` equals the highest of their group; ties all kept.

    The maximum is a grouped aggregate, so a group with many candidates is
    reduced on the map side instead of being gathered for a window.
    """
    keys = [group] if isinstance(group, str) else list(group)
    tops = df.groupBy(*keys).agg(F.max(value)).toDF(*(f"_g{i}" for i in range(len(keys))), "_top")
    same = [F.col(k).eqNullSafe(F.col(f"_g{i}")) for i, k in enumerate(keys)]
    return df.join(tops, [*same, F.col(value) == F.col("_top")], "left_semi")


def dense_rank_within(df: DataFrame, group: Sequence[str] | str, value: str, k: int,
                      rank_col: str = "rank") -> DataFrame:
    """Rows in the top ``k`` dense ranks of ``value`` (highest first) per group.

    The filter is written as ``rank <= k`` so Spark can apply its
    window-group limit and drop rows before the full window is computed.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= k)


def extreme_pairs(df: DataFrame, group: Sequence[str] | str, item: str, value: str,
                  high: str = "max", low: str = "min", with_values: bool = False) -> DataFrame:
    """Per group, every pair of an item at the group's highest value and an
    item at its lowest value.

    One window pass marks both extremes on the aggregated rows; the two tie
    sets are then joined on the group key, so the output is the product of
    the two tie sets of each group and nothing larger is ever formed.
    """
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*_cols(keys))
    marked = (df.select(*keys, item, value)
              .withColumn("_top", F.max(value).over(w)).withColumn("_low", F.min(value).over(w))
              .where((F.col(value) == F.col("_top")) | (F.col(value) == F.col("_low"))))
    tops = marked.where(F.col(value) == F.col("_top")).select(
        *keys, F.col(item).alias(f"{high}_{item}"), F.col(value).alias(f"{high}_{value}"))
    lows = marked.where(F.col(value) == F.col("_low")).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(item).alias(f"{low}_{item}"), F.col(value).alias(f"{low}_{value}"))
    pairs = tops.join(lows, [tops[k].eqNullSafe(lows[f"_k{i}"]) for i, k in enumerate(keys)]).select(
        *keys, f"{high}_{item}", f"{high}_{value}", f"{low}_{item}", f"{low}_{value}")
    if not with_values:
        pairs = pairs.drop(f"{high}_{value}", f"{low}_{value}")
    return pairs


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """A global top-k; planned as TakeOrderedAndProject (a bounded heap per task)."""
    return df.orderBy(*order).limit(k)
