"""Labelling the margin rows of rollups, cubes and grouping sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

TOTAL = "Total"


def labelled_totals(grouped: GroupedData, keys: Sequence[str], *aggs: Column,
                    labelled: Sequence[str] | None = None) -> DataFrame:
    """Aggregate a rollup/cube/grouping-sets and write ``Total`` into each
    rolled-up key column (cast to text).

    ``grouping()`` tells a margin row from a data row whose key is NULL, so
    NULLs in the data stay NULL. Keys not in ``labelled`` keep NULL on their
    margin rows.
    """
    labelled = list(keys) if labelled is None else list(labelled)
    flags = [F.grouping(k).alias(f"_g_{k}") for k in labelled]
    out = grouped.agg(*aggs, *flags)
    values = [c for c in out.columns if c not in keys and not c.startswith("_g_")]
    cols = [F.when(F.col(f"_g_{k}") == 1, F.lit(TOTAL)).otherwise(F.col(k).cast("string")).alias(k)
            if k in labelled else F.col(k) for k in keys]
    return out.select(*cols, *values)
