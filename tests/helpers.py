"""Building small table bundles from rows written in the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import CareTables

D = dt.date
M = Decimal


def tables(spark, **rows) -> CareTables:
    """A bundle where each given table holds the given rows (tuples in the
    declared column order) and every other table is empty."""
    frames = {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}
    return CareTables.from_frames(spark, **frames)


def _key(row):
    return tuple((v is not None, v) for v in row)


def as_set(df, *cols):
    """The rows as tuples, sorted with NULLs first."""
    rows = df.select(*cols).collect() if cols else df.collect()
    return sorted((tuple(r) for r in rows), key=_key)
