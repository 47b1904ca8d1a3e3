"""Answering one lookup from a report that covers every key.

Routines compute all keys in one plan. Asking for one key left-joins a
one-row request to that result, so a key without data still gets a row with
the routine's no-data value (0, NULL or a default label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def answer(spark: SparkSession, result: DataFrame, request: dict, defaults: dict | None = None) -> DataFrame:
    """The rows of ``result`` matching ``request`` (column -> value), or one
    row with the requested values and ``defaults`` when none match."""
    fields = [T.StructField(c, result.schema[c].dataType) for c in request]
    wanted = spark.createDataFrame([tuple(request.values())], T.StructType(fields))
    cond = [wanted[c].eqNullSafe(result[c]) for c in request]
    joined = wanted.join(result, cond, "left")
    cols = []
    for c in result.columns:
        if c in request:
            cols.append(wanted[c].alias(c))
        elif defaults and c in defaults:
            cols.append(F.coalesce(result[c], F.lit(defaults[c]).cast(result.schema[c].dataType)).alias(c))
        else:
            cols.append(result[c])
    return joined.select(*cols)
