"""The previous row in a per-key order, safe against hot keys.

A plain ``lag()`` window puts every row of a key into one task; with one key
holding a large share of the rows that task becomes the job. Here the order
column is cut into buckets of bounded width, ``lag()`` runs per (key, bucket),
and the first row of each bucket takes the last row of the key's previous
non-empty bucket, found from one pre-aggregated row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                  bucket_width: int = 1 << 20, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<value>`` from the row just before in
    ``order`` within ``keys``; NULL for a key's first row.

    ``order`` is an integer column unique within a key (a sequence number), so
    no (key, bucket) holds more than ``bucket_width`` rows.
    """
    keys = list(keys)
    carried = [order, *values]
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order)
    lagged = bucketed.select("*", *[F.lag(c).over(within).alias(f"{prefix}{c}") for c in carried])

    last = bucketed.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last").over(across).alias("_carry"))

    joined = lagged.join(carry, [*keys, "_bucket"], "left")
    first_in_bucket = F.col(f"{prefix}{order}").isNull()
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first_in_bucket, F.col(f"_carry.{c}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
          for c in carried])


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column,
               out: str = "max_before") -> DataFrame:
    """Add ``out``: the highest ``value`` among the rows before each row in
    ``order`` within ``keys`` (NULL for the first row).

    ``bucket`` must grow with ``order`` and hold a bounded number of rows
    (for example a file and a range of row positions). The running maximum
    is computed per (key, bucket) and completed with the maximum of the
    key's earlier buckets, taken from one aggregated row per bucket, so no
    window partition holds more than one bucket of a hot key.
    """
    keys = list(keys)
    bucketed = df.withColumn("_bucket", bucket)
    within = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = bucketed.withColumn("_local", F.max(value).over(within))
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    joined = local.join(carry, [*keys, "_bucket"], "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.greatest(F.col("_local"), F.col("_carry")).alias(out))
