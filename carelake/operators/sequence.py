"""Consecutive integer ids in a given order, computed across the cluster.

A global ``row_number()`` window would pull every row into one task, and
``monotonically_increasing_id`` leaves gaps. Here rows are range-partitioned
and sorted on the order columns, each partition is counted, the per-partition
counts (one row per partition) are turned into offsets, and each row's id is
its partition offset plus its position inside the partition. The range
partitioning is sampled, so the tagged rows are checkpointed to the cluster's
checkpoint folder before being counted: a retried task then sees exactly the
partition contents the offsets were computed from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import ensure_checkpoint_dir


def assign_sequence(df: DataFrame, order: Sequence[str] | str, start: int | DataFrame = 0,
                    id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1-based position of the row in ``order``.

    ``order`` must identify rows uniquely, or ties get an arbitrary but
    consistent order. ``start`` is the last id already used: an int, or a
    one-row, one-column DataFrame (for example ``max(id)`` of a stored log).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [order] if isinstance(order, str) else list(order)
    # Without a number, adaptive execution joins neighbouring small ranges.
    ranges = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    tagged = (ranges.sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition, so this unpartitioned running sum is tiny.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if isinstance(start, DataFrame):
        base = F.coalesce(start.select(F.col(start.columns[0]).cast("long")).scalar(), F.lit(0).cast("long"))
    else:
        base = F.lit(int(start)).cast("long")
    ident = base + F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, ident.cast("long"))
            .drop("_part", "_pos", "_first", "_offset"))
