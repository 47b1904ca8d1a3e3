"""The streaming change logs equal their batch forms across micro-batches,
late rows, repeated deliveries and a restart. All rows are made up for the
tests."""

from __future__ import annotations

import os
import shutil
import tempfile

from carelake.operators.sequence import assign_sequence


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def _run_in_two_parts(spark, chunks, schema, start, read, compact_every=50):
    work = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    source, root, checkpoint = f"{work}/source", f"{work}/log", f"{work}/checkpoint"
    half = len(chunks) // 2
    for rows in chunks[:half]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    _drain(start(reader.parquet(source), root, checkpoint, compact_every=compact_every))
    for rows in chunks[half:]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
    _drain(start(reader.parquet(source), root, checkpoint, compact_every=compact_every))
    _drain(start(spark.readStream.schema(schema).parquet(source), root, checkpoint))
    return read(spark, root)


def test_small_logs_are_numbered_in_few_tasks(spark):
    rows = spark.range(1000).selectExpr("id AS seq").repartition(4)
    numbered = assign_sequence(rows, "seq")
    assert numbered.rdd.getNumPartitions() == 1
    assert [r["id"] for r in numbered.orderBy("seq").collect()] == list(range(1, 1001))
