"""Token files: a corpus as packed token ids in document order.

``write_token_files`` encodes every document, ends it with an end id and
writes Parquet files whose rows are blocks of whole documents: the packed ids
(see ``simple8b``) beside the documents' keys and ends. Rows are dealt out by
key range, so the files hold the documents in ascending key order. A block
knows how many ids of its file stand before it; what stands in earlier files
comes from one count per file when the files are read.

Null texts count as empty and give just the end id. Rows with the same key are
separate documents, side by side. An empty table gives no blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm import simple8b
from carelake.llm.textbytes import row_blocks
from carelake.llm.tokens import append_to_rows, encoder, share_tokenizer

BLOCKS = ("shard int, first long, n_ids long, keys array<long>, ends array<long>, "
          "words binary, frames array<int>, escapes binary")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` to a new folder of token files."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, shard, tool = 0, TaskContext.get().partitionId(), encoder(shared.value)
        for batch in batches:
            for block in row_blocks(batch):
                ids, bounds = append_to_rows(*tool.encode(block.column("text")), end_id)
                words, frames, escapes = simple8b.encode(ids)
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "first": first, "n_ids": len(ids), "keys": block.column("key").to_pylist(), "ends": bounds[1:].tolist(),
                    "words": words.astype("<u8").tobytes(), "frames": frames.tolist(), "escapes": escapes.astype("<u4").tobytes()}],
                    schema=ARROW_BLOCKS)
                first += len(ids)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
     .repartitionByRange(parts, "key").sortWithinPartitions("key", F.xxhash64("text"))
     .mapInArrow(encode, BLOCKS).write.parquet(folder))


ARROW_BLOCKS = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("keys", pa.list_(pa.int64())),
                          ("ends", pa.list_(pa.int64())), ("words", pa.binary()), ("frames", pa.list_(pa.int32())), ("escapes", pa.binary())])


def blocks_with_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored blocks, each with the number of ids before it in all files."""
    blocks = spark.read.parquet(folder)
    # One row per file, so the running sum over all of them is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
             .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return blocks.join(F.broadcast(files), "shard").withColumn("start", F.col("before") + F.col("first")).drop("before", "first", "shard")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), np.array(row["frames"]), np.frombuffer(row["escapes"], "<u4"), row["n_ids"])
            for key, begin, end in zip(row["keys"], [0, *row["ends"]], row["ends"]):
                yield key, row["start"] + begin, ids[begin:end]


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Every document's ids: the key, ``start`` (ids before it) and ``ids``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start, ids in _documents(batches):
            yield pa.record_batch([pa.array([name], pa.int64()), pa.array([start]), pa.array([ids.astype(np.int64)], pa.list_(pa.int64()))], ["key", "start", "ids"])

    return blocks_with_starts(spark, folder).mapInArrow(decode, "key long, start long, ids array<long>").withColumnRenamed("key", key)


def token_file_digests(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Every document's place, number of ids and CRC-32 of its ids as stored."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(name, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for name, start, ids in _documents([batch])]
            columns = list(zip(*found)) or [[]] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["key", "start", "n_tokens", "ids_crc32"])

    schema = "key long, start long, n_tokens long, ids_crc32 long"
    return blocks_with_starts(spark, folder).mapInArrow(digest, schema).withColumnRenamed("key", key)
