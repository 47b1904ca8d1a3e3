"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the one before kept and writes its result as Parquet in
the cluster's shared folder, so a lost executor costs at most one stage's
tasks and a finished stage is never computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import decontamination, line_quality, near_dedup, packing, personal_data, selection
from carelake.llm.tokens import tokenizer_file
from carelake.session import new_work_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or nothing but boilerplate, and
    take the lines that many documents of a host share out of the others."""
    return line_quality.without_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return selection.one_of_each(docs, near_dedup.near_duplicates(docs))


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark items out; drop documents that are mostly such items."""
    return decontamination.remove_items(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 token ids."""
    return packing.pack_documents(docs, tokenizer_file(None, "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        folder = new_work_folder(spark, f"pipeline/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
