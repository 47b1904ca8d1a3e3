"""The corpus jobs over stored tables, one result row per document, page or piece.

Each function takes a session and the folder that holds the tables, and applies
one operator with production settings to its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (decontamination, fill_in_middle, filter_audit, license_scan, line_quality, near_dedup, packing, page_text, personal_data,
                          shingle_join, suffix_dedup, token_files, url_filter)
from carelake.llm.tokens import tokenizer_file
from carelake.session import new_work_folder

VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and digest what the files hold."""
    out = new_work_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), out, tokenizer_file(None, VOCABULARY))
    return token_files.token_file_digests(spark, out)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(None, VOCABULARY))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    return line_quality.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates; its smallest id is kept."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [(F.size("base") - F.size(F.array_remove("base.kind", kind))).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list("base"), 256).alias("base_sha256"),
                        personal_data.span_list(F.concat("base", "added")).alias("spans"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and statements in every document."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
                        F.array_max("places").cast("long").alias("last_word"), F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be used, by its own or its aliases' rules."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.page_links(pages))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = page_text.extract_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier."""
    found = suffix_dedup.remove_repeats(_table(spark, folder, "documents"), with_text=False)
    return found.select("doc_id", "n_bytes", "n_removed", (F.size("spans") / 2).cast("long").alias("n_spans"), "kept_sha256")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per language, in each of their 120 orders."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as digests of
    the output and of the text restored from it."""
    found = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.original(), 256).alias("restored_sha256"))


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of documents linked by their four-word shingles."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))
