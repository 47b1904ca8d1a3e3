"""Dropping decided documents and keeping one of each group."""

from __future__ import annotations

from carelake.llm.near_dedup import near_duplicates
from carelake.llm.selection import one_of_each, without


def test_one_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (1, "other words under the same key", "c"), (None, None, "d"), (None, None, "e"), (3, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    kept = one_of_each(docs, near_duplicates(docs))
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], *rows[3:]]))


def test_without_tells_rows_with_one_key_apart(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "y"), (None, None)], "doc_id long, text string")
    rejected = docs.where("text = 'x' or text is null").selectExpr("doc_id", "xxhash64(text) as print")
    assert [tuple(r) for r in without(docs, rejected).collect()] == [(1, "y")]
