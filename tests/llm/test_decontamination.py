"""Benchmark overlap against a search of every window in every document."""

from __future__ import annotations

import random
import re

from carelake.llm import decontamination
from carelake.llm.decontamination import find_items, remove_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for k in range(max(1, len(item) - size + 1) if item else 0):
            window = item[k:k + size]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(str(name))
    return len(own), sorted(hit), sorted(names)


def unfold(spans):
    return [i for a, b in zip(spans[::2], spans[1::2]) for i in range(a, b)]


def test_matches_search_of_all_windows(spark):
    rng = random.Random(4)
    some = ["a", "B", "c", "é", "Dd", "1"]
    text = lambda n: " ".join(rng.choice(some) for _ in range(n))
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(50, None), (51, ""), (52, "..."), (3, "a c a c")]
    docs = [(i, text(rng.randint(0, 40))) for i in range(60)] + [(60, None), (60, ""), (61, "a,b;C\na  c é é dd 1 a")]
    for size in (4, 6):
        got = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), size)
        rows = sorted(((r.doc_id, r.text or "", r.n_words, unfold(r.hits), r["items"]) for r in got.collect()))
        assert rows == sorted((i, t or "", *expected(t, items, size)) for i, t in docs)


def test_each_block_of_items_is_a_pass_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 10)
    items = [(i, f"w{i} x{i} y{i} z{i}") for i in range(12)]
    docs = [(i, f"before {t} after") for i, t in items] + [(20, " ".join(t for _, t in items)), (21, None)]
    got = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted((r.doc_id, unfold(r.hits), r["items"]) for r in got.collect()) == sorted((i, *expected(t, items, 4)[1:]) for i, t in docs)


def test_removal_keeps_columns_and_clean_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Start here {passage.upper()}! and then much more text follows after it, enough words to stay", 5),
                                  (2, passage, 6), (3, "clean text", 7), (4, None, 8)], "doc_id long, text string, hits int")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    got = remove_items(docs, items)
    assert got.columns == docs.columns
    assert {r.doc_id: (r.text, r.hits) for r in got.collect()} == {
        1: ("Start here ! and then much more text follows after it, enough words to stay", 5), 3: ("clean text", 7), 4: (None, 8)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, none).first()["items"] == []
    assert find_items(docs.limit(0), none).count() == 0
