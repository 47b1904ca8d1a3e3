"""Documents linked by shared shingles against all pairs in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from carelake.llm import shingle_join
from tests.llm.test_near_dedup import components


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(docs):
    sets = [shingle_set(t) for _, t in docs]
    linked = [(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if x and y and 100 * len(x & y) >= 85 * len(x | y)]
    of = components(linked, range(len(docs)))
    least = {}
    for i, c in of.items():
        if docs[i][0] is not None:
            least[c] = min(least.get(c, docs[i][0]), docs[i][0])
    return sorted(((docs[i][0], len(sets[i]), least.get(of[i])) for i in range(len(docs))), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_no_link_is_lost(spark, seed, monkeypatch):
    rng = random.Random(seed)
    monkeypatch.setattr(shingle_join, "COMMON", 12)  # so that small groups take the second round
    vocabulary = ["".join(rng.choices("abcdef", k=5)) for _ in range(400)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]

    def copies(base, n, most):
        for _ in range(n):
            copy = list(base)
            for _ in range(rng.randint(0, most)):
                at = rng.randrange(len(copy))
                copy[at:at + rng.randint(0, 2)] = text(rng.randint(0, 2))
            docs.append(" ".join(copy))

    docs = []
    copies(text(150), 120, 9)  # many of these are linked to some of the others only
    copies(text(30), 40, 2)
    for _ in range(12):
        size = rng.randint(5, 200)
        copies(text(size), rng.choice([1, 2, 9]), max(1, size // 25))
    passage = text(60)
    docs += [" ".join(text(rng.randint(0, 40)) + passage + text(rng.randint(0, 9))) for _ in range(50)]
    docs += ["a b", "A  b", "a", "", None, None, " \n", "a b c d", "a b c d e", " ".join(["x"] * 400), " ".join(["x"] * 900)]
    rng.shuffle(docs)
    docs = [(i, t) for i, t in enumerate(docs)] + [(3, docs[3]), (4, "another text under a used key"), (None, docs[5])]
    got = shingle_join.similar_documents(spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, row int")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == expected(docs)


def test_no_documents(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_texts_nobody_asks_for_are_left_out_before_the_join(spark):
    rows = spark.range(20000).selectExpr("id", "xxhash64(id) AS print")
    wanted = rows.where("id % 100 = 0").selectExpr("print AS own_print")
    kept = {r.id for r in shingle_join.maybe_among(rows, wanted, "print").collect()}
    assert kept >= set(range(0, 20000, 100)) and len(kept) < 210
    few = {r.id for r in shingle_join.maybe_among(rows, wanted, "print", marks=1000).collect()}
    assert few >= set(range(0, 20000, 100)) and len(few) < 5000
    assert shingle_join.maybe_among(rows, wanted.limit(0), "print").count() == 0
