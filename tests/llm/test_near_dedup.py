"""Near-duplicate components against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from carelake.operators.components import connected_components
from carelake.llm.near_dedup import near_duplicates, parities


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def expected(docs):
    sets = [shingle_set(t) for _, t in docs]
    linked = [(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    of = components(linked, range(len(docs)))
    least = {}
    for i, c in of.items():
        least[c] = min(least.get(c, docs[i][0]), docs[i][0])
    return sorted((docs[i][0], len(sets[i]), least[of[i]]) for i in range(len(docs)))


def test_components_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdef", k=5)) for _ in range(400)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    docs = []
    for _ in range(12):
        base = text(rng.randint(20, 150))
        for _ in range(rng.choice([1, 2, 10])):  # a star: copies are nearer to the base than to each other
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(" ".join(copy))
    passage = text(60)
    docs += [" ".join(text(40) + passage + text(40)) for _ in range(30)]
    docs += ["a b", "A  b", "a", "", None, None, "a b c d e", "a b c d e f", " ".join(["x"] * 400), " ".join(["x"] * 900)]
    rng.shuffle(docs)
    docs = [(i, t) for i, t in enumerate(docs)] + [(3, docs[3]), (4, "another text under a used key")]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected(docs)


def test_parities_differ_in_no_more_cells_than_sets_in_shingles():
    rng = np.random.default_rng(7)
    for size in (1, 30, 400, 3000):
        one = rng.integers(0, 1 << 64, size, dtype=np.uint64)
        other = np.concatenate([one[size // 5:], rng.integers(0, 1 << 64, size // 7, dtype=np.uint64)])
        first, second, same = parities(np.concatenate([one, other, one[::-1]]), np.cumsum([0, size, 0, len(other), size]))
        unlike = int(np.bitwise_count(first ^ second).sum())
        assert unlike <= len(np.setxor1d(one, other)) and (first == same).all()
        assert unlike > 0 or size == 1


@pytest.mark.parametrize("shape", ["path", "random", "none"])
def test_connected_components(spark, shape):
    rng = random.Random(6)
    order = rng.sample(range(100), 100)
    edges = {"path": list(zip(order, order[1:40])), "random": [(rng.randrange(100), rng.randrange(100)) for _ in range(60)], "none": []}[shape]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    of = components(edges, range(100))
    assert got == {n: c for n, c in of.items() if n != c}
