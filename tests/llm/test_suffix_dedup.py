"""Removal of repeated strings against a dictionary of every string."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from carelake.llm.suffix_dedup import remove_repeats
from carelake.llm.suffix_runs import Run, front_code, merge


def expected(docs, length):
    order = sorted(range(len(docs)), key=lambda i: (docs[i][0] is not None, docs[i][0] or 0))
    seen, out = set(), []
    for i in order:
        data = (docs[i][1] or "").encode()
        gone = set()
        for at in range(len(data) - length + 1):
            piece = data[at:at + length]
            if piece in seen:
                gone.update(range(at, at + length))
            seen.add(piece)
        spans = sum(b not in gone and b + 1 in gone for b in range(-1, len(data)))
        kept = bytes(c for b, c in enumerate(data) if b not in gone)
        out.append((docs[i][0], len(data), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("length", "gram"), [(12, 4), (30, 24), (100, 24)])
def test_matches_dictionary_of_all_strings(spark, length, gram):
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice("abé ") for _ in range(n))
    shared = [text(rng.randint(length // 2, 3 * length)) for _ in range(12)]
    docs = [(i * 7 % 101, "".join(rng.choice([text(rng.randint(0, length)), rng.choice(shared), rng.choice(shared)[:rng.randint(1, 2 * length)]])
                                  for _ in range(rng.randint(0, 6)))) for i in range(90)]
    docs += [(200, docs[3][1]), (201, "a" * 3 * length), (202, "ab" * 2 * length), (None, None), (203, ""), (204, docs[4][1] + docs[5][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = remove_repeats(table, length, gram).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, len(r.spans) // 2, r.kept_sha256) for r in got), key=str) == expected(docs, length)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 and len(r.kept) == r.n_bytes - r.n_removed for r in got)


def test_repeated_rows_keep_one_copy(spark):
    row = (5, "".join(random.Random(1).choices("abcdefgh", k=300)))
    got = remove_repeats(spark.createDataFrame([row] * 4, "doc_id long, text string").repartition(3), with_text=False).collect()
    assert sorted(r.n_removed for r in got) == [0, 300, 300, 300]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_merged_runs_are_in_order():
    rng = random.Random(1)
    for _ in range(200):
        length, runs, every = rng.randint(1, 6), [], []
        for _ in range(rng.randint(1, 7)):
            run = sorted((bytes(rng.choice(b"ab\0") for _ in range(length)), rng.randint(0, 50)) for _ in range(rng.randint(1, 12)))
            shared, rest = front_code(np.array([list(s) for s, _ in run], np.uint8))
            runs.append(Run(shared.tobytes(), rest, [t for _, t in run], length))
            every += run
        every.sort()
        common = [0, *(next((i for i in range(length) if a[i] != b[i]), length) for (a, _), (b, _) in zip(every, every[1:]))]
        assert list(merge(runs)) == [(c, t) for c, (_, t) in zip(common, every)]
