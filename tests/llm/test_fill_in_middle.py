"""Fill-in-the-middle texts against slices in plain Python, and back again."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from carelake.llm.fill_in_middle import BLOCK, BlockCounts, fill_in_middle, original


def expected(key, text):
    """Cut by characters with the default shares."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return "plain", text, n, None, None
    lo, hi = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = text[:lo], text[lo:hi], text[hi:]
    if d % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", n, lo, hi - lo
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", n, lo, hi - lo


def test_outputs_and_originals(spark):
    rng = random.Random(7)
    letters = "ab é漢🙂<P>\n\t "
    texts = ["".join(rng.choices(letters, k=rng.choice([1, 2, 5, 40, 3000]))) for _ in range(150)]
    texts += [None, "", "x", "<S> marked", "P><S", "🙂" * 50_000, " " * BLOCK, "a" * BLOCK * 3]
    docs = list(enumerate(texts)) + [(None, "no key"), (3, "again"), (3, "again")]
    df = spark.createDataFrame([(k, "other", t) for k, t in docs], "doc_id long, output string, text string")
    rows = fill_in_middle(df).withColumn("back", original()).collect()
    assert sorted(((r.doc_id, r.form, r.output, r.n, r.prefix_chars, r.middle_chars) for r in rows), key=str) == sorted(((k, *expected(k, t)) for k, t in docs), key=str)
    assert sorted(r.back for r in rows) == sorted(t or "" for _, t in docs)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("size", [1, 50, BLOCK // 4, 5 * BLOCK])
def test_cuts_between_words(size):
    rng = random.Random(size)
    text = "".join(rng.choices(["é", "b", " ", "\n", "漢字"], k=size)) + "z"
    starts = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    counts = BlockCounts(np.frombuffer(text.encode(), np.uint8), "word")
    assert (counts.units, counts.characters) == (len(starts), len(text))
    for n in range(len(starts) + 1):
        at = 0 if n == 0 else len(text) if n == len(starts) else starts[n]
        assert counts.cut(n) == (len(text[:at].encode()), at)


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
