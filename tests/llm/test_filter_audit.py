"""The filter audit against every order applied one document at a time."""

from __future__ import annotations

import random
import re
from itertools import permutations

from carelake.llm.filter_audit import audit

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def fails(docs, i):
    key, part, text = docs[i]
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text), "E": key is not None and any(k is not None and k < key and (t or "") == text for k, _, t in docs)}.items() if bad}


def expected(docs, good, toxic):
    out = {}
    failed = [fails(docs, i) for i in range(len(docs))]
    for part in {p or "" for _, p, _ in docs}:
        own = [i for i, d in enumerate(docs) if (d[1] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in failed[i]]
                before = set(own) - set(left)
                left = [i for i in left if name not in failed[i]]
                shapley[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in failed[i] for i in before), sum(failed[i] == {name} for i in own),
                    sum(docs[i][0] in good for i in removed), sum(docs[i][0] in toxic for i in removed), name]
        for (p, _, _), row in out.items():
            if p == part:
                row[-1] = shapley[row[-1]]
    return out


def test_every_order(spark):
    rng = random.Random(12)
    text = lambda n, of: " ".join(rng.choice(of) for _ in range(n))
    many, few = [f"w{i}" for i in range(900)], ["a", "b", "c"]
    kinds = [lambda: text(250, many), lambda: text(250, few), lambda: text(20, many), lambda: text(220, many) + " #", lambda: text(210, ["AB CD"] + many[:400] + ["XYZ"] * 90), lambda: "", lambda: None]
    texts = [rng.choice(kinds)() for _ in range(60)]
    docs = [(i, rng.choice(["en", "de", None, ""]), rng.choice(texts)) for i in rng.sample(range(1000), 150)]
    docs += [docs[0], docs[1], (docs[2][0], "en", docs[3][2]), (None, "en", docs[0][2]), (5000, "fr", "same text here"), (5001, "fr", "same text here"), (5002, "fr", " \n")]
    good, toxic = {d[0] for d in docs[::3]} - {None}, {d[0] for d in docs[::4]} - {None}
    labels = [(k, int(k in good), int(k in toxic)) for k in {d[0] for d in docs[::2]} | good | toxic if k is not None] + [(9999, 1, 1)]
    got = audit(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, lang string, text string, print string"),
                spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == 600 * len({p or "" for _, p, _ in docs})
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in got} == expected(docs, good, toxic)


def test_no_documents(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, lang string, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(docs, labels).collect() == []
