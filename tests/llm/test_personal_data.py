"""Fixed formats against plain regular expressions, and discovery by pattern.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from carelake.llm.personal_data import KINDS, find_personal_data, luhn, redact
from carelake.llm.queries import personal_data_spans

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def expected(text):
    text, out = text or "", []
    out += [(0, *m.span()) for m in re.finditer(EMAIL, text)]
    out += [(1, *m.span()) for m in re.finditer(IP, text) if all(int(p) < 256 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out += [(2, *m.span()) for m in re.finditer(CARD, text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [(3, *m.span()) for m in re.finditer(PHONE, text) if 8 <= len(digits(m)) <= 15]
    return out


def test_fixed_formats_match_regular_expressions(spark):
    rng = random.Random(7)
    bits = ["a", "é", ".", "-", "@", "1", "25", "4000", " ", "+", "(", "@b.c", "+1 ", "4242424242424242", "1.2.3.4", "\n", "_%"]
    docs = [(i, "".join(rng.choice(bits) for _ in range(rng.randint(0, 30)))) for i in range(1500)]
    docs += [(1, docs[1][1]), (1, None), (None, ""), (9, "1" * 30000), (9, "a" * 30000 + "@"), (9, "7" * 5000 + ".1.1.1")]
    got = find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    rows = lambda items: sorted(items, key=lambda x: (x[0] is None, x[0] or 0, x[1]))
    assert rows((r.doc_id, [tuple(s) for s in r.base]) for r in got) == rows((i, expected(t) if len(t or "") < 5000 else []) for i, t in docs)


def test_counts_by_kind(spark, tmp_path):
    docs = [(1, "a@b.c d@e.f"), (2, "from 1.2.3.4 and 5.6.7.8 to +1 555 0100 200"), (3, "4242 4242 4242 4242 a@b.c 1.1.1.1"), (4, None), (5, "1.2.3.4 " * 3)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:6] for r in personal_data_spans(spark, str(tmp_path)).collect()}
    for i, text in docs:
        spans = expected(text)
        digest = hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert got[i] == (*(sum(s[0] == k for s in spans) for k in range(4)), digest)


def test_patterns_find_unseen_numbers_and_redaction_keeps_the_rest(spark):
    rng = random.Random(8)
    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    docs = [(i, f"call me on {phone()} in room {i}", "x") for i in range(40)]
    docs += [(100, "numbers +1 (222) 555-1234 4242424242424242 run together", "y"), (101, "room 12 is free", "z"), (102, None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, print string")
    got = {r.doc_id: r for r in find_personal_data(table).collect()}
    assert not got[100].base and (3, 8, 25) in [tuple(s) for s in got[100].added]
    assert not got[101].added and all(len(got[i].base) == 1 and not got[i].added for i in range(40))
    clean = redact(table)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == table.columns and texts[3] == "call me on <phone> in room 3"
    assert texts[101] == "room 12 is free" and texts[102] is None and KINDS[3] in texts[100]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
