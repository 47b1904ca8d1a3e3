"""Quality measures against plain Python, and the cross-document rule."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from carelake.llm.line_quality import judge, without_boilerplate

SCHEMA = "doc_id long, source string, text string"


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, copies = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_measures_match_plain_python(spark):
    rng = random.Random(1)
    bits = ["a", "é|", " ", "\n", "\t", "\x0b", "b#", "日本", "\n\n", "a b c", "\r\n"]
    docs = [(i, None, "".join(rng.choice(bits) for _ in range(rng.randint(0, 60)))) for i in range(80)]
    docs += [(80, "x", None), (80, "x", ""), (81, "x", "\n"), (82, "x", "line\nline\n line"), (83, None, "w " * 5000)]
    got = judge(spark.createDataFrame(docs, SCHEMA)).collect()
    rows = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert rows == sorted((i, *expected(t)) for i, _, t in docs)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in got)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))


def test_depleted_documents_go_and_copies_stay(spark):
    rng = random.Random(2)
    menu = [prose(rng, 12) for _ in range(5)]
    site = [(i, "s", "\n".join([*menu, prose(rng, 60)])) for i in range(30)]  # boilerplate and an article
    empty = [(100 + i, "s", "\n".join([*menu, prose(rng, 3)])) for i in range(3)]  # nothing but boilerplate
    article = [prose(rng, 12) for _ in range(8)]
    copies = [(200 + i, "s", "\n".join([*article[:7], prose(rng, 12)])) for i in range(30)]
    other = [(300, "t", empty[0][2])]  # the same lines on another host
    got = {r.doc_id: r for r in judge(spark.createDataFrame(site + empty + copies + other, SCHEMA), line_documents=20).collect()}
    assert {i for i, r in got.items() if not r.kept} == {100, 101, 102}
    assert got[0].boilerplate_words == 60 and got[300].boilerplate_words == 0


def test_pages_of_menu_lines_alone_count_one_by_one(spark):
    rng = random.Random(3)
    menu = [prose(rng, 12) for _ in range(8)]
    pages = [(i, "s", "\n".join([menu[0], *chosen])) for i, chosen in enumerate(combinations(menu[1:], 4))]
    copies = [(100 + i, "t", "\n".join(menu)) for i in range(30)]
    got = {r.doc_id: r for r in judge(spark.createDataFrame(pages + copies, SCHEMA), line_documents=20).collect()}
    assert {i for i, r in got.items() if r.kept} == {i for i, _, _ in copies}
    assert all(got[i].boilerplate_words == 60 for i, _, _ in pages)


def test_shared_lines_leave_the_texts(spark):
    rng = random.Random(4)
    menu, articles = prose(rng, 6), [prose(rng, 60) for _ in range(25)]
    docs = [(i, "s", f"{menu} {i}\n\n{a}\n{menu.upper()}") for i, a in enumerate(articles)]
    other = (3, None, docs[3][2])  # the same key and text on another host
    table = spark.createDataFrame([*docs, other, (50, "s", menu), (51, "s", None)], SCHEMA)
    got = without_boilerplate(table, line_documents=20)
    assert got.columns == table.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([other, *((i, "s", f"\n{a}") for i, a in enumerate(articles))], key=str)


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).count() == 0
    assert without_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
