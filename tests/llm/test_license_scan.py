"""License labels against plain Python over every passage and template."""

from __future__ import annotations

import random
import re

from carelake.llm.license_scan import CONTAINMENT, MARKS, PHRASES, TEMPLATES, passage_step, scan_licenses, template_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text):
    own, places, base, similar, score = split(text), [], set(), set(), 0.0
    for label, phrase in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(own)) if own[i:i + len(parts)] == parts]
        places += at
        base |= {label} if at else set()
    step = passage_step(TEMPLATES)
    for at in range(0, max(len(own) - step, 1), step):
        passage = own[at:at + 2 * step]
        for label, template in TEMPLATES:
            wanted = set(template_words(template))
            share = len(wanted & set(passage)) / len(wanted)
            if share >= CONTAINMENT and re.search(MARKS.get(label, ""), f" {' '.join(passage)} "):
                similar.add(label)
                score = max(score, share)
    return len(own), sorted(places), sorted(base), sorted(base | similar), 1.0 if base else score


def test_labels_match_comparison_of_all_lines(spark):
    rng = random.Random(3)
    statements = [*PHRASES.values(), *(t for _, t in TEMPLATES)]
    docs = []
    for i in range(150):
        parts = []
        for _ in range(rng.randint(0, 4)):
            chosen = rng.choice(statements).split()
            for _ in range(rng.randint(0, 2)):
                chosen.pop(rng.randrange(len(chosen)))
            parts.append(rng.choice([" ", "\n", " Café\n", "x", "-"]) + rng.choice([str, str.upper])(" ".join(chosen)))
        docs.append((i, "".join(parts)))
    docs += [(1, None), (1, ""), (2, "CC-BY/nc"), (3, "éunder the mit license"), (4, "K under the mit license " * 300)]
    got = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    key = lambda r: (r[0], r[1], str(r))
    assert sorted(((r.doc_id, r.n_words, sorted(r.places), r.base_labels, r.labels, r.score) for r in got), key=key) == sorted(((i, *expected(t)) for i, t in docs), key=key)


def test_wrapped_and_reworded_statements(spark):
    docs = [("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"),
            ("bsd", " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"),
            ("gpl-3", "This program is licensed under\nthe GNU General\nPublic License,\nversion 3"),
            ("agpl-3", "This work is licensed under the GNU Affero General Public License, version 3"),
            ("apache-2", "Available under the Apache License, Version 2.0 (the License); licensed files"),
            ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."),
            ("cc-by-sa", "This text is licensed under a Creative Commons Attribution-ShareAlike 4.0\nInternational License"),
            ("", "This work is licensed under the GNU General Public License, version 1")]
    got = scan_licenses(spark.createDataFrame(docs, "doc_id string, text string")).collect()
    assert {r.doc_id: ",".join(r.labels) for r in got} == {label: label for label, _ in docs}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
