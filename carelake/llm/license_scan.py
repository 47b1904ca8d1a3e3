"""License statements in texts: exact phrases and similar wording.

Phrases are found word by word. Wording is found as an exact set-similarity
join between passages of all texts and the license templates: a passage matches
when it holds at least ``CONTAINMENT`` of a template's distinct words and the
words that tell its license and version from others (``MARKS``). Passages are
overlapping runs of words, so it does not matter where lines break. To
compare few passages in full, template words are put in order of their document
frequency over the whole corpus, rarest first, and then

* a passage must hold one of a template's first ``size - needed + 1`` words
  (prefix filter),
* it must have enough template words at all (length filter),
* and enough must follow the first common word on both sides (positional filter).

Before that, only passages with one of each template's longest words leave the
scan, so a common line costs its documents' rows and no more.

None of the filters loses a match. Everything runs as Spark SQL expressions;
only the template words (a constant few hundred) pass through the driver.

Null or empty texts have no words, places or labels, and score 0. Rows that
share a key are separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import new_work_folder

# Letters, digits and anything beyond ASCII make words; the rest separates them.
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Usual statements of common licenses.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "This project is released under the terms of the MIT License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl-3", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("agpl-3", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    ("cc0", "To the extent possible under law the author has waived all copyright and related rights to this work"),
]
CONTAINMENT = 0.8
# What a passage must hold besides, as a pattern over its words in lower case.
MARKS = {
    "mit": " mit | hereby granted ",
    "apache-2": " apache( [^ ]+){0,3} 2 ",
    "gpl-2": " gnu general( [^ ]+){0,4} 2 ",
    "gpl-3": " gnu general( [^ ]+){0,4} 3 ",
    "lgpl-3": " lesser general( [^ ]+){0,4} 3 ",
    "agpl-3": " affero general( [^ ]+){0,4} 3 ",
    "mpl-2": " mozilla( [^ ]+){0,4} 2 ",
    "cc-by": " attribution 4 ",
    "cc-by-sa": " sharealike ",
    "cc-by-nc": " noncommercial ",
}


def template_words(text: str) -> list[str]:
    return sorted(set(re.findall("[a-z0-9]+", text.lower())))


def passage_step(templates: list[tuple[str, str]]) -> int:
    """Words from one passage to the next; a passage is twice as long, so that
    a statement with a third more words than its template lies in one."""
    return max(len(re.findall("[a-z0-9]+", t.lower())) for _, t in templates) * 4 // 3


def passages(own_words: Column, step: int) -> Column:
    """Overlapping runs of words that together cover a text."""
    # The outer transform keeps the words from being split anew for each run.
    return F.flatten(F.transform(F.array(own_words), lambda own: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(own) - step - 1, F.lit(0)), F.lit(step)), lambda i: F.slice(own, i + 1, 2 * step))))


def words(text: Column) -> Column:
    """The words of a text, A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.filter(F.split(F.translate(text, upper, upper.lower()), f"{BREAK}+"), lambda w: w != "")


def phrase_places(text: Column, own_words: Column, phrase: str) -> Column:
    """The word positions at which a phrase starts."""
    parts = phrase.split()
    present = text.rlike(f"(?i)(?<!{LETTER}){f'{BREAK}+'.join(parts)}(?!{LETTER})")
    starts = F.filter(F.transform(own_words, lambda w, i: F.when(
        (w == parts[0]) & (F.slice(own_words, i + 1, len(parts)) == F.array(*map(F.lit, parts))), i)), lambda i: i.isNotNull())
    return F.when(present, starts).otherwise(F.array().cast("array<int>"))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document: the key, ``n_words``, ``places`` (word positions of
    phrases), ``base_labels`` and ``labels`` (sorted arrays) and ``score``, the
    largest containment (1 where a phrase stands)."""
    spark = docs.sparkSession
    sets = [(i, label, template_words(t)) for i, (label, t) in enumerate(templates)]
    needed = {i: math.ceil(containment * len(s) - 1e-9) for i, _, s in sets}
    vocabulary = sorted({w for _, _, s in sets for w in s})
    known = F.array(*map(F.lit, vocabulary))
    least = min(needed.values())
    # A passage that matches holds one of any size - needed + 1 words; long words are rare.
    likely = F.array(*map(F.lit, sorted({w for i, _, s in sets for w in sorted(s, key=lambda w: (-len(w), w))[:len(s) - needed[i] + 1]})))

    body = F.coalesce(F.col(text), F.lit(""))
    found = F.struct(*(phrase_places(body, words(body), phrase).alias(label) for label, phrase in phrases.items()))
    possible = F.filter(passages(words(body), passage_step(templates)), lambda own: F.arrays_overlap(own, likely))
    noted = F.filter(F.transform(possible, lambda own: F.struct(F.array_intersect(own, known).alias("known"), F.concat(F.lit(" "), F.array_join(own, " "), F.lit(" ")).alias("text"))),
                     lambda x: F.size(x["known"]) >= least)
    folder = new_work_folder(spark, "license_scan")
    (docs.select(F.col(key).alias("key"), F.regexp_count(body, F.lit(f"{LETTER}+")).cast("long").alias("n_words"), found.alias("found"), F.array_distinct(noted).alias("passages"))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    scanned = spark.read.parquet(folder)

    counts = {r.word: r.n for r in scanned.select(F.explode(F.array_distinct(F.flatten("passages.known"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    sets = [(i, label, sorted(s, key=order.index)) for i, label, s in sets]
    prefixes = spark.createDataFrame([(w, i, label, at, len(s), needed[i], s, MARKS.get(label, "")) for i, label, s in sets for at, w in enumerate(s[:len(s) - needed[i] + 1])],
                                     "word string, template int, label string, at int, size int, needed int, words array<string>, mark string")

    ordered = F.array_intersect(F.array(*map(F.lit, order)), F.col("passage.known"))
    candidates = (scanned.select("row", F.explode("passages").alias("passage")).select("row", "passage.text", ordered.alias("known"))
                  .select("row", "text", "known", F.posexplode("known").alias("place", "word"))
                  .join(F.broadcast(prefixes), "word")
                  .where(F.least(F.col("size") - F.col("at"), F.size("known") - F.col("place")) >= F.col("needed")))
    shared = F.size(F.array_intersect("known", "words"))
    matched = (candidates.where((shared >= F.col("needed")) & F.rlike("text", F.col("mark"))).groupBy("row")
               .agg(F.collect_set("label").alias("similar"), F.max(shared / F.col("size")).alias("containment")))

    places = F.flatten(F.array(*(F.col(f"found.`{label}`") for label in phrases)))
    base = F.array_compact(F.array(*(F.when(F.size(f"found.`{label}`") > 0, label) for label in phrases)))
    return (scanned.join(matched, "row", "left")
            .select(F.col("key").alias(key), "n_words", places.alias("places"), F.array_sort(base).alias("base_labels"),
                    F.array_sort(F.array_union(base, F.coalesce("similar", F.array().cast("array<string>")))).alias("labels"),
                    F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score")))
