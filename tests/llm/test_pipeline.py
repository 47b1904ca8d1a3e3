"""The corpus pipeline from made-up documents to packed sequences."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(10)
    words = lambda n: " ".join("".join(rng.choices("abcdefghijklm", k=6)) for _ in range(n))
    passage, article = words(30), words(120)
    rows = [(1, article), (2, article), (3, article + " more"), (4, "too short"), (5, words(80) + " " + passage), (6, words(90) + " write to someone@example.com"),
            (7, None), (7, ""), (8, words(3000))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    seen = docs
    for name, stage in STAGES[:-1]:
        folder = f"{tmp_path}/{name.replace(' ', '_')}"
        stage(spark, seen, str(tmp_path)).write.parquet(folder)
        seen = spark.read.parquet(folder)
        assert seen.columns == docs.columns
    texts = {r.doc_id: r.text for r in seen.collect()}
    assert sorted(texts) == [1, 5, 6, 8] and texts[1] == article and texts[8] == rows[-1][1]
    assert passage not in texts[5] and texts[6].endswith("write to <email>")
    packed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 5, 6, 8}
    assert all(r.offset + r.length <= 1024 for r in packed)
