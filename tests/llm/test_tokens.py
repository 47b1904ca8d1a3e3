"""Token ids, token files and packed sequences against the tokenizer library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carelake.llm import simple8b
from carelake.llm.packing import best_fit, pack_documents
from carelake.llm.token_files import read_token_files, token_file_digests, write_token_files
from carelake.llm.tokens import encoder, tokenizer_file

ODD = ["it's they'll 'sam  x'\n\n foo\tbar \n", None, "", "  lead  ", "a'", "'s", "''s 'S we've I'd '", "日本語 テスト 12３４ ½ x²", "  x  y \r\n\r\n z",
       "don't!'s !'s", "\x1c\x1d a", "end   ", "'r", "e x　 y", "a <|endoftext|> b", "x" * 3000, "word " * 1500]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(None, "byte_bpe_50k.json")


def plain_ids(path, text, end):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_the_librarys(name):
    with open(tokenizer_file(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        tool = encoder(file.read())
    rng = random.Random(1)
    bits = ["'", "s", "ll", " ", "  ", "\n", "é", "1", "!", "word", " ", "re", "٣", "_"]
    texts = [t for t in ODD if "<|" not in (t or "")] + ["".join(rng.choice(bits) for _ in range(rng.randint(0, 25))) for _ in range(500)]
    for part in (texts, ODD):
        ids, bounds = tool.encode(pa.array(part))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [tool.tokenizer.encode(t or "", add_special_tokens=False).ids for t in part]


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 5, 4096, 4097, 20000):
        for top in (1, 2, 3, 300, 50257, 2**32 - 1):
            ids = rng.integers(0, top, n).astype(np.uint32)
            assert (simple8b.decode(*simple8b.encode(ids), n) == ids).all()


def test_token_files_hold_documents_in_order(spark, path, tmp_path):
    docs = [(i * 37 % 101, ODD[i % len(ODD)]) for i in range(60)] + [(5, "again"), (5, "again"), (None, "no key")]
    write_token_files(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), f"{tmp_path}/t", path, end_id=2)
    got = sorted(read_token_files(spark, f"{tmp_path}/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((d for d, _ in docs), key=lambda d: (d is not None, d or 0))
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) for r in got)])[:-1].tolist()
    assert sorted(map(tuple, (r.ids for r in got))) == sorted(tuple(plain_ids(path, t, 2)) for _, t in docs)
    digests = {r.start: (r.n_tokens, r.ids_crc32) for r in token_file_digests(spark, f"{tmp_path}/t").collect()}
    assert digests == {r.start: (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in got}


def test_best_fit_matches_search_of_all_windows():
    rng = np.random.default_rng(2)
    for _ in range(50):
        capacity = int(rng.integers(1, 70))
        lengths, rooms = rng.integers(1, capacity + 1, 60), []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits)[1]] -= length
            else:
                rooms.append(capacity - length)
        windows, _ = best_fit(lengths, capacity)
        assert sorted(capacity - np.bincount(windows, weights=lengths).astype(int)) == sorted(rooms)


def test_sequences_hold_every_id_once(spark, path):
    docs = [(i, t) for i, t in enumerate(ODD)] + [(3, "again"), (None, "no key")]
    got = pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), path, window=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, r.length, r.ids_crc32))
    for parts in sequences.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    for key, text in docs:
        ids = plain_ids(path, text, 0)
        parts = sorted(pieces[key, len(ids)])
        assert [a for a, _, _ in parts] == list(range(0, len(ids), 64))
        assert all(zlib.crc32(np.array(ids[a:a + n], "<u4").tobytes()) == crc for a, n, crc in parts)


def test_empty_tables(spark, path, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, f"{tmp_path}/t", path)
    assert read_token_files(spark, f"{tmp_path}/t").count() == 0 and pack_documents(none, path).count() == 0
