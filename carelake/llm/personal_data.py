"""Personal data in texts: fixed formats, and what is found from their patterns.

E-mail addresses, IP addresses, payment cards and phone numbers in a fixed
format are found first, in one pass over the texts. They are the seeds. The
same pass notes every candidate: up to ``RUN`` neighbouring words with a digit
or an @, with two lexical patterns each, its own shape (digits as 9, letters as
a) and the words before it with its rough shape.

Spark then scores the graph of patterns and the values seen in them. A pattern
is trusted for a kind when enough different values in it are of that kind and
hardly any are not; values in trusted patterns take the kind and count in the
next round. Candidates in trusted patterns are added to the result unless they
overlap a span that is already there. So a number written into the next one,
or one with a typing error, is found by the company it keeps.

Null texts are empty. Positions are code points, ends exclusive. Rows that
share a key are separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.textbytes import buffers, row_blocks
from carelake.session import ensure_checkpoint_dir, new_work_folder

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is read from its first digit, so long runs of digits cost no retries.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WORD = re.compile(r"\S+")
MARKED = re.compile(r"[0-9@]")
OUTER = " .,;:!?\"'<>[]{}"

RUN = 4
ROUNDS = 3
MIN_VALUES = 5
TRUST = 0.9

SPAN = "struct<kind:int,start:int,end:int>"
CANDIDATE = "struct<start:int,end:int,value:long,shape:long,context:long,kind:int>"


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything in a fixed format, in that order."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(p[-4000:]) <= 255 and not p[:-4000].strip("0") for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 16, 19), (3, PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def stable_hash(text: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text) - (1 << 63)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Runs of marked words with their value, patterns and known kind."""
    kinds = {(start, end): kind for kind, start, end in known}
    out, run, before = [], [], ("", "")
    for word in WORD.finditer(text):
        if MARKED.search(word[0]):
            run = [*run[1 - RUN:], word]
        else:
            run, before = [], (before[1], word[0])
            continue
        for first in range(len(run)):
            piece = text[run[first].start():word.end()]
            start = run[first].start() + len(piece) - len(piece.lstrip(OUTER))
            value = piece.strip(OUTER)
            shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", value))
            rough = re.sub("9+", "9", shape)
            context = " ".join(before).lower() if first == 0 else run[first - 1][0].lower()
            out.append({"start": start, "end": start + len(value), "value": stable_hash(value), "shape": stable_hash(f"s{shape}"),
                        "context": stable_hash(f"c{context}|{rough}"), "kind": kinds.get((start, start + len(value)), -1)})
    return out


def scan(docs: DataFrame) -> DataFrame:
    """Fixed formats and candidates of every document."""
    types = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    noted = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64()), ("shape", pa.int64()), ("context", pa.int64()), ("kind", pa.int32())])
    marks = np.zeros(256, bool)
    marks[[64, *range(48, 58)]] = True

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch):
                texts = part.column("text")
                data, offsets = buffers(texts)
                marked = np.diff(np.searchsorted(np.flatnonzero(marks[data]), offsets)) > 0
                spans: list[list] = [[] for _ in range(part.num_rows)]
                seen: list[list] = [[] for _ in range(part.num_rows)]
                for row in np.flatnonzero(marked).tolist():
                    text = texts[row].as_py()
                    known = fixed_formats(text)
                    spans[row] = [dict(zip(("kind", "start", "end"), s)) for s in known]
                    seen[row] = candidates(text, known)
                yield pa.record_batch([part.column("key"), part.column("print"), pa.array(spans, pa.list_(types)), pa.array(seen, pa.list_(noted))],
                                      ["key", "print", "base", "seen"])

    return docs.mapInArrow(find, f"key {docs.schema['key'].dataType.simpleString()}, print long, base array<{SPAN}>, seen array<{CANDIDATE}>")


def trusted_patterns(seen: DataFrame) -> DataFrame:
    """(``pattern``, ``kind``) of the patterns that mark one kind of data."""
    ensure_checkpoint_dir(seen.sparkSession)
    edges = (seen.select("value", "kind", F.explode(F.array("shape", "context")).alias("pattern"))
             .groupBy("pattern", "value").agg(F.max("kind").alias("kind")).checkpoint())
    kinds = edges.where("kind >= 0").groupBy("value").agg(F.max("kind").alias("kind"))
    trusted = None
    for _ in range(ROUNDS):
        kinds = kinds.checkpoint()
        labelled = edges.drop("kind").join(kinds, "value", "left")
        counts = labelled.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("n"))
        totals = counts.groupBy("pattern").agg(F.sum("n").alias("total"), F.max_by("kind", F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("kind"),
                                               F.max(F.when(F.col("kind").isNotNull(), F.col("n"))).alias("n"))
        trusted = totals.where((F.col("n") >= MIN_VALUES) & (F.col("n") >= TRUST * F.col("total"))).select("pattern", "kind").checkpoint()
        found = edges.drop("kind").join(trusted, "pattern").groupBy("value").agg(F.min("kind").alias("kind"))
        kinds = kinds.union(found.join(kinds, "value", "left_anti"))
    return trusted


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, ``print`` (a hash of its text), ``base``
    (fixed formats) and ``added`` (found from patterns), both arrays of
    (kind, start, end) with kinds as numbers into ``KINDS``."""
    folder = new_work_folder(docs.sparkSession, "personal_data")
    (scan(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), F.col(text).alias("text")))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    scanned = docs.sparkSession.read.parquet(folder)
    seen = scanned.select("row", F.explode("seen").alias("c")).select("row", "c.*")
    trusted = trusted_patterns(seen)
    new = (seen.where("kind < 0").select("row", "start", "end", F.explode(F.array("shape", "context")).alias("pattern"))
           .join(trusted, "pattern").groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("new")))
    # Longer spans first; none may overlap an earlier one or a fixed format.
    order = F.array_sort("new", lambda a, b: F.coalesce(F.nullif((b["end"] - b["start"]) - (a["end"] - a["start"]), F.lit(0)), F.nullif(a["start"] - b["start"], F.lit(0)), a["kind"] - b["kind"]))
    free = lambda taken, x: ~F.exists(taken, lambda t: (t["start"] < x["end"]) & (x["start"] < t["end"]))
    added = F.aggregate(order, F.col("base"), lambda taken, x: F.when(free(taken, x), F.concat(taken, F.array(x))).otherwise(taken),
                        lambda taken: F.slice(taken, F.size("base") + 1, F.greatest(F.size(taken), F.lit(1))))
    return (scanned.drop("seen").join(new, "row", "left")
            .select(F.col("key").alias(key), "print", "base", F.coalesce(added, F.array().cast(f"array<{SPAN}>")).alias("added")))


def span_list(spans: str | F.Column) -> F.Column:
    """Spans as text: kind:start:end, by kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace personal data in the texts by its kind in angle brackets.

    All rows and columns stay; texts without personal data are unchanged.
    """
    names = docs.columns
    plain = docs.toDF(*(f"_{i}" for i in range(len(names))))
    own, body = f"_{names.index(key)}", f"_{names.index(text)}"
    spans = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = (find_personal_data(docs, key, text).select(F.col(key).alias("key"), "print", spans.alias("spans"))
             .where(F.size("spans") > 0).dropDuplicates(["key", "print"]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, body):
                marked = part.column("spans")
                if marked.null_count < part.num_rows:
                    texts = part.column(body).to_pylist()
                    for row, spans in enumerate(marked.to_pylist()):
                        if spans:
                            texts[row] = without(texts[row], spans)
                    part = part.set_column(part.schema.get_field_index(body), body, pa.array(texts, part.schema.field(body).type))
                yield part.drop_columns(["spans"])

    joined = (plain.join(found, (F.xxhash64(body) == found["print"]) & plain[own].eqNullSafe(found["key"]), "left")
              .select(*plain.columns, "spans"))
    return joined.mapInArrow(replace, plain.schema).toDF(*names)


def without(text: str, spans: list[dict]) -> str:
    """The text with each span, or group of overlapping spans, replaced."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], f"<{KINDS[span['kind']]}>"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])
