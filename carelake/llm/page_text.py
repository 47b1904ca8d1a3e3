"""The main text of web pages by comparing neighbouring pages of a site.

Every page becomes a list of text lines, one per block element. Pages are
sorted by host and path, and each is compared with the neighbour whose path
starts most like its own: lines in the longest common subsequence of the two
belong to the site and are deleted. Markup then settles what it states plainly.
Text inside ``article`` or ``main`` stays although a neighbour repeats it (the
same article is often served under two addresses), and menus, headers, footers,
sidebars, forms, notices, adverts and comments go although no neighbour has
them.

Rows are dealt out by ranges of host and path, so a host of any size spreads
over many tasks; the pages at the ends of each range also go to the next range,
so every page meets both its neighbours.

Where no ``article`` or ``main`` protects the text, a copy of the page would
delete all of it. Such a page is compared with the nearest page that differs
from it; if its part of the host has none, only markup decides. Pages wait for
a later one only in a run of copies, which share the lines they hold.
Null or empty pages have no text. Repeated rows are separate pages.
"""

from __future__ import annotations

import html
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from carelake.llm import urls
from carelake.llm.textbytes import row_blocks

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

RAW = frozenset("script style textarea title noscript template iframe svg".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
CONTENT = frozenset(("article", "main"))
SITE = frozenset("nav header footer aside form menu dialog button select".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class, id and role that mark parts of a page as not its main text.
SITE_NAMES = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    disqus footer header menu nav navbar navigation newsletter notice notices popup promo promoted related sidebar share sharing social
    sponsor sponsored subscribe widget""".split())


# Pages are copies when lines of one hold this share of the other's characters.
COPY_SHARE = 0.8


@dataclass(frozen=True)
class Line:
    text: str
    content: bool  # inside article or main
    site: bool  # inside an element that is not main text


def is_site_part(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in SITE:
        return tag != "header" or not in_content  # an article's own header holds its title
    return bool(attributes) and tag not in CONTENT | {"html", "body"} and any(
        SITE_NAMES & set(re.split(r"[^a-z0-9]+", m[1].lower())) for m in NAMES.finditer(attributes))


def page_lines(source: str) -> list[Line]:
    """The text of each block element, in page order."""
    lines: list[Line] = []
    parts: list[str] = []
    content, outside, at = 0, [], 0  # outside: open tags since a site part began

    def close_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append(Line(text, content > 0, bool(outside)))

    while found := TAG.search(source, at):
        parts.append(source[at:found.start()])
        at = found.end()
        closing, tag, attributes = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag == "br":
            parts.append(" ")
        if tag in BLOCKS:
            close_line()
        if tag in CONTENT:
            if not closing:
                outside = [] if not content else outside  # an unclosed part before the article
            content = max(0, content + (-1 if closing else 1))
        elif outside:
            if not closing and tag == outside[0]:
                outside.append(tag)
            elif closing and tag == outside[0]:
                if len(outside) == 1:
                    close_line()
                outside.pop()
        elif not closing and tag not in EMPTY and is_site_part(tag, attributes, content > 0):
            close_line()
            outside = [tag]
        else:
            continue
    parts.append(source[at:])
    close_line()
    return lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of two lists.

    One addition per line of ``b`` updates a whole row of the alignment, kept
    as the bits of an integer.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(a)) - 1
    rows = [every]
    for line in b:
        row = rows[-1]
        match = row & places.get(line, 0)
        rows.append(((row + match) | (row - match)) & every)
    shared, i, j = set(), len(a), len(b)
    while i and j:
        if rows[j] >> (i - 1) & 1:
            i -= 1
        else:
            j -= 1
            if not j or rows[j] >> (i - 1) & 1:
                i -= 1
                shared.add(i)
    return shared


def is_copy(lines: list[Line], other: list[Line]) -> bool:
    """Hardly anything that may be main text is in only one of the pages."""
    a, b = ([x.text for x in page if not x.site] for page in (lines, other))
    shared = sum(len(a[i]) for i in common_lines(a, b))
    return shared >= COPY_SHARE * max(sum(map(len, a)), sum(map(len, b)))


def main_text(lines: list[Line], neighbour: list[Line] | None) -> str:
    shared = common_lines([x.text for x in lines], [x.text for x in neighbour]) if neighbour else set()
    return "\n".join(x.text for i, x in enumerate(lines) if not x.site and (x.content or i not in shared))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """One row per page: the key, the address and the main text."""
    def same_host(page: dict, other: dict | None) -> bool:
        return bool(other and page["host"] and other["host"] == page["host"])

    def differs(page: dict, other: dict | None) -> bool:
        return same_host(page, other) and not is_copy(page["lines"], other["lines"])

    def nearest(page: dict, others: list[dict | None]) -> list[Line] | None:
        same = [x for x in others if same_host(page, x)]
        return max(same, key=lambda x: len(os.path.commonprefix([x["path"], page["path"]])))["lines"] if same else None

    def result(page: dict, others: list[dict | None]) -> tuple:
        return page["key"], page["url"], main_text(page["lines"], nearest(page, others))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = page = None
        done: list[tuple] = []
        waiting: list[dict] = []  # copies of each other without a differing page before them
        held: dict[Line, Line] = {}

        def finish(before: dict | None, page: dict, after: dict | None) -> None:
            if any(x.content for x in page["lines"]):
                page["earlier"] = None
                if not page["guest"]:
                    done.append(result(page, [before, after]))
            else:
                earlier = [before and {c: before[c] for c in ("host", "path", "lines")}, before and before["earlier"]]
                page["earlier"] = next((x for x in earlier if differs(page, x)), None)
                if page["guest"]:
                    pass
                elif page["earlier"]:
                    done.append(result(page, [page["earlier"], after if differs(page, after) else None]))
                else:
                    page["lines"] = [held.setdefault(x, x) for x in page["lines"]]
                    waiting.append(page)
            if waiting and (not same_host(waiting[-1], after) or differs(waiting[-1], after)):
                done.extend(result(x, [after if differs(x, after) else None]) for x in waiting)
                waiting.clear()
                held.clear()

        def flush() -> pa.RecordBatch:
            columns = [pa.array([row[i] for row in done], kind) for i, kind in enumerate((key_type, pa.string(), pa.string()))]
            done.clear()
            return pa.record_batch(columns, ["key", "url", "text"])

        for batch in batches:
            for part in row_blocks(batch, "html"):
                for row in range(part.num_rows):
                    after = {c: part.column(c)[row].as_py() for c in ("key", "url", "host", "path", "guest")}
                    after["lines"] = page_lines(part.column("html")[row].as_py() or "")
                    if page:
                        finish(before, page, after)
                    before, page = page, after
                yield flush()
        if page:
            finish(before, page, None)
        yield flush()

    key_type = to_arrow_type(pages.schema[key].dataType)
    address = F.col(url)
    place = [urls.host(address).alias("host"), urls.path(address).alias("path"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name")]
    rows = pages.select(F.col(key).alias("key"), address.alias("url"), *place, F.col(source).alias("html"))
    ends = range_ends(pages.select(*place))
    return (rows.withColumn("to", F.explode(ranges_of(ends)("host", "path", "name")))
            .select("key", "url", "host", "path", "name", "html", (F.col("to") % 2 == 1).alias("guest"), F.floor(F.col("to") / 2).cast("int").alias("range"))
            .repartitionById(max(1, len(ends)), "range").sortWithinPartitions("host", "path", "name")
            .mapInArrow(extract, f"key {pages.schema[key].dataType.simpleString()}, url string, text string")
            .withColumnsRenamed({"key": key, "url": url}))


def range_ends(places: DataFrame) -> list[tuple[tuple, tuple]]:
    """Even ranges of the rows in order: the first and last row of each."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first or batch.slice(0, 1), batch.slice(batch.num_rows - 1)
        if first:
            yield from (first, last)

    names = places.columns
    parts = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Two rows for each range, whatever the number of pages.
    found = sorted(tuple(r) for r in places.repartitionByRange(parts, *names).sortWithinPartitions(*names).mapInArrow(ends, places.schema).collect())
    return list(zip(found[::2], found[1::2]))


def ranges_of(ends: list[tuple[tuple, tuple]]):
    """A function for each row's range, doubled; plus one where it is a guest."""
    firsts = [first for first, _ in ends]

    @F.udf("array<int>", useArrow=True)
    def ranges(*place: str) -> list[int]:
        own = bisect_right(firsts, place) - 1
        out = [2 * own]
        if place == ends[own][0] and own:
            out.append(2 * own - 1)
        if place == ends[own][1] and own + 1 < len(ends):
            out.append(2 * own + 3)
        return out

    return ranges
