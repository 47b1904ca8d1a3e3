"""Address verdicts and main text on small sites made up for the tests."""

from __future__ import annotations

import random

from carelake.llm import page_text
from carelake.llm.page_text import common_lines, extract_text, page_lines
from carelake.llm.url_filter import judge_urls, page_links

PAGES = "page_id long, url string, html string"


def verdicts(spark, pages, links=None, **options):
    table = spark.createDataFrame(pages, PAGES)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, page_links(table) if links is None else links, **options).collect()}


def test_longest_rule_decides(spark):
    urls = ["http://Example.COM/en/1?x=/a#b", "https://www.example.com/en/", "http://a.example.com/en", "http://badexample.com/en/x", "http://x.net/fr/1",
            "http://x.net/FR/1", None, "no address", "ftp://net/es/", "x://com", "a://b://c/d", "http://org/#frag"]
    got = verdicts(spark, [(i, u, None) for i, u in enumerate(urls)])
    assert [got[i] for i in range(len(urls))] == [
        ("example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("a.example.com", "/en", "com/", "allow"), ("badexample.com", "/en/x", "com/", "allow"), ("x.net", "/fr/1", "net/fr/", "block"),
        ("x.net", "/FR/1", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("net", "/es/", "net/es/", "block"),
        ("com", "", None, "allow"), ("b:", "//c/d", None, "allow"), ("org", "/", None, "allow")]


def test_aliases_share_decisions_and_allow_goes_first(spark):
    canonical = '<link href="{}" rel=canonical>'
    refresh = '<META http-equiv="refresh" content="0; url={}">'
    pages = [(1, "http://a.org/1", canonical.format("http://bad.org/x")), (2, "https://b.org/2#top", refresh.format("http://a.org/1")), (3, "http://bad.org/x", ""),
             (4, "http://c.org/d/4", canonical.format("/5")), (5, "http://c.org/5", canonical.format("//bad.org/y")), (6, "http://good.org/", canonical.format("http://c.org/5")),
             (7, "http://other.org/", None), (8, "http://b.org/2", None)]
    rules = [("block", "bad.org", "/"), ("allow", "good.org", "/")]
    got = verdicts(spark, pages, rules=rules)
    assert {i: v[3] for i, v in got.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "block"}
    assert verdicts(spark, [], rules=rules) == {}


def longest(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(9)
    for _ in range(400):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        shared = [a[i] for i in sorted(common_lines(a, b))]
        rest = iter(b)
        assert len(shared) == longest(a, b) and all(x in rest for x in shared)


def test_main_text(spark):
    shell = "<html><head><title>T</title></head><body><div>Our site</div><ul><li>Home</li></ul>{}<div>All rights reserved</div></body></html>"
    pages = [(1, "http://a.org/news/1", shell.format("<h1>One</h1><p>First\n  text &amp; more<br>next")),
             (2, "http://a.org/news/2", shell.format("<h1>Two</h1><p>Second text</p>")),
             (3, "http://b.org/1", "<nav>Menu</nav><article><header><h1>A <b>title</b></h1></header><p>Body<script>var a='</p>'</script> text<div class='comments'><p>Nice</p></div><p>End</article><footer>x</footer>"),
             (4, "http://b.org/2", "<div class='ad'>Buy<article><h1>A title</h1><p>Body text</p><form>Mail</form><p>1 < 2 &lt; 3</p></artic"),
             (5, None, None), (6, "http://c.org/", "plain <span class='cookie-notice'>We use them</span> words")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, PAGES)).collect()}
    assert got == {1: "One\nFirst text & more next", 2: "Two\nSecond text", 3: "A title\nBody text\nEnd", 4: "A title\nBody text\n1 < 2 < 3", 5: "", 6: "plain\nwords"}
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


def test_copies_do_not_delete_each_other(spark, monkeypatch):
    monkeypatch.setattr(page_text, "range_ends", lambda places: [(("",) * 3, ("~",) * 3)])  # all pages in one range
    page = "<div>Our site</div><div>{}</div><p>{}</p><div>All rights reserved</div>"
    story = "A long story that stands in a plain paragraph, served under several addresses of the site, with nothing around it to mark it as the main text. " * 2
    pages = [(i, f"http://{host}.org/{i}", page.format("Story", story)) for host, ids in (("a", (1, 3, 4)), ("b", (6, 7)), ("c", (11, 12))) for i in ids]
    pages += [(5, "http://a.org/5", page.format("Other", "Quite another text, also of some length")), (10, "http://b.org/5", page.format("First", "Words that come before the copies"))]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, PAGES)).collect()}
    assert {got[i] for i in (1, 3, 4, 6, 7)} == {f"Story\n{story.strip()}"}
    assert got[5] == "Other\nQuite another text, also of some length" and all(story.strip() in got[i] for i in (11, 12))


def test_long_pages_stay_fast():
    assert len(page_lines("<p>x" * 50_000 + "<div " + '"' * 9_999)) == 50_000
