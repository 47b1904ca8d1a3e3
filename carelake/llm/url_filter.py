"""Allowing and blocking web pages by address, aliases included.

A rule names a host, with all its subdomains, and the start of a path; of
several that fit, the longest decides. Pages without a rule take the decision
of their aliases: addresses joined by redirects and canonical links, over any
number of steps. An explicit allow among the aliases goes before any block; a
page without either is allowed.

Aliases are connected components of the graph of links, found with joins.
Addresses that differ only in scheme or fragment are one node. Rules join on
the ends of the host name, so a large rule table costs a shuffle and no scan
per page.

A null address, or one without ``://``, has an empty host and path, fits no
rule and has no aliases. Repeated rows are judged alike, each on its own row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm import urls
from carelake.operators.components import connected_components
from carelake.session import ensure_checkpoint_dir

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

ATTRIBUTE = r"""(?is)\b{}\s*=\s*["']?([^"'>\s]+)"""


def link_targets(html: Column) -> Column:
    """Addresses that a page names as its canonical form or redirects to."""
    tags = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    canonical = F.transform(F.filter(tags, lambda t: t.rlike(r"""(?is)^<link\b.*\brel\s*=\s*["']?canonical\b""")),
                            lambda t: F.regexp_extract(t, ATTRIBUTE.format("href"), 1))
    refresh = F.transform(F.filter(tags, lambda t: t.rlike(r"""(?is)^<meta\b.*\bhttp-equiv\s*=\s*["']?refresh\b""")),
                          lambda t: F.regexp_extract(t, ATTRIBUTE.format("url"), 1))
    return F.filter(F.concat(canonical, refresh), lambda t: t != "")


def absolute(target: Column, base: Column) -> Column:
    """A link's full address, seen from the page at ``base``."""
    site = F.concat(F.lit("http://"), urls.host(base))
    return (F.when(target.contains("://"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .otherwise(F.concat(site, F.regexp_replace(F.concat(urls.path(base), F.lit("")), "[^/]*$", ""), target)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(``source``, ``target``) for redirects and canonical links in ``pages``."""
    return (pages.where(urls.host(F.col(url)) != "").select(F.col(url).alias("source"), F.explode(link_targets(F.col(html))).alias("t"))
            .select("source", absolute(F.col("t"), F.col("source")).alias("target")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Iterable[tuple[str, str, str]] | DataFrame = RULES,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: the key, ``host``, ``path``, the ``rule`` that fits
    (host and path, or null) and the ``verdict``.

    ``links`` are (source, target) address pairs. ``rules`` are (verdict,
    host, path) rows.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "verdict string, host string, path string")
    rules = rules.toDF("rule_verdict", "rule_host", "rule_path")

    def address(column: Column) -> list[Column]:
        return [urls.host(column).alias("host"), urls.path(column).alias("path"), urls.resource(column).alias("node")]

    judged = pages.select(F.col(key).alias("key"), *address(F.col(url)))
    linked = links.select(F.explode(F.array(*links.columns)).alias("u")).distinct().select(*address(F.col("u")))
    # Each distinct address once, however many pages carry it.
    nodes = judged.select("host", "path", "node").union(linked).distinct()
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    ruled = (nodes.select("host", "path", "node", F.explode(ends).alias("rule_host")).join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
             .select("host", "path", F.struct(F.length(F.concat("rule_host", "rule_path")).alias("n"), F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")).alias("r"))
             .groupBy("host", "path").agg(F.max("r").alias("r")).select("host", "path", "r.rule", "r.verdict").checkpoint())

    components = connected_components(links.select(*(urls.resource(F.col(c)).alias(c) for c in links.columns)))
    aliases = components.union(components.select(F.col("component").alias("node"), "component").distinct()).distinct().checkpoint()
    inherited = (aliases.join(nodes, "node").join(ruled, ["host", "path"]).groupBy("component").agg(F.min("verdict").alias("inherited"))  # allow before block
                 .join(aliases, "component").select("node", "inherited"))
    return (judged.join(ruled, ["host", "path"], "left").join(inherited, "node", "left")
            .select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict")))
