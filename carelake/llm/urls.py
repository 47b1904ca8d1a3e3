"""Parts of web addresses as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"


def host(url: Column) -> Column:
    """What follows ``://`` up to a slash, ? or #, A to Z in lower case; else ''."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, UPPER.lower())


def path(url: Column) -> Column:
    """What follows the host up to ? or #; else ''."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def resource(url: Column) -> Column:
    """Host, path and query: what a server answers to, whatever the scheme."""
    return F.concat(host(url), F.when(path(url) == "", "/").otherwise(path(url)), F.regexp_extract(url, PARTS, 3))
