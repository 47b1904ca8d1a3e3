"""Run a report on Spark and its reference SQL on DuckDB, and compare rows."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb

from carelake.sources.schemas import TABLE_NAMES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _exact_part(row):
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, f"{v:.6g}")
                 for v in row)


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def diff(spark_rows, oracle_rows, limit: int = 5) -> str:
    """Empty when both sides hold the same multiset of rows; floats are
    compared with a relative tolerance of 1e-9."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in oracle_rows]
    if Counter(a) == Counter(b):
        return ""
    if len(a) == len(b) and Counter(map(_exact_part, a)) == Counter(map(_exact_part, b)):
        groups_a, groups_b = {}, {}
        for r in a:
            groups_a.setdefault(_exact_part(r), []).append(r)
        for r in b:
            groups_b.setdefault(_exact_part(r), []).append(r)
        if all(all(_close(x, y) for x, y in zip(sorted(groups_a[k], key=_sort_key),
                                                  sorted(groups_b[k], key=_sort_key)))
               for k in groups_a):
            return ""
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).items())[:limit]
    only_b = list((cb - ca).items())[:limit]
    return (f"spark={len(a)} oracle={len(b)}\n"
            f"only in spark: {only_a}\nonly in oracle: {only_b}")
