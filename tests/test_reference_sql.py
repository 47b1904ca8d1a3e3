"""Every report with reference SQL returns the same rows as DuckDB running
that SQL over the same Parquet tables, on the small scale and on the table
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import carelake.plans as plans_pkg
from carelake import jobs
from tests.compare import diff, duckdb_rows

_MODULES = [importlib.import_module(f"carelake.plans.{m.name}") for m in pkgutil.iter_modules(plans_pkg.__path__)]

# Jobs whose result is defined by reference SQL and that need no staging.
_SKIP = {"nightly_refresh", "curate_fact_tables"}


def _reference(name: str) -> str | None:
    for module in _MODULES:
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql:
            return sql
    return None


CASES = sorted(name for name, job in vars(jobs).items()
               if callable(job) and not name.startswith("_") and name not in _SKIP and _reference(name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, _reference(name))
    assert df.columns == cols
    problem = diff(df.collect(), expected)
    assert not problem, problem
