"""Plan shape: reports stay on the JVM (no Python UDF), form no cartesian
product, and date filters reach the Parquet scan."""

from __future__ import annotations

import os

import pytest

from carelake import jobs
from carelake.plans import operations
from tests.helpers import tables

REPORTS = sorted(n for n, j in vars(jobs).items() if getattr(j, "kind", "") == "report")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_python_udf_or_cartesian_product(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_year_filter_is_pushed_to_the_scan(spark, data_dir):
    df = jobs.treatments_by_age_band(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2022-01-01)" in plan


def test_column_pruning_reaches_the_scan(spark, data_dir):
    df = jobs.disease_claim_counts(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<treatmentID:bigint,diseaseID:bigint,claimID:bigint>" in plan


@pytest.mark.parametrize("build", [lambda t: t.prescriptions("lines"), lambda t: t.treatments("date"), operations.patient_summary])
def test_partitions_held_whole_are_not_merged(spark, build):
    rows = build(tables(spark, treatment=[(1, None, 1, 1, 7)], claim=[(7, 10, "u")], insuranceplan=[("u", "p", 3)],
                        insurancecompany=[(3, "c", None)], patient=[(1, None, None)], prescription=[(5, 1, 1, [(2, 4)])]))
    assert rows.count() == 1
    assert "REPARTITION_BY_NUM" in _plan(rows)


def test_prescribed_medicines_are_listed_once_for_the_stock_then_held(spark):
    plan = _plan(operations.stock_at_treatment(tables(spark, prescription=[(5, 1, 1, [(2, 4)])])))
    assert plan.count("Generate explode") == 1


def test_copies_of_treatments_are_looked_for_once_for_episodes(spark):
    plan = _plan(operations.care_episodes(tables(spark, treatment=[(1, None, 1, 1, 7)], claim=[(7, 10, "u")])))
    assert plan.count("REPARTITION_BY_NUM") == 2  # treatments and claims
