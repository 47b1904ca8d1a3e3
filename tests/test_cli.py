"""The command-line runner lists the jobs and stores a job's result."""

from __future__ import annotations

import os
import tempfile

from carelake.__main__ import available, main


def test_list_names_every_job():
    names = available()
    assert "treatments_by_age_band" in names and "nightly_refresh" in names
    assert main(["--list"]) == 0


def test_runs_a_job_and_stores_its_result(spark, data_dir):
    out = tempfile.mkdtemp(prefix="run-cli-", dir="/tmp")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert main(["state_claim_ratio", os.path.join(data_dir, "sf0.001"), out]) == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stored = spark.read.parquet(os.path.join(out, "state_claim_ratio"))
    assert stored.columns == ["state", "ratio"] and stored.count() > 0


def test_unknown_job_is_a_usage_error():
    assert main(["no_such_job", "a", "b"]) == 2
