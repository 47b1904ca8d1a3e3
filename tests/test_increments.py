"""Reports continued from load to load, and combined summaries. Rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from carelake.plans import increments
from tests.helpers import D, as_set, tables


def test_cases_are_the_same_however_loads_are_split(spark, tmp_path):
    rng = random.Random(6)
    address = [(1, None, "C", "AL", None), (2, None, "C", "AZ", None), (3, None, "C", None, None)]
    person = [(i, "n", None, "male", rng.choice([1, 2, 3, None, 8])) for i in range(1, 9)]
    rows = [(i, rng.choice([None, *(D(2022, m, 3) for m in (1, 1, 2, 3))]), rng.randint(1, 10), rng.choice([None, 1, 2]), rng.choice([None, 5])) for i in range(1, 160)]
    state = {p[0]: {1: "AL", 2: "AZ"}.get(p[4]) for p in person}
    groups = defaultdict(list)
    for r in rows:
        if r[1] and r[3] and state.get(r[2]):
            groups[state[r[2]], r[3], r[1].replace(day=1)].append(r)
    expected = sorted((*k, len(g), len({r[2] for r in g}), sum(r[4] is not None for r in g), max(r[0] for r in g)) for k, g in groups.items())
    for name, loads in (("whole", [(0, 160)]), ("split", [(0, 50), (0, 50), (30, 51), (20, 120), (120, 160), (0, 160)])):
        for first, last in loads:
            part = rows[first:last]
            increments.load_cases(tables(spark, address=address, person=person, treatment=part + part[:5]), f"{tmp_path}/{name}")
        assert as_set(increments.read_cases(spark, f"{tmp_path}/{name}")) == expected


def test_quantiles_from_daily_summaries(spark):
    rng = random.Random(7)
    treatment, claim = [], []
    for i in range(12_000):
        uin = rng.choice(["A", "A", "A", "b", None])
        treatment.append((i, D(2020, 1, 1) + dt.timedelta(rng.randint(0, 729)), rng.randint(1, 3000), 1, i))
        claim.append((i, rng.choice([None, *[int(rng.lognormvariate(8, 2)) for _ in range(20)]]), uin))
    for i, balance in enumerate((10, 30, 20), 20_000):
        treatment.append((i, D(2022, 5, 1 + i % 3), None if i % 2 else 1, 1, i))
        claim.append((i, balance, "few"))
    t = tables(spark, treatment=treatment + treatment[:50], claim=claim + claim[:50])
    summaries = increments.balance_summaries(t)
    groups = defaultdict(list)
    for tr, cl in zip(treatment, claim):
        if cl[1] is not None and cl[2] is not None:
            groups[cl[2], tr[1].year].append((cl[1], tr[2]))
    rows = increments.balance_quantiles(summaries).collect()
    assert {(r.uin, r.year): r.treatments for r in rows} == {k: len(g) for k, g in groups.items()}
    for r in rows:
        group = groups[r.uin, r.year]
        patients = len({p for _, p in group} - {None})
        assert abs(r.patients - patients) <= max(1, 0.05 * patients)
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(b < value for b, _ in group) <= (share + 0.005) * len(group) and sum(b <= value for b, _ in group) >= (share - 0.005) * len(group)
    assert as_set(increments.balance_quantiles(summaries.where(F.col("uin") == "few")), "p50", "p90") == [(20, 30)]
