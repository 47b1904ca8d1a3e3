"""Operational reports on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.plans import operations
from carelake.sources.tables import CareTables
from tests.helpers import D, as_set, tables


def test_claims_that_do_not_match(spark):
    t = tables(spark, insuranceplan=[("U", "P", 1)],
               treatment=[(1, None, 1, 1, 7), (2, None, 1, 1, 8), (3, None, 1, 1, 8), (4, None, 1, 1, 10), (5, None, 1, 1, None), (6, None, 1, 1, 11), (6, None, 1, 1, 11)],
               claim=[(8, 1, "U"), (9, 1, "U"), (10, None, "U"), (11, 0, "U"), (12, 1, None)])
    assert as_set(operations.claim_reconciliation(t), "claimID", "status", "treatments") == [
        (7, "missing claim", 1), (8, "shared claim", 2), (9, "no treatment", 0), (10, "no balance", 1), (11, "matched", 1), (12, "no treatment", 0)]


def test_other_pharmacies_in_the_city_can_supply(spark):
    t = tables(spark, address=[(1, None, "C", "AL", None), (2, None, "C", "AZ", None), (3, None, None, "AL", None)],
               pharmacy=[(1, "a", 1, 1), (2, "b", 2, 1), (3, "c", 3, 2), (4, "d", 4, 3)], treatment=[(9, D(2022, 1, 1), 1, 1, None)],
               prescription=[(1, 1, 9, [(5, 50)]), (2, 2, 9, [(5, 20)]), (3, 4, 9, [(5, 1)]), (4, 8, 9, [(6, 2), (6, None)])],
               stock_update=[(1, 5, 20, 0, 1, None), (2, 5, 20, 0, 2, None), (3, 5, 99, 0, 3, None), (4, 5, None, 0, 4, None)])
    assert as_set(operations.stock_shortfall(t)) == [(1, 5, 50, 20, 30, 20), (4, 5, 1, 0, 1, None), (8, 6, 2, 0, 2, None)]


def test_outbreaks_stand_out_from_the_year_before(spark):
    months = [(2021, m, 4) for m in range(1, 13)] + [(2022, 1, 5), (2022, 2, 4), (2023, 6, 3)]
    cases = [D(y, m, 1 + i) for y, m, n in months for i in range(n)]
    t = tables(spark, address=[(1, None, "C", "AL", None)], person=[(1, "a", None, "male", 1)],
               treatment=[(i, day, 1, 1, None) for i, day in enumerate(cases)] + [(900, D(2022, 1, 1), 1, 2, None), (901, None, 1, 1, None)])
    assert as_set(operations.disease_outbreaks(t)) == [("AL", 1, D(2022, 1, 1), 5, 4.0, 0.0), ("AL", 1, D(2023, 6, 1), 3, 0.0, 0.0)]


def test_small_groups_and_identities_stay_inside(spark):
    t = tables(spark, address=[(1, None, "C", "AL", None), (2, None, "C", "AZ", None)],
               person=[(i, "n", None, "male", 1 if i < 3 else 2) for i in range(1, 5)],
               patient=[(i, None, D(1990, 1, 1) if i < 4 else None) for i in range(1, 5)],
               treatment=[(10 + i, D(2021, 5, 5), p, 1, c) for i, (p, c) in enumerate([(1, 5), (1, None), (2, None), (3, None), (4, None)])])
    got = operations.research_extract(t, k=2, secret="made up")
    assert got.columns == ["patient_code", "year", "diseaseID", "state", "cohort", "claimed"]
    rows = got.collect()
    assert sorted((r.year, r.state, r.cohort, r.claimed) for r in rows) == [(2021, "AL", "AdultMale", False)] * 2 + [(2021, "AL", "AdultMale", True)]
    assert len({r.patient_code for r in rows}) == 2


def test_forecast_beats_last_years_months_and_ignores_the_year_itself(spark, data_dir):
    t = CareTables.from_folder(spark, f"{data_dir}/sf0.01")
    rows = operations.treatment_forecast(t).collect()
    counts = {(r.diseaseID, r.y, r.m): r["count"] for r in t.treatments("diseaseID", "date").groupBy("diseaseID", F.year("date").alias("y"), F.month("date").alias("m")).count().collect()}
    error = sum(abs(r.forecast - r.actual) for r in rows)
    assert error <= sum(abs(counts.get((r.diseaseID, 2021, r.month), 0) - r.actual) for r in rows)
    assert all(r.forecast >= 0 and r.actual == counts.get((r.diseaseID, 2022, r.month), 0) for r in rows)
    known = {d for d, y, _ in counts if d is not None and y is not None and y < 2022}
    assert sorted((r.diseaseID, r.month) for r in rows) == sorted((d, m) for d in known for m in range(1, 13))
    before = CareTables.from_frames(spark, treatment=t.treatment.where("date < '2022-01-01'"))
    assert {(r.diseaseID, r.month): r.forecast for r in operations.treatment_forecast(before).collect()} == {(r.diseaseID, r.month): r.forecast for r in rows}


def test_stock_last_reported_before_the_treatment(spark):
    rng = random.Random(4)
    day = lambda: D(2022, 3, rng.randint(1, 28))
    stock = [(rng.randint(1, 2), rng.randint(1, 3), rng.choice([None, 5, 20]), 0, seq, None if rng.random() < 0.1 else dt.datetime.combine(day(), dt.time(rng.randint(0, 23), 59)))
             for seq in rng.sample(range(500), 40)]
    treatments = [(i, None if i == 3 else day(), 1, 1, None) for i in range(20)]
    prescriptions = [(i, rng.choice([1, 2, 3, None]), rng.randrange(22), [(rng.randint(1, 3), rng.choice([None, 4])) for _ in range(3)] + [(None, 1)]) for i in range(60)]
    t = tables(spark, stock_update=stock + stock[:5], treatment=treatments + treatments[:2], prescription=prescriptions + prescriptions[:3])
    expected = []
    for pid, pharmacy, treatment, lines in prescriptions:
        date = treatments[treatment][1] if treatment < 20 else None
        quantity = defaultdict(list)
        for medicine, q in lines[:3]:
            quantity[medicine].append(q)
        for medicine, qs in quantity.items():
            known = [r for r in stock if r[:2] == (pharmacy, medicine) and r[5] and date and r[5].date() <= date]
            last = max(known, key=lambda r: r[4], default=None)
            expected.append((pid, medicine, pharmacy, date, sum(q or 0 for q in qs) if any(qs) else None, last and last[2], last and last[5]))
    got = operations.stock_at_treatment(t).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_stock_stays_current_over_the_years(spark):
    at = lambda *day: dt.datetime(*day, 23, 59)
    # The report of June 2021 has a lower seq than the one before it.
    stock = [(1, 5, 50, 0, 1, at(2019, 12, 31)), (1, 5, None, 0, 3, at(2021, 1, 1)), (1, 5, 99, 0, 2, at(2021, 6, 1)), (1, 5, 7, 0, 9, at(2030, 1, 1)), (1, 6, 8, 0, 4, None)]
    days = {1: D(2019, 12, 30), 2: D(2019, 12, 31), 3: D(2020, 12, 31), 4: D(2021, 1, 1), 5: D(2025, 7, 7), 6: None}
    prescriptions = [(10 + i, 1, i, [(5, 1), (5, 2), (6, None)]) for i in days] + [(20, 1, None, [(5, 1)]), (21, 1, 404, [(5, 1)]), (22, None, 5, [(5, 1)]), (23, 1, 5, []), (24, 1, 5, None)]
    t = tables(spark, stock_update=stock * 2, treatment=[(i, day, 1, 1, None) for i, day in days.items()] * 2, prescription=prescriptions * 2)
    known = {2: (50, at(2019, 12, 31)), 3: (50, at(2019, 12, 31)), 4: (None, at(2021, 1, 1)), 5: (None, at(2021, 1, 1))}
    expected = [(10 + i, 5, 1, day, 3, *known.get(i, (None, None))) for i, day in days.items()] + [(10 + i, 6, 1, day, None, None, None) for i, day in days.items()]
    expected += [(20, 5, 1, None, 1, None, None), (21, 5, 1, None, 1, None, None), (22, 5, None, days[5], 1, None, None)]
    assert as_set(operations.stock_at_treatment(t)) == sorted(expected, key=lambda r: r[:2])
    nothing = CareTables.from_frames(spark, prescription=t.prescription)
    assert {r[3:] for r in as_set(operations.stock_at_treatment(nothing))} == {(None, q, None, None) for q in (None, 1, 3)}


def test_surplus_goes_to_shortages_in_the_city(spark):
    rng = random.Random(8)
    cities = [("C", "AL"), ("C", "AZ"), ("D", None)]
    pharmacies = [(i, f"p{i}", 1, rng.randint(1, 3)) for i in range(1, 25)]
    stock = [(p, m, rng.choice([None, 0, 5, 30]), 0, 10 * p + m, None) for p in range(1, 25) for m in (1, 2) if rng.random() < 0.8]
    wanted = [(100 * p + m, p, 9, [(m, rng.choice([None, 2, 5, 30]))]) for p in range(1, 25) for m in (1, 2) if rng.random() < 0.7]
    # Pharmacies 31 and 32 spare 5 and 10, 33 and 34 need 3 and 8.
    pharmacies += [(i, f"q{i}", 1, 4) for i in range(31, 35)]
    stock += [(31, 7, 5, 0, 1, None), (32, 7, 10, 0, 2, None)]
    wanted += [(1, 33, 9, [(7, 3)]), (2, 34, 9, [(7, 8)])]
    t = tables(spark, address=[(i, None, *c, None) for i, c in enumerate([*cities, ("E", "AL")], 1)], pharmacy=pharmacies, stock_update=stock,
               treatment=[(9, D(2022, 1, 1), 1, 1, None)], prescription=wanted)
    balance = defaultdict(int)
    for p, m, q, *_ in stock:
        balance[p, m] += q or 0
    for _, p, _, [(m, q)] in wanted:
        balance[p, m] -= q or 0
    expected = defaultdict(int)
    for place in (1, 2, 4):
        own = {p for p, _, _, a in pharmacies if a == place}
        for m in (1, 2, 7):
            spare = [p for p in sorted(own) for _ in range(balance[p, m])]
            needed = [p for p in sorted(own) for _ in range(-balance[p, m])]
            for pair in zip(spare, needed):
                expected[(*pair, m)] += 1
    assert as_set(operations.stock_transfer_plan(t)) == sorted((*k, n) for k, n in expected.items())
    assert {(31, 33, 7): 3, (31, 34, 7): 2, (32, 34, 7): 6}.items() <= expected.items()


def test_treatments_close_together_form_an_episode(spark):
    rng = random.Random(9)
    start = D(2021, 1, 1)
    rows = [(i, start + dt.timedelta(rng.randint(0, 700)), rng.randint(1, 4), rng.choice([None, 1, 2, 3]), rng.choice([None, *range(12)])) for i in range(150)]
    rows += [(200 + i, start + dt.timedelta(d), 9, 1, None) for i, d in enumerate((0, 30, 60, 91))] + [(300, None, 1, 1, 1), (301, start, None, 1, 1)]
    claims = [(c, rng.choice([None, 10, 20]), "U") for c in range(9)]
    t = tables(spark, treatment=rows + rows[:9], claim=claims + claims[:2])
    balance, expected = {c: b for c, b, _ in claims}, []
    for patient in (1, 2, 3, 4, 9):
        episodes = []
        for row in sorted((r for r in rows if r[2] == patient and r[1]), key=lambda r: r[1]):
            if not episodes or (row[1] - episodes[-1][-1][1]).days > 30:
                episodes.append([])
            episodes[-1].append(row)
        for e in episodes:
            known = {r[4] for r in e} & balance.keys()
            expected.append((patient, e[0][1], e[-1][1], len(e), len({r[3] for r in e} - {None}), len(known), sum(balance[c] or 0 for c in known)))
    assert as_set(operations.care_episodes(t)) == sorted(expected)
    assert [e[3] for e in expected if e[0] == 9] == [3, 1]


def test_a_claim_counts_once_in_each_episode(spark):
    rows = [(1, D(2022, 1, 1), 1, 5, 7), (2, D(2022, 1, 9), 1, 5, 7), (3, D(2022, 6, 1), 1, None, 7), (4, D(2022, 6, 1), 1, None, 8), (5, D(2022, 6, 1), 2, 5, 8),
            (6, D(2022, 6, 1), 3, 5, 404), (7, D(2022, 6, 1), 4, 5, None), (8, None, 4, 5, 7), (9, D(2022, 6, 1), None, 5, 7)]
    t = tables(spark, treatment=rows * 2, claim=[(7, 10, "U"), (8, None, "U")] * 2)
    june = D(2022, 6, 1)
    assert as_set(operations.care_episodes(t)) == [
        (1, D(2022, 1, 1), D(2022, 1, 9), 2, 1, 1, 10), (1, june, june, 2, 0, 2, 10), (2, june, june, 1, 1, 1, 0), (3, june, june, 1, 1, 0, 0), (4, june, june, 1, 1, 0, 0)]
    assert as_set(operations.care_episodes(CareTables.from_frames(spark, claim=t.claim))) == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_return_risk_beats_the_share_of_all_patients(spark, data_dir, scale):
    t = CareTables.from_folder(spark, f"{data_dir}/{scale}")
    rows = {r.patientID: r for r in operations.patient_return_risk(t).collect()}
    seen = {(r.patientID, r.y) for r in t.treatment.select("patientID", F.year("date").alias("y")).distinct().collect()}
    assert len(rows) == t.patient.count() and all(r.treated == ((k, 2022) in seen) and 0 <= r.risk <= 1 for k, r in rows.items())
    share = sum((k, 2021) in seen for k in rows) / len(rows)
    assert sum((r.risk - r.treated) ** 2 for r in rows.values()) < sum((share - r.treated) ** 2 for r in rows.values())
    before = CareTables.from_frames(spark, patient=t.patient, treatment=t.treatment.where("date < '2022-01-01'"))
    assert {r.patientID: r.risk for r in operations.patient_return_risk(before).collect()} == {k: r.risk for k, r in rows.items()}
