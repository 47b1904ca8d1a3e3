"""Repeated registrations and common baskets against plain counts and pairs.
Names and prescriptions are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from carelake.plans.baskets import SMALL_BASKETS_SQL, medicine_baskets
from carelake.operators.components import connected_components
from carelake.plans import people
from carelake.plans.people import duplicate_people
from carelake.sources.schemas import PERSON, SCHEMAS
from carelake.sources.tables import CareTables
from tests.compare import duckdb_rows
from tests.helpers import as_set, tables


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_names_one_character_apart(spark):
    rng = random.Random(2)
    names = ["", "a", "ab", "ba", "abc", "acb", "É b", "e b", "abcd", "xbcd", "xycd", None, " AB\t", "a  b", "🙂b", "🙂"]
    people = [(i, rng.choice(names), rng.choice([None, *range(6)]), "male", rng.choice([None, *range(12)])) for i in rng.sample(range(1000), 90)]
    clean = lambda n: None if n is None else n.strip().lower()
    group = {p[0]: p[0] for p in people}
    for a, b in combinations(people, 2):
        if a[1] is not None and b[1] is not None and any(a[c] is not None and a[c] == b[c] for c in (2, 4)) and one_apart(clean(a[1]), clean(b[1])):
            old, new = sorted((group[a[0]], group[b[0]]), reverse=True)
            group = {k: new if g == old else g for k, g in group.items()}
    sizes = Counter(group.values())
    assert as_set(duplicate_people(spark.createDataFrame(people, PERSON))) == sorted((k, g, sizes[g]) for k, g in group.items() if sizes[g] > 1)


def test_nobody_twice(spark):
    assert duplicate_people(spark.createDataFrame([(1, "a", 1, None, 1), (2, "bcd", 1, None, 1)], PERSON)).collect() == []


def test_sets_of_medicines(spark):
    rng = random.Random(3)
    lines = [None, []] + [[(rng.choice([None, 1, 2, 3, 4, 10, 11]), 1) for _ in range(rng.randint(1, 6))] for _ in range(60)]
    prescriptions = [(i, 1, 1, x) for i, x in enumerate(lines)]
    baskets = [b for b in ({m for m, _ in x or [] if m is not None} for x in lines) if b]
    held = Counter(s for b in baskets for n in range(1, 7) for s in combinations(sorted(b), n))
    expected = {}
    for s, n in held.items():
        if len(s) > 1 and n >= 3 and n * 12 >= len(baskets):
            for m in s:
                others = tuple(x for x in s if x != m)
                expected["|".join(map(str, others)), m] = (n, n / held[others], n / held[others] / (held[m,] / len(baskets)))
    got = medicine_baskets(tables(spark, prescription=prescriptions + prescriptions[:9]), one_in=12).collect()
    assert len(got) == len(expected) and {(r.others, r.medicineID): (r.prescriptions, pytest.approx(r.confidence), pytest.approx(r.lift)) for r in got} == expected
    assert medicine_baskets(tables(spark)).collect() == []


def test_prescriptions_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(row):
        read.add(1)
        return row

    rows = [(i, 1, 1, [(1, 1), (2, 1), (3 + i % 2, 1)]) for i in range(20)]
    prescriptions = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(noted), SCHEMAS["prescription"])
    found = medicine_baskets(CareTables.from_frames(spark, prescription=prescriptions)).collect()
    assert len(found) == 2 * 5 + 3 * 2 and read.value == 20


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_small_sets_in_stored_prescriptions(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    found = {}
    for r in medicine_baskets(CareTables.from_folder(spark, folder)).collect():
        items = sorted([*map(int, r.others.split("|")), r.medicineID])
        if len(items) < 4:
            found["|".join(map(str, items))] = r.prescriptions
    assert found == dict(duckdb_rows(folder, SMALL_BASKETS_SQL)[1])


@pytest.mark.parametrize("few", [0, 3])
def test_crowded_addresses_link_through_spellings(spark, monkeypatch, few):
    monkeypatch.setattr(people, "FEW_NAMES", few)
    test_names_one_character_apart(spark)


def test_links_are_found_in_partitions_that_are_not_merged(spark, monkeypatch):
    plans = []

    def noted(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return connected_components(links)

    monkeypatch.setattr(people, "connected_components", noted)
    home = spark.createDataFrame([(1, "anna", None, None, 1), (2, "ana", None, None, 1), (3, "bert", None, None, 1)], PERSON)
    assert as_set(duplicate_people(home)) == [(1, 1, 2), (2, 1, 2)]
    assert "REPARTITION_BY_NUM" in plans[0] and "levenshtein" in plans[0]
