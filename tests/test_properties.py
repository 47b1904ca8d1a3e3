"""Properties: subtotals add up, stock changes telescope, results do not
depend on partitioning, and the change log agrees with a direct scan of
random feeds. Random feeds are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.plans import changes, diseases, rollups
from carelake.sources.schemas import STOCK_UPDATE
from carelake.sources.tables import CareTables


def test_rollup_subtotals_add_up(spark, data_dir):
    t = CareTables.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    rows = rollups.state_gender_rollup(t).collect()
    data = [r for r in rows if r["state"] != "Total" and r["gender"] != "Total"]
    per_state = defaultdict(int)
    for r in data:
        per_state[r["state"]] += r["treatments"]
    totals = {r["state"]: r["treatments"] for r in rows if r["gender"] == "Total" and r["state"] != "Total"}
    assert totals == dict(per_state)
    grand = [r["treatments"] for r in rows if r["state"] == "Total" and r["gender"] == "Total"]
    assert grand == [sum(per_state.values())]


def test_stock_changes_sum_to_final_minus_initial(spark, data_dir):
    t = CareTables.from_folder(spark, os.path.join(data_dir, "sf0.001"))
    feed = t.stock_update.where(F.col("quantity").isNotNull())
    deltas = changes.stock_changes(feed).groupBy("pharmacyID", "medicineID").agg(F.sum("quantity").alias("d"))
    rows = feed.dropDuplicates(["pharmacyID", "medicineID", "seq"])
    ends = rows.groupBy("pharmacyID", "medicineID").agg(
        (F.max_by("quantity", "seq") - F.min_by("quantity", "seq")).alias("span"), F.count(F.lit(1)).alias("n"))
    joined = ends.where("n > 1").join(deltas, ["pharmacyID", "medicineID"])
    assert joined.where(F.col("span") != F.col("d")).count() == 0
    assert joined.count() == ends.where("n > 1").count()


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            t = CareTables.from_folder(spark, folder)
            results.append(sorted(map(tuple, diseases.city_disease_ranking(t).collect()), key=str))
            results.append(sorted(map(tuple, changes.inventory_change_log(t.stock_update).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2] and results[1] == results[3]


feeds = st.lists(st.tuples(st.integers(1, 2), st.integers(1, 2), st.integers(0, 40), st.integers(1, 30)),
                 min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds)
def test_change_log_matches_a_direct_scan(spark, feed):
    # Copies of a row share its seq; keep the first quantity per seq.
    by_seq = {}
    for p, m, q, s in feed:
        by_seq.setdefault(s, (p, m, q))
    rows = [(p, m, q, 0, s, None) for s, (p, m, q) in by_seq.items()]
    rows += [rows[0]]
    expected = []
    pairs = defaultdict(list)
    for p, m, q, _, s, _ in rows:
        pairs[(p, m)].append((s, q))
    for (p, m), items in pairs.items():
        items = sorted(set(items))
        expected += [(s, m, q - pq) for (ps, pq), (s, q) in zip(items, items[1:])]
    expected = [(i + 1, m, d) for i, (s, m, d) in enumerate(sorted(expected))]
    got = changes.inventory_change_log(spark.createDataFrame(rows, STOCK_UPDATE)).collect()
    assert sorted(map(tuple, got)) == expected
