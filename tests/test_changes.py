"""Change jobs, loaders, the table store and consecutive ids. All rows are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from carelake.jobs import append_stock_changes, research_extract
from carelake.operators.sequence import assign_sequence
from carelake.plans import changes, quality
from carelake.sources import loaders, store
from carelake.sources.schemas import ADDRESS, DISEASE, STOCK_UPDATE
from tests.helpers import as_set, tables

NOW = dt.datetime(2023, 1, 1)


def _scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def test_stock_change_log_examples(spark):
    feed = spark.createDataFrame(
        [(1, 5, 700, 0, 1, None), (1, 5, 1000, 0, 2, None), (2, 6, 700, 0, 3, None), (2, 6, 100, 0, 4, None),
         (3, 7, 700, 0, 5, None), (3, 7, 700, 0, 6, None), (3, 7, 700, 0, 6, None)], STOCK_UPDATE)
    assert as_set(changes.inventory_change_log(feed)) == [(1, 5, 300), (2, 6, -600), (3, 7, 0)]


def test_stock_change_log_is_exact_across_hot_key_buckets(spark):
    # One pair holds most rows; a tiny bucket width forces many buckets.
    rows = [(1, 1, q, 0, s, None) for s, q in enumerate([5, 9, 2, 2, 8, 1, 7, 3, 3, 6], start=1)]
    rows += [(2, 2, 4, 0, 100, None), (2, 2, 1, 0, 101, None)]
    feed = spark.createDataFrame(rows, STOCK_UPDATE)
    got = [r["quantity"] for r in changes.stock_changes(feed, bucket_width=3).orderBy("seq").collect()]
    assert got == [4, -7, 0, 6, -7, 6, -4, 0, 3, -3]


def test_place_log_order_and_first_spelling(spark):
    new = spark.createDataFrame(
        [(1, None, "a", "X", None), (2, None, "A", "x", None), (3, None, "b", "X", None), (4, None, "c", "Y", None),
         (5, None, None, "Y", None)], ADDRESS)
    log = changes.new_places_log(new, now=NOW)
    assert as_set(log, "placeID", "placeName", "placeType") == [
        (1, "X", "state"), (2, "a", "city"), (3, "b", "city"), (4, "Y", "state"), (5, "c", "city"), (6, None, "city")]
    # A second batch continues the ids and skips logged places.
    more = spark.createDataFrame([(6, None, "B", "Z", None)], ADDRESS)
    assert as_set(changes.new_places_log(more, log, now=NOW), "placeID", "placeName") == [(7, "Z")]


def test_place_log_variant_skips_places_of_existing_addresses(spark):
    existing = spark.createDataFrame([(2, None, "a", "X", None)], ADDRESS)
    new = spark.createDataFrame([(1, None, "A", "x", None), (3, None, "b", "Y", None), (5, None, None, None, None)],
                                ADDRESS)
    out = changes.new_places_log_spec(new, existing, now=NOW)
    assert as_set(out, "placeID", "placeName", "placeType") == [(1, "Y", "state"), (2, "b", "city")]


def test_insert_ignore_keeps_first_row_and_is_idempotent(spark):
    t = tables(spark, insuranceplan=[("U1", "First", 1), ("U2", "Other", 2), ("U1", "Second", 3)])
    table, ignored = changes.insert_ignore_plans(t)
    assert as_set(table) == [("U1", "First", 1), ("U2", "Other", 2)]
    assert as_set(ignored) == [("U1", "Second", 3)]
    again, ignored_again = changes.insert_ignore_plans(t, existing=table)
    assert as_set(again) == as_set(table)
    assert len(ignored_again.collect()) == 3


def test_stock_merge_is_order_free_and_idempotent(spark):
    feed = spark.createDataFrame([(1, 5, 10, 0, 1, None), (1, 5, 20, 10, 3, None), (1, 5, 30, 20, 2, None)],
                                 STOCK_UPDATE)
    once = changes.merge_stock(feed)
    late_first = changes.merge_stock(feed.where("seq = 2"), changes.merge_stock(feed.where("seq <> 2")))
    twice = changes.merge_stock(feed, once)
    expected = [(1, 5, 20, 10, 3)]
    assert as_set(once) == as_set(late_first) == as_set(twice) == expected


def test_update_stock_images(spark):
    stock = spark.createDataFrame([(1, 5, 700, 0, 1), (1, 6, 50, 0, 2)],
                                  "pharmacyID long, medicineID long, quantity int, discount int, seq long")
    new, images = changes.update_stock(stock, (F.col("pharmacyID") == 1) & (F.col("medicineID") == 5), 1000)
    assert as_set(images) == [(1, 5, 700, 1000)]
    assert as_set(new, "medicineID", "quantity") == [(5, 1000), (6, 50)]


def test_assign_sequence_is_consecutive_whatever_the_partitioning(spark):
    df = spark.range(0, 5000, 7).select((F.col("id") * 3).alias("seq")).repartition(13)
    out = assign_sequence(df, "seq", 41, partitions=5).orderBy("seq").collect()
    assert [r["id"] for r in out] == list(range(42, 42 + len(out)))


def test_clean_text_replaces_damaged_runs_and_is_idempotent(spark):
    # Names made up for the test, with damaged characters.
    df = spark.createDataFrame([(1, "  Acme��Care  Ltd ", 1), (2, None, 2)],
                               "companyID long, companyName string, addressID long")
    once = changes.clean_text(df, ["companyName"])
    assert as_set(once, "companyName") == [(None,), ("Acme Care  Ltd",)]
    assert as_set(changes.clean_text(once, ["companyName"])) == as_set(once)


def test_csv_loader_handles_bom_crlf_and_quotes(spark):
    folder = _scratch("csv")
    with open(os.path.join(folder, "disease.csv"), "wb") as f:
        f.write("﻿diseaseID,diseaseName,description\r\n1,Flu,\"cough, fever\"\r\n"
                "2,Crohn's,\"a \"\"quoted\"\" word\"\r\n".encode("utf-8"))
    rows = as_set(loaders.load_csv(spark, folder, DISEASE))
    assert rows == [(1, "Flu", "cough, fever"), (2, "Crohn's", 'a "quoted" word')]


def test_insert_dump_loader(spark):
    folder = _scratch("dump")
    with open(os.path.join(folder, "address.sql"), "w", encoding="utf-8") as f:
        f.write("DROP TABLE IF EXISTS address;\nCREATE TABLE address (addressID INT);\n\n"
                "INSERT INTO address(addressID,address1,city,state,zip) VALUES (1, 'O''Hara St, (rear)', 'Zoë', 'AL', 01234);\n"
                "INSERT INTO address(addressID,address1,city,state,zip) VALUES (2, NULL, 'B', NULL, NULL);\n"
                "INSERT INTO address VALUES broken\n")
    rows = as_set(loaders.load_insert_dump(spark, folder, "address", ADDRESS))
    assert rows == [(1, "O'Hara St, (rear)", "Zoë", "AL", 1234), (2, None, "B", None, None)]
    assert len(loaders.unparsed_dump_lines(spark, folder, {"address": ADDRESS}).collect()) == 1


def test_store_replace_and_create_if_absent(spark):
    root = _scratch("store")
    first = spark.createDataFrame([(1, "a", "x")], DISEASE)
    second = spark.createDataFrame([(2, "b", "y")], DISEASE)
    store.write_table(first, root, "disease", store.REPLACE)
    assert store.write_table(second, root, "disease", store.CREATE_IF_ABSENT) is None
    assert as_set(store.read_stored(spark, root, "disease")) == [(1, "a", "x")]
    store.write_table(second, root, "disease", store.REPLACE)
    assert as_set(store.read_stored(spark, root, "disease")) == [(2, "b", "y")]
    store.write_table(first, root, "disease", store.APPEND)
    assert as_set(store.read_stored(spark, root, "disease")) == [(1, "a", "x"), (2, "b", "y")]
    assert store.write_table(first, root, "log", store.APPEND, tag="b1") is not None
    assert store.write_table(first, root, "log", store.APPEND, tag="b1") is None


def test_foreign_key_orphans_ignore_null_keys(spark):
    t = tables(spark, pharmacy=[(1, "P", 1, 1)], stock_update=[(1, 5, 1, 0, 1, None), (9, 5, 1, 0, 2, None),
                                                               (9, 5, 1, 0, 2, None), (None, 5, 1, 0, 3, None)])
    orphans = as_set(quality.foreign_key_orphans(t).where("constraint = 'keep_pharmacy'"))
    assert orphans == [("keep_pharmacy", "9", 2)]


def test_duplicate_deliveries_flag_conflicts(spark):
    t = tables(spark, claim=[(1, 10, "U"), (1, 10, "U"), (2, 5, "U"), (2, 6, "U"), (3, 1, None)],
               prescription=[(7, 1, 1, [(5, 1)]), (7, 1, 1, [(5, 2)])])
    assert as_set(quality.duplicate_deliveries(t)) == [
        ("claim", "1", 2, False), ("claim", "2", 2, True), ("prescription", "7", 2, True)]


def test_constraint_violations_count_every_repeated_row(spark):
    t = tables(spark, insuranceplan=[("U1", "a", 1), ("U1", "b", 2), ("U2", "c" * 101, 3)])
    out = dict(((r[1]), r[2]) for r in quality.constraint_violations(t, ["insuranceplan"]).collect())
    assert out == {"pk_null": 0, "pk_duplicate": 2, "length:uin": 0, "length:planName": 1}


def test_late_stock_rows_match_a_brute_force_scan(spark):
    # Delivery order is the row order given here; a tiny bucket forces the
    # running maximum to cross buckets.
    rows = [(1, 5, 1, 0, s, None) for s in [1, 4, 2, 3, 9, 5, 10, 6]] + [(2, 6, 1, 0, s, None) for s in [3, 1, 2]]
    t = tables(spark, stock_update=rows)
    got = sorted((r["pharmacyID"], r["seq"]) for r in quality.late_stock_rows(t, bucket_rows=2).collect())
    expected = []
    for i, r in enumerate(rows):
        earlier = [x[4] for x in rows[:i] if x[:2] == r[:2]]
        if earlier and max(earlier) > r[4]:
            expected.append((r[0], r[4]))
    assert got == sorted(expected)


def test_strict_insert_rejects_repeated_keys(spark):
    rows = spark.createDataFrame([("U1", "a", 1, 0), ("U1", "b", 2, 1)],
                                 "uin string, planName string, companyID long, pos long")
    try:
        changes.insert_rows(rows, ["uin"], "pos", ignore=False)
        raised = False
    except ValueError:
        raised = True
    assert raised
    table, _ = changes.insert_rows(rows.where("pos = 0"), ["uin"], "pos", ignore=False)
    assert as_set(table) == [("U1", "a", 1)]


def test_update_rows_returns_images(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "id long, name string, n int")
    new, images = changes.update_rows(df, F.col("id") == 2, {"n": F.col("n") + 10, "name": F.lit("z")}, ["id"])
    assert as_set(new) == [(1, "a", 5), (2, "z", 16)]
    assert as_set(images) == [(2, 6, 16, "b", "z")]


def test_the_log_is_the_same_however_the_feed_is_split(spark, tmp_path):
    first = [(1, 5, 700, 0, 1, None), (1, 5, 900, 0, 3, None), (2, 6, 10, 0, 2, None)]
    later = [(1, 5, 800, 0, 2, None), (1, 5, 850, 0, 6, None), (2, 6, 15, 0, 5, None), (3, 7, 1, 0, 7, None), (3, 7, 4, 0, 8, None)]
    for name, runs in (("split", (first, first, later, first + later)), ("whole", (first + later,))):
        for rows in runs:
            append_stock_changes(tables(spark, stock_update=rows), f"{tmp_path}/{name}")
        # The second row of the first pair came late, between 700 and 900.
        assert as_set(store.read_stored(spark, f"{tmp_path}/{name}", "keeplog")) == [(1, 5, 100), (2, 5, 100), (3, 6, 5), (4, 5, -50), (5, 7, 3)]
        assert as_set(store.read_stored(spark, f"{tmp_path}/{name}", "stock"), "pharmacyID", "quantity") == [(1, 850), (2, 15), (3, 4)]


def test_a_run_that_stopped_half_way_is_completed(spark, tmp_path):
    rows = [(1, 5, 700, 0, 1, None), (1, 5, 900, 0, 3, None)]
    store.write_table(spark.createDataFrame([r[:5] for r in rows], "pharmacyID long, medicineID long, quantity int, discount int, seq long"), str(tmp_path), "stock_rows")
    append_stock_changes(tables(spark, stock_update=rows), str(tmp_path))
    assert as_set(store.read_stored(spark, str(tmp_path), "keeplog")) == [(1, 5, 200)]


def test_copies_conflict_in_any_column(spark):
    noon = dt.datetime(2022, 1, 1, 12)
    t = tables(spark, stock_update=[(1, 1, 1, 0, 1, noon), (1, 1, 1, 0, 1, noon + dt.timedelta(microseconds=1)), (1, 2, None, 5, 2, noon), (1, 2, 5, None, 2, noon),
                                    (1, 3, None, 5, 3, noon), (1, 3, None, 5, 3, noon)],
               prescription=[(1, 1, 1, [(None, 1)]), (1, 1, 1, [(1, None)]), (2, 1, 1, None), (2, 1, 1, [])])
    assert as_set(quality.duplicate_deliveries(t), "table", "key", "conflicting") == [
        ("prescription", "1", True), ("prescription", "2", True), ("stock_update", "1|1|1", True), ("stock_update", "1|2|2", True), ("stock_update", "1|3|3", False)]


def test_the_research_extract_is_written(spark, data_dir):
    rows = research_extract(spark, f"{data_dir}/sf0.001")
    assert rows.count() > 0 and all("/research_extract/" in f for f in rows.inputFiles())
