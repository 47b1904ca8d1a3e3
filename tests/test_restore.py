"""Restoring tables from dump scripts. The statements are made up for the test."""

from __future__ import annotations

import pytest

from carelake.sources import restore, store
from carelake.sources.loaders import dump_lines
from tests.helpers import as_set

SCRIPT = """DROP TABLE IF EXISTS person;
CREATE TABLE person (
INSERT INTO person (personName, personID, phoneNumber, gender, addressID) VALUES ('A name that is far too long', 1, 5, 'male', 1);
INSERT INTO person (personName, personID, phoneNumber, gender, addressID) VALUES ('O''Neil, A.', 1, 5, 'male', 1);
INSERT INTO person (personName, personID, phoneNumber, gender, addressID) VALUES ('again', 1, 5, 'male', 1);
INSERT INTO person VALUES (2, 'NULL', NULL, 'unknown', 1);
INSERT INTO person VALUES (2, 'NULL', NULL, NULL, 07);
INSERT INTO person VALUES (NULL, 'no key', NULL, NULL, 7);
INSERT INTO person VALUES ('x', 'no number', NULL, NULL, 7);
INSERT INTO person VALUES (3, 'left open;
INSERT INTO disease (diseaseID, diseaseName, description) VALUES (1, 'Flu', NULL);
INSERT INTO disease (diseaseID, diseaseName, description) VALUES (1, 'Flu', '');
insert ignore into `insuranceplan` (planName, uin, companyID) values ('first', '{long}1', 1);
INSERT IGNORE INTO insuranceplan (planName, uin, companyID) VALUES ('second', '{long}2', 2);
INSERT IGNORE INTO insuranceplan (planName, uin, companyID) VALUES (' p ', 'Ab', 3);
INSERT IGNORE INTO insuranceplan (planName, uin, companyID) VALUES ('p', 'aB', 3);
INSERT nonsense;
""".replace("{long}", "é" * 25)


@pytest.mark.parametrize("again", [False, True])
def test_statements_are_settled_in_order(spark, tmp_path, again):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "all.sql").write_text(SCRIPT)
    root = f"{tmp_path}/stored"
    for _ in range(1 + again):
        counts = restore.restore_tables(spark, f"{tmp_path}/dump", root)
    found = {r.table: tuple(r)[1:] for r in counts.collect()}
    assert found == {"person": (8, 2, 0, 6), "disease": (2, 1, 0, 1), "insuranceplan": (4, 3, 1, 0), **{t: (0, 0, 0, 0) for t in ("address", "patient", "pharmacy", "insurancecompany")}}
    assert as_set(store.read_stored(spark, root, "person")) == [(1, "O'Neil, A.", 5, "male", 1), (2, "NULL", None, None, 7)]
    assert as_set(store.read_stored(spark, root, "disease")) == [(1, "Flu", "")]
    assert as_set(store.read_stored(spark, root, "insuranceplan"), "uin", "planName") == [("Ab", " p "), ("aB", "p"), ("é" * 25, "first")]
    assert as_set(store.read_stored(spark, root, "set_aside"), "table", "fate", "reason") == sorted([
        ("disease", "rejected", "description is null"), ("insuranceplan", "ignored", "uin is already loaded"), ("person", "rejected", "personName is too long"),
        ("person", "rejected", "personID is already loaded"), ("person", "rejected", "gender is too long"), ("person", "rejected", "personID is null"),
        ("person", "rejected", "unreadable"), ("person", "rejected", "unreadable")])
    assert as_set(store.read_stored(spark, root, "unreadable_lines")) == [("INSERT nonsense;",)]


def test_statements_are_read_once_to_settle_them(spark, tmp_path):
    (tmp_path / "dump").mkdir()
    # Broken rows with the key of a sound one, or with none, don't take part.
    rows = ["(NULL, 'a', '')", "(NULL, 'b', '')", "(7, NULL, '')", "(7, 'c', '')", "(7, 'd', '')", "(7, 'e', NULL)", "(8, 'f', '')", "(7, 'c', '')"]
    (tmp_path / "dump" / "all.sql").write_text("".join(f"INSERT INTO disease VALUES {row};\n" for row in rows))
    settled = restore.settle(dump_lines(spark, f"{tmp_path}/dump"), "disease")
    assert settled._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 1
    assert as_set(settled, "row.diseaseID", "row.diseaseName", "fate", "reason") == [
        (None, "a", "rejected", "diseaseID is null"), (None, "b", "rejected", "diseaseID is null"), (7, None, "rejected", "diseaseName is null"),
        (7, "c", "loaded", None), (7, "c", "rejected", "diseaseID is already loaded"), (7, "d", "rejected", "diseaseID is already loaded"),
        (7, "e", "rejected", "description is null"), (8, "f", "loaded", None)]
    counts = restore.restore_tables(spark, f"{tmp_path}/dump", f"{tmp_path}/stored")
    assert "FileScan" not in counts._jdf.queryExecution().executedPlan().toString()
    assert ("disease", 8, 2, 0, 6) in as_set(counts)
