"""SQL dumps with every form of line. All rows are made up for the tests."""

from __future__ import annotations

from carelake.sources.loaders import load_insert_dump, unparsed_dump_lines
from pyspark.sql import types as T

PLACE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("zip", T.IntegerType())])

GOOD = [
    ("INSERT INTO place(id,name,zip) VALUES (1, 'It''s (here), now', 01234);", (1, "It's (here), now", 1234)),
    ("insert ignore into `place` VALUES (2,NULL,null)", (2, None, None)),
    ("INSERT INTO place (`zip`, id, name) VALUES ( 9 , 3 , 'NULL' );", (3, "NULL", 9)),
    ("INSERT INTO place VALUES (4,'',5);", (4, "", 5)),
]
BAD = [
    "INSERT INTO place VALUES ('x','a',1);",
    "INSERT INTO place VALUES (5,'a');",
    "INSERT INTO place VALUES (5,'a',1,2);",
    "INSERT INTO place(id,name) VALUES (6,'a');",
    "INSERT INTO place VALUES (7,'open,1);",
    "INSERT INTO place VALUES (8,'a',",
]
OTHER = ["DROP TABLE IF EXISTS place;", "", "INSERT INTO other VALUES (1);"]


def test_dump_lines(spark, tmp_path):
    lines = [line for line, _ in GOOD] + BAD + OTHER
    spark.createDataFrame([(x,) for x in lines], "line string").write.text(f"{tmp_path}/dump")
    rows = load_insert_dump(spark, f"{tmp_path}/dump", "Place", PLACE)
    assert sorted(map(tuple, rows.collect())) == [row for _, row in GOOD]
    reported = unparsed_dump_lines(spark, f"{tmp_path}/dump", {"place": PLACE}).collect()
    assert sorted(r.line for r in reported) == sorted(BAD)
