"""Restoring the master tables from their dump scripts.

A dump holds one statement per line; every INSERT is settled as the database
that wrote it would have done, in the order of the script:

* a plain INSERT is rejected if a text is too long, a required value is null,
  or its key is already loaded;
* INSERT IGNORE cuts long texts to their limit and is ignored if its key is
  already loaded;
* a statement that cannot be read, or has a value of the wrong type, is rejected.

A rejected row doesn't take its key, so a later sound row with it is loaded. The
first row of a key is found among the rows with that key, not by replaying the
script in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from carelake.sources import store
from carelake.sources.loaders import dump_lines, read_values
from carelake.sources.schemas import MAX_LENGTHS, NOT_NULL_COLUMNS, PRIMARY_KEYS, SCHEMAS

TABLES = ("address", "person", "patient", "disease", "pharmacy", "insurancecompany", "insuranceplan")
LENGTHS = MAX_LENGTHS | {"person": MAX_LENGTHS["person"] | {"gender": 6}}
LOADED, IGNORED, REJECTED = "loaded", "ignored", "rejected"


def _first_reason(rules: list[tuple[Column, str]]) -> Column:
    return F.coalesce(*(F.when(broken, reason) for broken, reason in rules), F.lit(None).cast("string"))


def settle(statements: DataFrame, table: str) -> DataFrame:
    """What became of each INSERT into one table: its ``line`` and ``row``, its
    ``fate``, and the ``reason`` why a row was not loaded."""
    key, limits = PRIMARY_KEYS[table][0], LENGTHS.get(table, {})
    rows = read_values(statements, SCHEMAS[table]).withColumn("lenient", F.col("line").rlike(r"(?i)^\s*INSERT\s+IGNORE\s"))
    cut = [F.when(F.col("lenient"), F.left(f"row.{f.name}", F.lit(limits[f.name]))).otherwise(F.col(f"row.{f.name}")).alias(f.name)
           if f.name in limits else F.col(f"row.{f.name}") for f in SCHEMAS[table].fields]
    broken = _first_reason([(~F.col("whole"), "unreadable"),
                            *((F.col(f"row.{c}").isNull(), f"{c} is null") for c in (key, *NOT_NULL_COLUMNS.get(table, ()))),
                            *((F.length(f"row.{c}") > n, f"{c} is too long") for c, n in limits.items())])
    rows = rows.withColumn("row", F.struct(*cut)).withColumn("reason", broken).withColumn("key", F.col(f"row.{key}"))
    # Broken rows take no key, so each stands alone, however many have a null there.
    same_key = Window.partitionBy("key", F.when(F.col("reason").isNotNull(), F.col("place")))
    late = F.col("reason").isNull() & (F.col("place") != F.col("first"))
    return (rows.withColumn("first", F.min("place").over(same_key))
            .withColumn("fate", F.when(late & F.col("lenient"), IGNORED).when(late | F.col("reason").isNotNull(), REJECTED).otherwise(LOADED))
            .select("line", "row", "fate", F.when(late, f"{key} is already loaded").otherwise(F.col("reason")).alias("reason")))


def restore_tables(spark: SparkSession, dumps: str, root: str) -> DataFrame:
    """Restore the seven tables under ``root`` from the scripts in ``dumps``.

    Every table replaces what was stored under its name. ``set_aside`` holds the
    statements that were not loaded, with the table, fate and reason, and
    ``unreadable_lines`` those that name none of the tables. Returns one row per table: its
    statements, and how many of them were loaded, ignored and rejected.
    """
    is_insert = F.col("line").rlike(r"(?i)^\s*INSERT\b")
    # A statement whose values can't be read still belongs to the table it names.
    named = F.lower(F.regexp_extract("line", r"(?i)^\s*INSERT\s+(?:IGNORE\s+)?INTO\s+`?(\w+)", 1))
    store.write_table(dump_lines(spark, dumps).where(is_insert).withColumn("table", named), root, "statements", partition_by=["table"])
    statements = store.read_stored(spark, root, "statements")
    store.write_table(statements.where(~F.col("table").isin(*TABLES) | F.col("table").isNull()).select("line"), root, "unreadable_lines")

    fates = (LOADED, IGNORED, REJECTED)
    aside, counts = [], []
    for table in TABLES:
        # Counted while they are written, not by reading them again.
        written = Observation()
        store.write_table(settle(statements.where(F.col("table") == table), table).observe(
            written, F.count(F.lit(1)).alias("statements"), *(F.count_if(F.col("fate") == fate).alias(fate) for fate in fates)), root, f"{table}_statements")
        settled = store.read_stored(spark, root, f"{table}_statements")
        store.write_table(settled.where(F.col("fate") == LOADED).select("row.*"), root, table)
        aside.append(settled.where(F.col("fate") != LOADED).select(F.lit(table).alias("table"), "fate", "reason", "line"))
        counts.append((table, *(written.get[c] for c in ("statements", *fates))))
    store.write_table(reduce(DataFrame.union, aside), root, "set_aside")
    return spark.createDataFrame(counts, f"table string, statements long, {LOADED} long, {IGNORED} long, {REJECTED} long")
