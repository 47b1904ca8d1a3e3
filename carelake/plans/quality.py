"""Data-quality checks: declared constraints, foreign keys, repeated
deliveries and late stock rows.

Every check is a set-based aggregate over whole tables; violations are
counted or listed, never fixed here.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.ordering import max_before
from carelake.sources.schemas import FACT_KEYS, MAX_LENGTHS, NOT_NULL_COLUMNS, PRIMARY_KEYS
from carelake.sources.tables import FILE_ORDER, CareTables

CONSTRAINED_TABLES = ("address", "person", "patient", "disease", "pharmacy",
                      "insurancecompany", "insuranceplan", "medicine")


def _rules(table: str) -> list[tuple[str, Column]]:
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL_COLUMNS.get(table, ())]
    rules += [(f"length:{c}", F.coalesce(F.length(c) > n, F.lit(False)))
              for c, n in MAX_LENGTHS.get(table, {}).items()]
    return rules


def table_violations(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Violation counts of one table in one pass: a group-by on the key
    counts rows and rule hits per key value (map-side combined), and a
    global sum turns that into one count per rule."""
    rules = _rules(table)
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
    key_is_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    sums = per_key.agg(
        F.coalesce(F.sum(F.when(key_is_null, F.col("_rows"))), F.lit(0)).alias("pk_null"),
        F.coalesce(F.sum(F.when(~key_is_null & (F.col("_rows") > 1), F.col("_rows"))), F.lit(0)).alias("pk_duplicate"),
        *[F.coalesce(F.sum(f"_r{i}"), F.lit(0)).alias(name) for i, (name, _) in enumerate(rules)])
    names = ["pk_null", "pk_duplicate"] + [name for name, _ in rules]
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"`{n}`").cast("long").alias("violations"))
                      for n in names])
    return sums.select(F.lit(table).alias("table"), F.explode(pairs).alias("r")).select(
        "table", "r.rule", "r.violations")


def constraint_violations(t: CareTables, tables: Sequence[str] = CONSTRAINED_TABLES) -> DataFrame:
    """Per table and rule, rows the declared schema would have rejected:
    key NULL, key repeated (every row of a repeated key counted), NOT NULL
    columns, and values longer than their declared length in characters.
    Zero counts are reported too."""
    parts = [table_violations(t[name], name, PRIMARY_KEYS[name]) for name in tables]
    return reduce(DataFrame.unionByName, parts)


def _orphans(child_keys: DataFrame, parent_keys: DataFrame, constraint: str) -> DataFrame:
    """Child key values (already counted per value) without a parent row."""
    return (child_keys.join(parent_keys, "k", "left_anti")
            .select(F.lit(constraint).alias("constraint"), F.col("k").cast("string").alias("key"),
                    F.col("rows").cast("long").alias("rows")))


def _count_keys(df: DataFrame, column: str | Column) -> DataFrame:
    c = F.col(column) if isinstance(column, str) else column
    return (df.select(c.alias("k")).where(F.col("k").isNotNull())
            .groupBy("k").agg(F.count(F.lit(1)).alias("rows")))


def foreign_key_orphans(t: CareTables, keeplog: DataFrame | None = None) -> DataFrame:
    """Per foreign key and orphan value, the number of child rows carrying it.

    With ``keeplog`` (a stored stock change log) its medicineIDs are checked
    against medicine as well.

    Child rows are counted per key value before the anti join, so the join
    sees one row per distinct value however many rows repeat it.
    """
    def parent(df: DataFrame, c: str) -> DataFrame:
        return df.select(F.col(c).alias("k")).where(F.col("k").isNotNull()).distinct()

    line_medicines = t.prescription.select(F.explode("lines").alias("l")).select("l.medicineID")
    checks = [
        _orphans(_count_keys(t.stock_update, "pharmacyID"), parent(t.pharmacy, "pharmacyID"), "keep_pharmacy"),
        _orphans(_count_keys(t.stock_update, "medicineID"), parent(t.medicine, "medicineID"), "keep_medicine"),
        _orphans(_count_keys(line_medicines, "medicineID"), parent(t.medicine, "medicineID"), "contain_medicine"),
        _orphans(_count_keys(t.claim, "uin"), parent(t.insuranceplan, "uin"), "claim_plan"),
    ]
    if keeplog is not None:
        checks.append(_orphans(_count_keys(keeplog, "medicineID"), parent(t.medicine, "medicineID"),
                               "keeplog_medicine"))
    return reduce(DataFrame.unionByName, checks)


def repeated_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values of one feed delivered more than once, with the number of
    copies and whether the copies differ.

    One pass: each row travels as its key and a hash of all its columns, and
    copies conflict when their smallest and largest hash differ.
    """
    key = list(key)
    # A hash skips nulls, so they are marked; those inside lists are written out.
    values = [F.to_json(c, {"ignoreNullFields": "false"}) if isinstance(df.schema[c].dataType, T.ArrayType) else F.col(c) for c in df.columns]
    whole = F.xxhash64(*values, *(F.isnull(c) for c in df.columns))
    text_key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    return (df.select(*key, whole.alias("_row")).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("_row").alias("_lo"), F.max("_row").alias("_hi"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table"), text_key.alias("key"), "copies", (F.col("_lo") != F.col("_hi")).alias("conflicting")))


def duplicate_deliveries(t: CareTables) -> DataFrame:
    """Rows delivered more than once in each fact feed, and whether copies
    sharing a key disagree."""
    parts = [repeated_keys(t[name], name, FACT_KEYS[name]) for name in FACT_KEYS]
    return reduce(DataFrame.unionByName, parts)


def late_stock_rows(t: CareTables, bucket_rows: int = 1 << 20) -> DataFrame:
    """Stock feed rows delivered after a row with a higher ``seq`` for the
    same pharmacy and medicine.

    Delivery order is the row's position in the feed files. The highest seq
    delivered earlier is a running maximum per pair, computed over bounded
    buckets of delivery positions so a pair with a large share of the feed
    is spread over many tasks.
    """
    feed = t.in_file_order("stock_update")
    bucket = F.struct(F.col(f"{FILE_ORDER}.written").alias("written"), F.col(f"{FILE_ORDER}.file").alias("file"),
                      F.floor(F.col(f"{FILE_ORDER}.row") / F.lit(bucket_rows)).alias("block"))
    marked = max_before(feed, ["pharmacyID", "medicineID"], [FILE_ORDER], "seq", bucket, "max_seq_before")
    return (marked.where(F.col("max_seq_before") > F.col("seq"))
            .select("pharmacyID", "medicineID", "seq", "quantity", "discount", "updated_at",
                    F.col(f"{FILE_ORDER}.row").alias("delivery_row"), "max_seq_before"))


def _violations_sql() -> str:
    parts = []
    for table in CONSTRAINED_TABLES:
        key = PRIMARY_KEYS[table][0]
        parts.append(f"SELECT '{table}' AS \"table\", 'pk_null' AS rule, count(*) FILTER (WHERE {key} IS NULL) AS violations FROM {table}")
        parts.append(f"SELECT '{table}', 'pk_duplicate', coalesce(sum(n), 0) FROM "
                     f"(SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")
        for c in NOT_NULL_COLUMNS.get(table, ()):
            parts.append(f"SELECT '{table}', 'not_null:{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {table}")
        for c, n in MAX_LENGTHS.get(table, {}).items():
            parts.append(f"SELECT '{table}', 'length:{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {table}")
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _violations_sql()

FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'keep_pharmacy' AS "constraint", CAST(pharmacyID AS VARCHAR) AS key, count(*) AS rows FROM stock_update
WHERE pharmacyID IS NOT NULL AND pharmacyID NOT IN (SELECT pharmacyID FROM pharmacy WHERE pharmacyID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'keep_medicine', CAST(medicineID AS VARCHAR), count(*) FROM stock_update
WHERE medicineID IS NOT NULL AND medicineID NOT IN (SELECT medicineID FROM medicine WHERE medicineID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'contain_medicine', CAST(m AS VARCHAR), count(*) FROM (SELECT unnest(lines).medicineID AS m FROM prescription)
WHERE m IS NOT NULL AND m NOT IN (SELECT medicineID FROM medicine WHERE medicineID IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'claim_plan', uin, count(*) FROM claim
WHERE uin IS NOT NULL AND uin NOT IN (SELECT uin FROM insuranceplan WHERE uin IS NOT NULL) GROUP BY 1, 2
"""


def _duplicates_sql() -> str:
    parts = []
    for table, key in FACT_KEYS.items():
        cols = ", ".join(key)
        text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key)
        parts.append(
            f"SELECT '{table}' AS \"table\", {text} AS key, c.copies, d.variants > 1 AS conflicting FROM "
            f"(SELECT {cols}, count(*) AS copies FROM {table} GROUP BY {cols} HAVING count(*) > 1) c "
            f"JOIN (SELECT {cols}, count(*) AS variants FROM (SELECT DISTINCT * FROM {table}) GROUP BY {cols}) d "
            f"USING ({cols})")
    return "\nUNION ALL ".join(parts)


DUPLICATE_DELIVERIES_SQL = _duplicates_sql()
