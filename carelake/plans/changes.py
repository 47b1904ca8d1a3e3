"""Table changes and their logs: insert-ignore loads, stock snapshot merges
and updates, consecutive log ids, name cleaning, the place log and the stock
change log.

Each change is a set-based transformation of DataFrames: the new state of a
table and, where the change is logged, the log rows. Writing the results is
left to the caller (see ``carelake.sources.store``), so a job can write the
new snapshot and the log under one run and retry either safely.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.dedupe import latest_by_seq
from carelake.operators.ordering import with_previous
from carelake.operators.sequence import assign_sequence
from carelake.sources.schemas import PLACE_LOG
from carelake.sources.tables import FILE_ORDER, CareTables

STOCK_KEY = ["pharmacyID", "medicineID"]


# Insert-ignore -------------------------------------------------------------

def insert_ignore(incoming: DataFrame, key: Sequence[str], order: str,
                  existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Append ``incoming`` to ``existing`` keeping the first row per key.

    Rows are taken in the order of column ``order``; a row whose key was
    already stored, or already seen earlier in the batch, is ignored.
    Returns the resulting table (existing rows plus the kept new ones,
    without ``order``) and the ignored rows. Loading the same batch again
    keeps nothing new.
    """
    key = list(key)
    cols = [c for c in incoming.columns if c != order]
    first = incoming.groupBy(*key).agg(F.min(order).alias(order))
    chosen = incoming.join(first, [*key, order], "left_semi")
    if existing is not None:
        chosen = chosen.join(existing.select(*key), key, "left_anti")
    ignored = incoming.join(chosen.select(*key, order), [*key, order], "left_anti").select(*cols)
    table = chosen.select(*cols)
    if existing is not None:
        table = existing.select(*cols).unionByName(table)
    return table, ignored


def insert_rows(incoming: DataFrame, key: Sequence[str], order: str, existing: DataFrame | None = None,
                ignore: bool = True) -> tuple[DataFrame, DataFrame]:
    """Append rows under a unique key. With ``ignore`` the first row per key
    wins (see ``insert_ignore``); without it a key already stored or repeated
    in the batch is an error, raised before anything is returned."""
    if not ignore:
        key = list(key)
        clashes = incoming.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
        if existing is not None:
            clashes = clashes.unionByName(incoming.select(*key).join(existing.select(*key), key, "left_semi"))
        if clashes.limit(1).count() > 0:
            raise ValueError(f"duplicate values of key {key}")
    return insert_ignore(incoming, key, order, existing)


def insert_ignore_plans(t: CareTables, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Load insurance plans so the first row per uin in file order wins."""
    return insert_ignore(t.in_file_order("insuranceplan"), ["uin"], FILE_ORDER, existing)


INSERT_IGNORE_PLANS_SQL = """
SELECT uin, planName, companyID FROM (
  SELECT *, row_number() OVER (PARTITION BY uin ORDER BY rn) AS k
  FROM (SELECT *, row_number() OVER () AS rn FROM insuranceplan)) WHERE k = 1
"""


# Stock snapshot ------------------------------------------------------------

def merge_stock(updates: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge stock feed rows into a stock snapshot: per pharmacy and medicine
    the row with the highest ``seq`` wins.

    The snapshot keeps ``seq``, so merging batches in any number, in any
    order, or the same batch twice gives the same table.
    """
    cols = [*STOCK_KEY, "quantity", "discount", "seq"]
    rows = updates.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    return latest_by_seq(rows, STOCK_KEY, ["quantity", "discount"], "seq")


def update_rows(table: DataFrame, where: Column, assignments: dict[str, Column],
                key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """A conditional UPDATE as a new snapshot.

    Returns the table with ``assignments`` applied to the rows matching
    ``where``, and one change image per matching row: the key, then
    ``old_<column>`` and ``new_<column>`` for every assigned column.
    """
    marked = table.withColumn("_hit", F.coalesce(where, F.lit(False)))
    new_cols = {c: F.when(F.col("_hit"), v.cast(table.schema[c].dataType)).otherwise(F.col(c))
                for c, v in assignments.items()}
    new_table = marked.select(*[new_cols.get(c, F.col(c)).alias(c) for c in table.columns])
    images = marked.where("_hit").select(
        *key, *[x for c, v in assignments.items()
                for x in (F.col(c).alias(f"old_{c}"), v.cast(table.schema[c].dataType).alias(f"new_{c}"))])
    return new_table, images


def update_stock(stock: DataFrame, where: Column, quantity: int) -> tuple[DataFrame, DataFrame]:
    """Set the quantity of the stock rows matching ``where``.

    Returns the new snapshot and the change images (pharmacyID, medicineID,
    old_quantity, new_quantity), one per matching row.
    """
    return update_rows(stock, where, {"quantity": F.lit(quantity)}, STOCK_KEY)


STOCK_SNAPSHOT_MERGE_SQL = """
SELECT pharmacyID, medicineID, quantity, discount FROM stock_update
QUALIFY row_number() OVER (PARTITION BY pharmacyID, medicineID ORDER BY seq DESC) = 1
"""


# Sequence ids --------------------------------------------------------------

def assign_log_sequence(t: CareTables, start: int | DataFrame = 0) -> DataFrame:
    """The distinct stock feed rows numbered consecutively in ``seq`` order,
    continuing after ``start``."""
    rows = t.stock_update.select("seq", *STOCK_KEY).distinct()
    return assign_sequence(rows, "seq", start).select("id", "seq", *STOCK_KEY)


ASSIGN_LOG_SEQUENCE_SQL = """
SELECT row_number() OVER (ORDER BY seq) AS id, seq, pharmacyID, medicineID
FROM (SELECT DISTINCT seq, pharmacyID, medicineID FROM stock_update)
"""


# Name cleaning -------------------------------------------------------------

def clean_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace every run of U+FFFD replacement characters with one blank and
    trim white space at both ends; case, inner blanks and accents stay.
    Cleaning twice changes nothing more."""
    cleaned = {c: F.regexp_replace(F.regexp_replace(F.col(c), r"\x{FFFD}+", " "), r"(?U)^\s+|\s+$", "")
               for c in columns}
    return df.withColumns(cleaned)


def clean_text_names(t: CareTables) -> DataFrame:
    """Insurance companies with cleaned names."""
    return clean_text(t.insurancecompany, ["companyName"])


CLEAN_TEXT_NAMES_SQL = """
SELECT companyID, regexp_replace(regexp_replace(companyName, '\uFFFD+', ' ', 'g'), '^\\s+|\\s+$', '', 'g') AS companyName, addressID
FROM insurancecompany
"""


# Place log -----------------------------------------------------------------

def _place_events(addresses: DataFrame, order: str) -> DataFrame:
    """Each address as two events, its state then its city."""
    slots = F.array(
        F.struct(F.lit(0).alias("slot"), F.lit("state").alias("placeType"), F.col("state").alias("placeName")),
        F.struct(F.lit(1).alias("slot"), F.lit("city").alias("placeType"), F.col("city").alias("placeName")))
    return addresses.select(F.col(order).alias("_order"), F.explode(slots).alias("e")).select(
        "_order", "e.slot", "e.placeType", "e.placeName")


def _place_keys(df: DataFrame) -> DataFrame:
    return df.where(F.col("placeName").isNotNull()).select(
        "placeType", F.lower("placeName").alias("_name")).distinct()


def new_places(new_addresses: DataFrame, log: DataFrame | None = None, order: str = "addressID",
               existing_addresses: DataFrame | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Log rows for the states and cities the new addresses mention first.

    Addresses are taken in ``order``; each contributes its state, then its
    city. A place already in ``log`` (same type, name compared without case)
    is skipped and the first spelling wins. Without ``existing_addresses`` a
    NULL name is never a match and is logged each time. With them, places
    that existing addresses already name are skipped as well, and NULL names
    are not logged. placeIDs continue after the highest one in ``log``.
    """
    events = _place_events(new_addresses, order)
    named = events.where(F.col("placeName").isNotNull()).withColumn("_name", F.lower("placeName"))
    first = named.groupBy("placeType", "_name").agg(
        F.min_by(F.struct("_order", "slot", "placeName"), F.struct("_order", "slot")).alias("f")).select(
        "placeType", "_name", "f._order", "f.slot", "f.placeName")
    if log is not None:
        first = first.join(_place_keys(log), ["placeType", "_name"], "left_anti")
    if existing_addresses is not None:
        first = first.join(_place_keys(_place_events(existing_addresses, order)), ["placeType", "_name"],
                           "left_anti")
        logged = first.drop("_name")
    else:
        nulls = events.where(F.col("placeName").isNull())
        logged = first.drop("_name").unionByName(nulls)
    start = log.agg(F.max("placeID")) if log is not None else 0
    stamp = F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()
    numbered = assign_sequence(logged, ["_order", "slot"], start, id_col="placeID")
    return numbered.select("placeID", "placeName", "placeType", stamp.alias("timeAdded"))


def empty_place_log(spark) -> DataFrame:
    return spark.createDataFrame([], PLACE_LOG)


def new_places_log(new_addresses: DataFrame, log: DataFrame | None = None,
                   now: dt.datetime | None = None) -> DataFrame:
    """The place log rows produced by inserting ``new_addresses``."""
    return new_places(new_addresses, log, now=now)


def new_places_log_spec(new_addresses: DataFrame, existing_addresses: DataFrame,
                        log: DataFrame | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Place log rows for states and cities not already named by existing
    addresses."""
    return new_places(new_addresses, log, existing_addresses=existing_addresses, now=now)


# Stock change log ----------------------------------------------------------

def stock_changes(feed: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """One change per stock update: for each (pharmacy, medicine), rows in
    ``seq`` order; the first is the initial stock and each later row changes
    it by its quantity minus the previous row's (zero and negative kept).

    Columns: seq, pharmacyID, medicineID, quantity (the change).
    """
    rows = feed.select(*STOCK_KEY, "seq", "quantity").dropDuplicates([*STOCK_KEY, "seq"])
    paired = with_previous(rows, STOCK_KEY, "seq", ["quantity"], bucket_width)
    return paired.where(F.col("prev_seq").isNotNull()).select(
        "seq", *STOCK_KEY, (F.col("quantity") - F.col("prev_quantity")).cast("int").alias("quantity"))


def inventory_change_log(feed: DataFrame, start: int | DataFrame = 0) -> DataFrame:
    """The stock change log: id, medicineID, quantity (new minus old), ids
    consecutive in ``seq`` order after ``start``. The pharmacy is not
    recorded."""
    changes = stock_changes(feed)
    return assign_sequence(changes, "seq", start).select("id", "medicineID", "quantity")


INVENTORY_CHANGE_LOG_SQL = """
WITH r AS (SELECT DISTINCT pharmacyID, medicineID, seq, quantity FROM stock_update),
l AS (SELECT *, lag(quantity) OVER (PARTITION BY pharmacyID, medicineID ORDER BY seq) AS prev_q,
             lag(seq) OVER (PARTITION BY pharmacyID, medicineID ORDER BY seq) AS prev_seq FROM r)
SELECT row_number() OVER (ORDER BY seq) AS id, medicineID, CAST(quantity - prev_q AS INTEGER) AS quantity
FROM l WHERE prev_seq IS NOT NULL
"""
