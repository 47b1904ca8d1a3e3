"""Nightly stock deliveries loaded into one lasting stock and change log.

Everything that lasts is one append-only ledger: the rows that opened or
changed a pharmacy's stock of a medicine, with the ids of the changes, and an
account of each night. A load is one commit to it, so after a stop either all
of a load is there or nothing, and a night that is already in it is skipped.
The stock and the change log are views of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.dedupe import latest_by_seq
from carelake.operators.sequence import assign_sequence
from carelake.sources import store
from carelake.sources.tables import table_path


def _schema(**kinds: str) -> T.StructType:
    types = {"long": T.LongType(), "int": T.IntegerType(), "date": T.DateType()}
    return T.StructType([T.StructField(name, types[kind]) for name, kind in kinds.items()])


DELIVERY = _schema(delivery_row="long", received_on="date", pharmacyID="long", medicineID="long", quantity="int", discount="int", seq="long")
LEDGER = _schema(received_on="date", delivery_row="long", pharmacyID="long", medicineID="long", seq="long", quantity="int", discount="int",
                 id="long", delta="int", opened="long", logged="long", skipped="long")
NAME = "stock_ledger"
PAIR = ["pharmacyID", "medicineID"]


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DELIVERY).parquet(table_path(folder, "stock_delivery"))


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return store.read_stored(spark, root, NAME, LEDGER) if store.table_exists(spark, root, NAME) else spark.createDataFrame([], LEDGER)


def read_stock(spark: SparkSession, root: str) -> DataFrame:
    """The stock held after the last night: one row per pharmacy and medicine."""
    return latest_by_seq(_ledger(spark, root).where(F.col("pharmacyID").isNotNull()), PAIR, ["quantity", "discount"], "seq")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The change log: id, medicineID and the change in quantity."""
    return _ledger(spark, root).where(F.col("id").isNotNull()).select("id", "medicineID", F.col("delta").alias("quantity"))


def read_nights(spark: SparkSession, root: str) -> DataFrame:
    """One row per night: its rows by what became of them, the last id and the
    pairs in stock after it."""
    so_far = Window.orderBy("received_on")  # over one row per night
    return _ledger(spark, root).where(F.col("opened").isNotNull()).select(
        "received_on", "opened", "logged", "skipped", F.sum("logged").over(so_far).alias("last_id"), F.sum("opened").over(so_far).alias("pairs"))


def load_nights(deliveries: DataFrame, root: str) -> None:
    """Load every night that is later than those already loaded."""
    spark = deliveries.sparkSession
    loaded, last_id = _ledger(spark, root).agg(F.max("received_on"), F.coalesce(F.max("id"), F.lit(0))).first()
    new = deliveries if loaded is None else deliveries.where(F.col("received_on") > F.lit(loaded))
    if new.isEmpty():
        return
    # Stock already held comes before all of its pair's new rows.
    held = read_stock(spark, root).withColumns({"delivery_row": F.lit(None).cast("long"), "received_on": F.lit(None).cast("date")})
    before = Window.partitionBy(*PAIR).orderBy("received_on", "delivery_row").rowsBetween(Window.unboundedPreceding, -1)
    # Of rows with the same seq the first one was stored, and later ones skipped.
    first = [F.col("received_on").isNull().alias("held"), (-F.unix_date("received_on")).alias("day"), (-F.col("delivery_row")).alias("row")]
    rows = (new.select(DELIVERY.fieldNames()).unionByName(held).withColumn("stored", F.max(F.struct("seq", *first, "quantity")).over(before))
            .where(F.col("received_on").isNotNull())
            .withColumn("kind", F.when(F.col("stored").isNull(), "opened").when(F.col("seq") > F.col("stored.seq"), "logged").otherwise("skipped")))
    entries = assign_sequence(rows.where("kind = 'logged'"), ["received_on", "delivery_row"], last_id).withColumn(
        "delta", (F.col("quantity") - F.col("stored.quantity")).cast("int"))
    nights = rows.groupBy("received_on").agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in ("opened", "logged", "skipped")))
    parts = (rows.where("kind = 'opened'"), entries, nights)
    ledger = [p.select(*(F.col(f.name) if f.name in p.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER.fields)) for p in parts]
    store.write_table(ledger[0].union(ledger[1]).union(ledger[2]), root, NAME, store.APPEND)
