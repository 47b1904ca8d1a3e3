"""The table bundle every report reads from.

``CareTables`` holds one DataFrame per table, read with its declared schema,
and offers the clean views the reports share: fact feeds reduced to one row per
key, insurance plans reduced to their first row per ``uin`` in file order, the
current pharmacy stock, and prescription lines flattened. All of it is lazy;
nothing is read until a report's result is acted on.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.dedupe import dealt_by_key, first_in_order, latest_by_seq
from carelake.sources.schemas import FACT_KEYS, SCHEMAS, TABLE_NAMES

# Column carrying a row's position in its source files: the order in which
# plan rows were inserted and stock rows were delivered.
FILE_ORDER = "_file_order"
ORDERED_TABLES = ("insuranceplan", "stock_update")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               with_file_order: bool = False) -> DataFrame:
    """Read one stored table with its declared schema.

    With ``with_file_order`` the rows carry ``_file_order``, a struct of the
    source file's modification time, its path and the row's index inside the
    file: the order in which rows were written, file by file, so "first row
    in file order" or "delivered after" can be decided without funnelling
    rows through one task.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if with_file_order:
        df = df.withColumn(FILE_ORDER, F.struct(
            F.col("_metadata.file_modification_time").alias("written"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row")))
    return df


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table as a stream, be it one Parquet file or a folder of them."""
    path = table_path(folder, name)
    row = spark.read.parquet(path).select("_metadata.file_name").first()
    stream = spark.readStream.schema(SCHEMAS[name])
    if row is not None and row[0] == f"{name}.parquet":
        # A stream's source is a folder; here it is the one that holds the file.
        return stream.option("pathGlobFilter", row[0]).parquet(folder)
    return stream.parquet(path)


class CareTables:
    """One DataFrame per table plus the clean views derived from them."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame], clean: bool = False):
        """``clean`` declares the fact tables already reduced to one row per
        key and the plans to one row per uin (curated tables), so the views
        below skip that work."""
        missing = [n for n in TABLE_NAMES if n not in frames]
        if missing:
            raise ValueError(f"missing tables: {missing}")
        self.spark = spark
        self.clean = clean
        self._frames = dict(frames)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "CareTables":
        """Tables stored as ``<folder>/<name>.parquet``."""
        frames = {name: read_table(spark, folder, name, with_file_order=name in ORDERED_TABLES)
                  for name in TABLE_NAMES}
        return cls(spark, frames)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "CareTables":
        """Tables given as DataFrames; absent ones are empty with their schema.

        An insurance-plan frame without ``_file_order`` is taken in the order
        of its partitions and rows.
        """
        full = {}
        for name in TABLE_NAMES:
            df = frames.get(name)
            full[name] = df if df is not None else spark.createDataFrame([], SCHEMAS[name])
        for name in ORDERED_TABLES:
            if FILE_ORDER not in full[name].columns:
                full[name] = full[name].withColumn(
                    FILE_ORDER, F.struct(F.lit(None).cast("timestamp").alias("written"), F.lit("").alias("file"),
                                         F.monotonically_increasing_id().alias("row")))
        return cls(spark, full)

    def in_file_order(self, name: str) -> DataFrame:
        """A table with its declared columns plus ``_file_order``."""
        if FILE_ORDER not in self._frames[name].columns:
            raise ValueError(f"{name} carries no file order")
        return self._frames[name].select(*SCHEMAS[name].fieldNames(), FILE_ORDER)

    def __getitem__(self, name: str) -> DataFrame:
        """A table as stored, with its declared columns only."""
        return self._frames[name].select(*SCHEMAS[name].fieldNames())

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    # Clean views ---------------------------------------------------------

    def facts(self, name: str, *columns: str | Column, where: Column | None = None) -> DataFrame:
        """One row per key of a fact feed, with the key and the given columns.

        Columns may be names or aliased expressions; expressions are computed
        before the de-duplication, so a prescription's line array can be
        reduced to the scalars a report needs before anything is shuffled.
        The filter is applied first as well, so that it reaches the Parquet
        scan. The de-duplication shuffles on the key (with the few projected
        columns), which spreads evenly however skewed the other columns are;
        rows carrying arrays are reduced by key alone.
        """
        keys = list(FACT_KEYS[name])
        df = self[name]
        if where is not None:
            df = df.where(where)
        cols = keys + [c for c in columns if not (isinstance(c, str) and c in keys)]
        projected = df.select(*cols)
        if self.clean:
            return projected
        # Copies are rare, so they are looked for after the shuffle alone: before
        # it, a task would keep nearly every row of its part of the file.
        projected = dealt_by_key(projected, *keys)
        if any(isinstance(f.dataType, (T.ArrayType, T.MapType)) for f in projected.schema.fields):
            return projected.dropDuplicates(keys)
        # Rows sharing a key are copies, so distinct rows of the projection
        # are one row per key. As a plain aggregate on every column, it lets
        # later filters and join-inferred NOT NULL conditions move below it
        # into the Parquet scan.
        return projected.distinct()

    def treatments(self, *columns: str | Column, where: Column | None = None) -> DataFrame:
        return self.facts("treatment", *columns, where=where)

    def claims(self, *columns: str | Column, where: Column | None = None) -> DataFrame:
        return self.facts("claim", *columns, where=where)

    def prescriptions(self, *columns: str | Column, where: Column | None = None) -> DataFrame:
        return self.facts("prescription", *columns, where=where)

    def plans(self) -> DataFrame:
        """Insurance plans, the first row per ``uin`` in file order.

        A later row with an already-seen ``uin`` is ignored, as an
        insert-ignore load would do.
        """
        if self.clean:
            return self.insuranceplan
        return first_in_order(self._frames["insuranceplan"], ["uin"],
                              ["planName", "companyID"], F.col(FILE_ORDER))

    def current_stock(self, where: Column | None = None) -> DataFrame:
        """The stock now held: the highest-``seq`` row per pharmacy and medicine."""
        feed = self.stock_update
        if where is not None:
            feed = feed.where(where)
        return latest_by_seq(feed, ["pharmacyID", "medicineID"],
                             ["quantity", "discount"], "seq")

    def lines(self, where: Column | None = None,
              columns: Iterable[str] = ("pharmacyID", "treatmentID")) -> DataFrame:
        """One row per prescription line element of the distinct prescriptions.

        Columns: prescriptionID, the requested prescription columns, medicineID,
        quantity. A medicine listed twice in one prescription gives two rows.
        """
        return explode_lines(self.prescriptions(*columns, "lines", where=where), columns)


def explode_lines(prescriptions: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Flatten a prescriptions frame's ``lines`` into one row per element."""
    columns = list(columns)
    return prescriptions.select("prescriptionID", *columns, F.explode("lines").alias("line")).select(
        "prescriptionID", *columns,
        F.col("line.medicineID").alias("medicineID"),
        F.col("line.quantity").alias("quantity"))
