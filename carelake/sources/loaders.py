"""Loading tables shipped as CSV files or as SQL dumps.

Both loaders read with the declared schema (no inference) and run as
ordinary Spark scans, split across tasks like any text file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def load_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read CSV with a header line, CRLF or LF line ends, double-quoted fields
    with doubled inner quotes, and an optional UTF-8 byte-order mark.

    The header is skipped, not used for names, so a byte-order mark in it
    never reaches a column name. ``multiline`` allows line breaks inside
    quoted fields at the cost of reading each file in one task.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", True)
            .option("quote", '"').option("escape", '"')
            .option("encoding", "UTF-8").option("mode", "PERMISSIVE")
            .option("multiLine", multiline)
            .csv(path))


# One INSERT statement per line:
# INSERT [IGNORE] INTO <table>[(<columns>)] VALUES (<values>);
_INSERT = r"(?i)^\s*INSERT\s+(?:IGNORE\s+)?INTO\s+`?(\w+)`?\s*(?:\(([^)]*)\))?\s*VALUES\s*\((.*)\)\s*;?\s*$"
# One value: text in single quotes (a quote inside is doubled), or a bare word.
_VALUE = r"(?:^|,)\s*('(?:[^']++|'')*+'|[^,']*?)\s*(?=,|$)"


def dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its place in the dump and, if it is an INSERT statement,
    the table, columns and raw values it names."""
    return spark.read.text(path).select(
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("line")).alias("place"),
        F.col("value").alias("line"),
        F.lower(F.regexp_extract("value", _INSERT, 1)).alias("table"),
        F.lower(F.regexp_replace(F.regexp_extract("value", _INSERT, 2), r"[`\s]", "")).alias("columns"),
        F.regexp_extract_all(F.regexp_extract("value", _INSERT, 3), F.lit(_VALUE), F.lit(1)).alias("values"))


def read_values(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``row`` (the typed values by column name) and ``whole``, which is
    false when a value is missing, left over or not of its column's type."""
    declared = ",".join(schema.fieldNames()).lower()
    names = F.split(F.when(F.col("columns") == "", declared).otherwise(F.col("columns")), ",")
    fields, sound = [], F.size("names") == F.size("values")
    for field in schema.fields:
        raw = F.get("values", F.array_position("names", field.name.lower()).cast("int") - 1)
        text = _unquoted(raw)
        value = text.try_cast(field.dataType)
        fields.append(value.alias(field.name))
        sound = sound & (F.array_position("names", field.name.lower()) > 0) & (value.isNotNull() | text.isNull())
    return (lines.withColumn("names", names)
            .select(*lines.columns, F.struct(*fields).alias("row"), F.coalesce(sound, F.lit(False)).alias("whole")))


def _unquoted(raw: F.Column) -> F.Column:
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return (F.when(raw.startswith("'"), F.replace(inner, F.lit("''"), F.lit("'")))
            .when(F.upper(raw) != "NULL", raw))


def load_insert_dump(spark: SparkSession, path: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of ``table`` from a dump holding one ``INSERT ... VALUES (...);``
    per line, ``INSERT IGNORE`` included.

    Values go to the columns that the statement names, or to the declared ones
    in order. Text stands in single quotes with inner quotes doubled, so the
    text 'NULL' is not the bare word NULL; numbers are cast to the declared
    types (a zip written 01234 reads as 1234). Lines with a missing or bad
    value give no row (see ``unparsed_dump_lines``); nor do DDL and blank lines.
    """
    lines = dump_lines(spark, path).where(F.col("table") == table.lower())
    return read_values(lines, schema).where("whole").select("row.*")


def unparsed_dump_lines(spark: SparkSession, path: str, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """INSERT lines from which no row is read: those that are not one whole
    statement, and for the given tables those with a missing or bad value."""
    lines = dump_lines(spark, path)
    bad = lines.where(F.upper(F.ltrim("line")).startswith("INSERT") & (F.col("table") == "")).select("line")
    for table, schema in schemas.items():
        bad = bad.union(read_values(lines.where(F.col("table") == table.lower()), schema).where("not whole").select("line"))
    return bad
