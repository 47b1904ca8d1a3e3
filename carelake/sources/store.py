"""Stored tables with all-or-nothing replacement.

A table ``name`` under ``root`` is a set of immutable versions,
``<root>/<name>/version=<v>``, plus a version log ``<root>/<name>.versions``.
A write first writes a new version folder (the output committer publishes
its files only when the job succeeds) and then appends the version to the
log; readers open the newest logged version. A failed write is never logged,
so readers keep seeing the previous rows; a repeated write simply becomes
the newest version. Nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

REPLACE = "replace"
CREATE_IF_ABSENT = "create_if_absent"
APPEND = "append"

VERSION_LOG = "version string, mode string, base string, tag string"


def _versions_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.versions"


def _data_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/version={version}"


def _new_version() -> str:
    # Sortable by time, unique across writers.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str, name: str) -> dict[str, Row]:
    """The version log by version: one small row per write, read in one job."""
    try:
        log = spark.read.schema(VERSION_LOG).parquet(_versions_path(root, name))
    except AnalysisException:
        return {}
    return {row["version"]: row for row in log.collect()}


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    return max(committed_versions(spark, root, name), default=None)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return latest_version(spark, root, name) is not None


def has_tag(spark: SparkSession, root: str, name: str, tag: str) -> bool:
    """Whether a write carrying ``tag`` (a micro-batch id, say) was committed."""
    return any(row["tag"] == tag for row in committed_versions(spark, root, name).values())


def write_table(df: DataFrame, root: str, name: str, mode: str = REPLACE,
                partition_by: list[str] | None = None, sort_within: list[str] | None = None,
                tag: str | None = None) -> str | None:
    """Store ``df`` as table ``name``; returns the new version, or None when
    nothing was written.

    ``append`` writes the new rows as a version that adds to the previous
    ones instead of replacing them. ``create_if_absent`` writes nothing when
    the table exists. With a ``tag``, a write whose tag is already committed
    is skipped, which makes a retried micro-batch a no-op.
    """
    if mode not in (REPLACE, CREATE_IF_ABSENT, APPEND):
        raise ValueError(f"unknown mode {mode!r}")
    spark = df.sparkSession
    versions = committed_versions(spark, root, name)
    if tag is not None and any(row["tag"] == tag for row in versions.values()):
        return None
    previous = max(versions, default=None)
    if mode == CREATE_IF_ABSENT and previous is not None:
        return None
    version = _new_version()
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_data_path(root, name, version))
    base = previous if (mode == APPEND and previous is not None) else None
    entry = {"version": version, "mode": mode, "base": base, "tag": tag}
    record = spark.range(0, 1, 1, 1).select(*[F.lit(v).cast("string").alias(c) for c, v in entry.items()])
    record.write.mode("append").parquet(_versions_path(root, name))
    return version


def _version_chain(versions: dict[str, Row], version: str) -> list[str]:
    """The version and, for appends, the versions it adds to, newest first."""
    chain = [version]
    while versions[chain[-1]]["mode"] == APPEND and versions[chain[-1]]["base"] is not None:
        chain.append(versions[chain[-1]]["base"])
    return chain


def read_stored(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """The newest committed rows of a stored table."""
    versions = committed_versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    paths = [_data_path(root, name, v) for v in _version_chain(versions, max(versions))]
    reader = spark.read.option("basePath", f"{root.rstrip('/')}/{name}")
    if schema is None:
        return reader.parquet(*paths).drop("version")
    # With its schema declared, a table whose versions hold no rows reads as empty.
    return reader.schema(schema).parquet(*paths).select(*schema.fieldNames())


def compact(spark: SparkSession, root: str, name: str, transform=None,
            partition_by: list[str] | None = None) -> str | None:
    """Rewrite an appended table as one replacing version, optionally through
    ``transform`` (for example keeping the newest row per id). Readers then
    open one version instead of one per append; nothing is deleted."""
    if not table_exists(spark, root, name):
        return None
    current = read_stored(spark, root, name)
    if transform is not None:
        current = transform(current)
    return write_table(current, root, name, REPLACE, partition_by=partition_by)
