"""Session settings and the shared work folder.

Every job that has to cut lineage or write an intermediate table does so under
the cluster's checkpoint folder (``spark.checkpoint.dir``), which on a real
cluster is shared storage that survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library's plans are written for: adaptive execution re-plans
# joins and partition counts at run time, splits skewed join partitions, and
# ANSI mode stays on (divisions that may meet zero use try_divide).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "carelake", extra: dict | None = None) -> SparkSession:
    """Create or fetch a session configured as the library expects.

    ``master=None`` leaves the master to spark-submit. On a cluster, set
    ``shuffle_partitions`` to a few times the total cores (or higher for
    terabytes of shuffle) and let adaptive execution coalesce small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF,
                       "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    The cluster's ``spark.checkpoint.dir``, or a folder already set on the
    SparkContext. Without either, a session on one machine uses a
    ``_carelake`` folder in its warehouse, and a cluster session stops here:
    what one executor wrote to its own disk would be lost to the others.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    on_context = spark.sparkContext.getCheckpointDir()
    if on_context:
        return on_context.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_carelake"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the configured checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/carelake/{purpose}/{uuid.uuid4().hex}"
