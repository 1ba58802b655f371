"""Spark session setup and the shared folder jobs write their tables to.

Every job in this library is a plain DataFrame program; the session only pins
the settings the jobs rely on: UTC wall-clock time, adaptive execution with
skew handling, and a shared checkpoint folder for cutting lineage and for the
tables jobs persist.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (windows, dedup, upserts) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quarry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings.

    ``conf`` overrides the defaults; on a cluster ``master`` stays None so the
    launcher's master is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it so that every
    executor can read them back after a lost task.
    """
    try:
        context = spark.sparkContext
    except Exception:  # a Spark Connect session has no local context
        context = None
    root = (context.getCheckpointDir() if context else None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not root:
        # No checkpoint folder configured: use one below the catalog's warehouse
        # folder, which a cluster keeps on shared storage as well.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_quarry_checkpoints"
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/quarry-runs/{job}/{uuid.uuid4().hex}"


def persist(df: DataFrame, path: str, mode: str = "overwrite",
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``.

    Reading the written files back cuts the lineage, so later stages and
    retries start from stored data instead of recomputing the whole plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet.

    Only a missing path counts as that; any other error, such as a store that doesn't answer, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
