"""Spark session defaults and the shared folders a job may write to.

Jobs never invent a machine-local folder on a cluster: lineage cuts, saved models and published
tables go under ``spark.checkpoint.dir``, the shared folder the cluster names. Only a local-mode
session without that setting gets a private temporary folder, which is what tests and
single-machine runs want.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
TABLES_CONF = "lateflow.tables.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Over TCP a small Python task waits some 40 ms for a delayed acknowledgement; a boosted fit runs over a thousand.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "lateflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Settings that matter for correctness; safe to call on a session built elsewhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, taken from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder; on a cluster the
    setting is required, because a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="lateflow-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def tables_root(spark: SparkSession) -> str:
    """Folder of the published tables: ``lateflow.tables.dir``, else beside the checkpoints."""
    configured = spark.conf.get(TABLES_CONF, None)
    if configured:
        return configured
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF)
    if not base:
        base = checkpoint_root(spark)
    root = os.path.join(base.rstrip("/"), "lateflow_tables")
    spark.conf.set(TABLES_CONF, root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used where a result is read more than once and must not change between reads (positions
    derived from a range partitioning) and where a job overwrites a table it has read.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
