"""Spark session and the shared folders jobs write to.

Jobs never pick a machine-local folder: materialized tables go under the
warehouse folder and streaming checkpoints under the checkpoint folder that
the cluster names in `spark.checkpoint.dir`. Both are read from the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "pitwall.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "pitwall", **conf) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and coalesces small shuffles at run time, and the
    session time zone is pinned so date parts of timestamps do not move.
    Extra keyword settings are passed through (dots written as "__").
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    runtime = {k: v for k, v in settings.items() if not k.startswith("spark.")}
    for k, v in settings.items():
        if k not in runtime:
            b = b.config(k, v)
    spark = b.getOrCreate()
    for k, v in runtime.items():
        spark.conf.set(k, v)
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of materialized tables: `pitwall.warehouse.dir`, else Spark's."""
    d = spark.conf.get(WAREHOUSE_CONF, None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    Falls back to the folder set with `SparkContext.setCheckpointDir`, then to
    the warehouse folder, which is shared storage on a cluster as well.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = warehouse_dir(spark) + "/_checkpoints"
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make reliable checkpoints use the session's folder; name one only if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def run_folder(base: str, name: str) -> str:
    """A new folder name under `base` for one run of a job; never reused."""
    return f"{base}/{name}/run={uuid.uuid4().hex}"
