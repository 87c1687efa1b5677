"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """All source times are UTC; pin the session zone so hours and dates agree."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def build_session(app: str = "deskflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session configured for the jobs: UTC, AQE with skew handling, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, stored tables and lineage cuts live below it so that
    they survive the loss of an executor. On a local master with the setting
    unset, a fresh folder is made and recorded; on a cluster the setting is
    required.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        _set_context_checkpoint(spark, current)
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="deskflow-")
    spark.conf.set("spark.checkpoint.dir", path)
    _set_context_checkpoint(spark, path)
    return path


def _set_context_checkpoint(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "lineage"))


def job_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the shared folder for one run of one job; Spark makes it on the first write."""
    return f"{shared_dir(spark).rstrip('/')}/{name}/run-{uuid.uuid4().hex}"
