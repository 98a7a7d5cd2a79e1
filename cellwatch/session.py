"""Spark session defaults and the shared output folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cellwatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job relies on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, quarantines, exports and streaming checkpoints
    below it. A cluster must name it; only a local session without one gets a
    fresh folder of its own, which is then also set as the checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="cellwatch-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else path


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, for results that several later steps read."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def job_dir_below(root: str, name: str) -> str:
    """A new folder for one run's ``name`` output below ``root``."""
    return os.path.join(root, name, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new output folder for one run of ``job`` below the shared folder."""
    return os.path.join(shared_dir(spark), "cellwatch", job, run_id or uuid.uuid4().hex)
