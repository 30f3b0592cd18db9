"""Session settings and shared working folders.

Jobs that write intermediate files (models, history folders, stream checkpoints,
quarantines) place them under the folder named by ``spark.checkpoint.dir``, which
on a cluster must point at shared storage. A local session without that setting
gets a fresh scratch folder so that tests and one-machine runs work unchanged.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or fetch a session with the settings these jobs assume.

    UTC session time, adaptive execution with skew handling, Arrow for pandas
    transfers and no web UI. Extra ``conf`` entries are passed through.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a new scratch folder is created and registered
    as the checkpoint folder. On a cluster the setting is required, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster")
    scratch = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(scratch)
    spark.conf.set("spark.checkpoint.dir", scratch)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root, for job outputs that must be shared."""
    root = checkpoint_root(spark)
    return "/".join([root, "tessera", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the checkpoint root (one per call)."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def data_key(data_dir: str) -> str:
    """Short stable tag for a data folder, used to keep outputs per input apart."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
