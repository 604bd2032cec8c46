"""Session helpers: shared output folders and a ready-made local session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    When a local session names none (a local run or a test), a fresh local
    folder is made and set as the checkpoint folder. On a cluster the setting
    must point at shared storage, and a missing setting is an error rather
    than a silent fall-back to one machine's disk.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote (Spark Connect) session has no local context
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="cohortlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "cohortlens", name, "run-" + uuid.uuid4().hex)


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session on the same cluster with this one's settings and the given
    ones, so that work planned elsewhere at the same time keeps its own."""
    session = spark.newSession()
    inherited = {key: value for key, value in spark.conf.getAll.items() if spark.conf.isModifiable(key)}
    for key, value in (inherited | settings).items():
        session.conf.set(key, value)
    return session


def local_session(app: str = "cohortlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small tables: few shuffle partitions,
    adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
