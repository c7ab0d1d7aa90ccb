"""Session helpers: the shared work folder and a session builder for command-line runs.

Jobs that write (warehouse folders, snapshots, history tables, stream
checkpoints) put their output under a work root. The root comes from the
session setting ``cardlake.work.dir``; failing that, from
``spark.checkpoint.dir`` (the shared folder a cluster names for checkpoints).
Only a local-mode session with neither setting gets a fresh folder of its own,
and the setting is then recorded on the session so later jobs of the same run
find the same place.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "cardlake.work.dir"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their output."""
    root = spark.conf.get(WORK_DIR_KEY, None)
    if root:
        return root
    checkpoint = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        root = os.path.join(checkpoint, "cardlake")
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="cardlake-")
    else:
        raise RuntimeError(f"set {WORK_DIR_KEY} or {CHECKPOINT_KEY} to a folder every executor can reach")
    spark.conf.set(WORK_DIR_KEY, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the work root only where it is unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    target = configured or os.path.join(work_root(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return os.path.join(work_root(spark), job, uuid.uuid4().hex[:12])


def build_session(app_name: str = "cardlake", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on, for command-line runs of the jobs."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
