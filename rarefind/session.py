"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "rarefind", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with AQE on and the web UI off (for tests and command-line runs).

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` when the session is created; on a
    cluster that setting comes from the cluster's configuration instead.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, model stores and stream checkpoints
    below it, so that a lost executor never loses state that another stage needs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints under the configured folder; return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """A stable folder under the checkpoint root for ``purpose`` applied to ``data_dir``.

    The folder name carries a digest of the input location, so jobs on different
    inputs never share state and reruns on the same input find their earlier output.
    """
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/rarefind/{purpose}/{digest}"


def new_run_id() -> str:
    """A sortable, unique name for one run's output folder (UTC time, then a random suffix).

    Jobs write each run into a fresh folder and never delete earlier output; readers
    pick the newest complete run from small index documents.
    """
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
