"""Session helpers: where jobs keep the tables they write for themselves."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stores and stream checkpoints below
    it, so every executor can read them back after a node is lost.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    # A single-machine session with no setting gets a fresh folder of its own.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelframe-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
