"""Where jobs put the tables, checkpoints and quarantines they write.

Outputs go under the shared folder the cluster names as its checkpoint
directory, never a machine-local one. Each run takes a fresh sub-folder, so a
job never has to clear what an earlier run left behind.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext (``setCheckpointDir``) or from
    ``spark.checkpoint.dir``. A local-mode session with neither gets a fresh
    temporary folder, since its one machine is the whole cluster; any other
    session must name a shared folder, and this raises otherwise.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root and _is_local(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder every executor can reach"
        )
    return root.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tagpulse/{job}-{uuid.uuid4().hex[:12]}"
