"""Session-level helpers: where jobs keep state and publish tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for published tables, checkpoints and streaming state.

    The cluster names it in ``spark.checkpoint.dir``. When that is unset and the session runs in
    local mode (tests, notebooks) a private folder is created and registered as the checkpoint
    directory. On a cluster an unset value is an error: a machine-local folder would not be visible
    to executors and would not survive their loss.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loads")
    root = tempfile.mkdtemp(prefix="syncsmith-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the scratch root for one run of one job.

    Every run writes to its own folder, so a job never overwrites a path it is reading and a
    retried run never sees a half-written predecessor.
    """
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
