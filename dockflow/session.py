"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Small dimension tables (such as the station registry) are broadcast only when their
# row count is at most this bound; beyond it the join is left to the planner and AQE.
BROADCAST_MAX_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, sinks or streaming checkpoints place them under
    this folder, which on a cluster must be on shared storage. On a cluster the caller sets
    it; only a local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own temporary
        # folder is the shared folder of that one machine.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockflow-ckpt-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running write jobs"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/dockflow/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the planner picks a shuffle join (with AQE
    skew handling) instead of shipping an unbounded table to every executor.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
