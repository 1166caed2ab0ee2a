"""Session helpers: the shared work folder for durable intermediate results.

Jobs that must survive the loss of an executor cut long lineages with
``DataFrame.checkpoint()`` or write intermediate tables.  Both go to the
shared folder that the cluster names in ``spark.checkpoint.dir``.  Only when
that setting is missing and the session runs in local mode do we create a
folder of our own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  In local mode with no setting, a fresh folder is created
    and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="tablecraft-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh path below the shared checkpoint folder for one job run.

    The path does not exist yet; writers create it, so a write with
    ``errorifexists`` can never land on an older run's output.
    """
    root = checkpoint_root(spark)
    return f"{root}/runs/{job}-{uuid.uuid4().hex[:12]}"
