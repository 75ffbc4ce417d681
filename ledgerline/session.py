"""Where jobs keep files they make themselves: the cluster's checkpoint folder.

Lineage cuts (``DataFrame.checkpoint``), staged outputs and job state must
live on storage every executor can reach.  The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session and never invent a
machine-local folder on a real cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    On a local master with no folder configured, a fresh temporary folder is
    created and set, which is what tests and single-machine runs want.  On a
    cluster a missing setting is an error, because a local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared "
            "storage (HDFS, S3, ...) that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"
