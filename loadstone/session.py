"""Session-level helpers: a shared work folder for intermediate tables.

Jobs that cut lineage or keep table versions write under the folder that the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage (HDFS, an object store); a local temporary folder is only used
when Spark runs in local mode and no folder was configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadstone-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/loadstone/{job}-{uuid.uuid4().hex[:12]}"
