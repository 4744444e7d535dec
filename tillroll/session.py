"""Session-level settings the jobs rely on.

The jobs never create a session. From the one they are given they read ``spark.checkpoint.dir``: the
shared folder used to cut lineage with ``checkpoint()`` and to hold output that a query owns. On a cluster
it must be a distributed file system path that every executor sees.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set with ``spark.checkpoint.dir``."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder every executor can reach"
        )
    return found


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the shared checkpoint folder, for output a job owns."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/tillroll/{label}-{uuid.uuid4().hex}"
