"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder.

Staged tables and job outputs that a query reads back are written under the
folder the session names as its checkpoint directory, which on a cluster is
shared storage reachable by every executor.  Nothing here picks a local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
