"""Where jobs keep the tables and files they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor sees the same files and lineage can be cut with reliable
checkpoints. Each job run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/registerkit/{job}-{uuid.uuid4().hex[:12]}"
