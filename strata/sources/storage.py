"""Where jobs keep intermediate and scratch tables.

Scratch tables go under the shared folder the session names in
``spark.checkpoint.dir``, so every executor sees them and they survive the loss
of one. Only a local-mode session without that setting gets a folder of its
own; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and scratch tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder, named after ``label``."""
    return f"{checkpoint_root(spark).rstrip('/')}/strata/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
