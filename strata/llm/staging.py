"""Intermediate tables that later steps of an operator read more than once."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from strata.sources.storage import scratch_path


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Staging:
    """A new folder under the session's shared checkpoint folder for one run's intermediate tables.

    Written tables cut the lineage and survive lost executors. ``drop`` removes
    a table that this object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_path(spark, label)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        self._release_shuffles()
        df.write.option("compression", "zstd").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Remove tables that were kept, and the shuffle files of all finished steps."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._release_shuffles()

    def _release_shuffles(self) -> None:
        # Spark deletes a shuffle's files only once the driver's JVM has collected the plan that
        # refers to it. Between steps that each move the whole corpus, waiting for that would
        # hold several copies of it on the executors' disks. Python tells the JVM within a second
        # what it no longer uses; objects with finalizers go in the second collection.
        gc.collect()
        time.sleep(1)
        for _ in range(2):
            self.spark.sparkContext._jvm.System.gc()
            time.sleep(0.3)
