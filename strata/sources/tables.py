"""Stored tables: reading by path and replacing with a row count taken during the write.

A table is a folder of versions. Each version is written once and never moves, and a marker without content, made when
it is complete, publishes it. Readers take the version published last. So a reader that started before a replacement finishes on
the version it has, and no moment is without a complete table. A version may hold some of its rows in folders of earlier
versions, so a change rewrites only the folders it touches. A plain folder of files is read as it is. Where
Delta Lake is installed, ``fmt="delta"`` keeps versions itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


VERSIONS = "_versions"
PUBLISHED = "_published"
KEPT_FOLDERS = "_folders"


def _folder(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of a table's published versions, oldest first.

    Only the last is read. Others can go once no reader is left, but for what ``table_folders`` still names.
    """
    path = path.rstrip("/")
    fs, published = _folder(spark, f"{path}/{PUBLISHED}")
    if not fs.exists(published):
        return []
    names = sorted(marker.getPath().getName() for marker in fs.listStatus(published))
    return [f"{path}/{VERSIONS}/{name}" for name in names]


def table_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the rows of the version published last; the path itself for a plain folder of files."""
    version = (table_versions(spark, path) or [path])[-1]
    fs, listed = _folder(spark, f"{version}/{KEPT_FOLDERS}")
    if not fs.exists(listed):
        return [version]
    stream = fs.open(listed)
    try:
        names = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()
    return [f"{path.rstrip('/')}/{VERSIONS}/{name}" for name in names]


def table_scan(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a stored table, optionally only ``columns`` (pruned at the scan)."""
    df = spark.read.format(fmt).load(table_folders(spark, path))
    return df.select(*columns) if columns else df


def observed_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return the rows it wrote, counted in the same pass."""
    observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace the table at ``path`` with ``df`` and return the rows written.

    ``df`` may read from the table it replaces. A failed write publishes nothing and removes what it wrote. Replaced
    versions stay for readers that still use them; ``table_versions`` lists them.
    """
    if fmt == "delta":
        return observed_write(df, lambda d: d.write.format(fmt).mode("overwrite").save(path))
    version = _next_version(df.sparkSession, path)
    fresh = f"{path.rstrip('/')}/{VERSIONS}/{version}"
    try:
        rows = observed_write(df, lambda d: d.write.format(fmt).save(fresh))
    except Exception:
        fs, partial = _folder(df.sparkSession, fresh)
        fs.delete(partial, True)
        raise
    _publish_version(df.sparkSession, path, version)
    return rows


def write_parts(df: DataFrame, path: str, part: str, keep: Sequence[str] = ()) -> int:
    """Publish a version of ``df``, one folder per value of ``part``, and of the folders ``keep`` of earlier versions.

    Return the rows written. ``part`` itself is not stored as a column. A failed write publishes nothing and removes what it wrote.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    version = _next_version(spark, path)
    fs, fresh = _folder(spark, f"{path}/{VERSIONS}/{version}")
    try:
        rows = observed_write(df, lambda d: d.hint("rebalance", F.col(part)).write.partitionBy(part).parquet(fresh.toString()))
        new = sorted(f.getPath().getName() for f in fs.listStatus(fresh) if f.isDirectory())
        names = [folder.split(f"/{VERSIONS}/", 1)[1] for folder in keep] + [f"{version}/{name}" for name in new]
        # Without any row, the version's own folder holds the columns.
        if names:
            stream = fs.create(_folder(spark, f"{fresh.toString()}/{KEPT_FOLDERS}")[1], False)
            stream.write(bytearray("\n".join(names), "utf-8"))
            stream.close()
        else:
            df.drop(part).write.mode("append").parquet(fresh.toString())
    except Exception:
        fs.delete(fresh, True)
        raise
    _publish_version(spark, path, version)
    return rows


def _next_version(spark: SparkSession, path: str) -> str:
    """A new name that sorts after those of all published versions."""
    last = table_versions(spark, path)[-1:]
    number = int(last[0].rsplit("/", 1)[1].split("-")[0]) + 1 if last else 1
    return f"{number:010d}-{uuid.uuid4().hex[:12]}"


def _publish_version(spark: SparkSession, path: str, version: str) -> None:
    fs, marker = _folder(spark, f"{path.rstrip('/')}/{PUBLISHED}/{version}")
    fs.create(marker, False).close()


def publish(spark: SparkSession, written: str, path: str) -> None:
    """Make the complete table at ``written`` the new version of the table at ``path``, on the same file system."""
    version = _next_version(spark, path)
    own = (table_versions(spark, written) or [written])[-1]
    if table_folders(spark, written) != [own]:
        raise ValueError(f"{written} is stored in parts and can't be moved")
    fs, target = _folder(spark, f"{path.rstrip('/')}/{VERSIONS}/{version}")
    fs.mkdirs(target.getParent())
    if not fs.rename(_folder(spark, own)[1], target):
        raise OSError(f"cannot move the new table to {path}")
    _publish_version(spark, path, version)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder under ``parent``, on its file system, that is removed at the end with all that is still in it."""
    path = f"{parent.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    fs, folder = _folder(spark, path)
    fs.mkdirs(folder)
    try:
        yield path
    finally:
        fs.delete(folder, True)


class Lakehouse:
    """Paths of bronze and silver tables under one root folder."""

    def __init__(self, root: str, fmt: str = "parquet"):
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{layer}_{table}"

    def bronze(self, table: str) -> str:
        return self.path("bronze", table)

    def silver(self, table: str) -> str:
        return self.path("silver", table)

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return table_scan(spark, self.path(layer, table), fmt=self.fmt)


class TableFolder:
    """A folder of stored tables, one ``<name>.<fmt>`` per table."""

    def __init__(self, root: str, fmt: str = "parquet"):
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return table_scan(spark, self.path(name), columns, self.fmt)
