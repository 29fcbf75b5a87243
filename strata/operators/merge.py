"""Upserts by key: replace stored rows that share a key with the batch, insert the others.

A table in monthly folders is merged in place: only months with a changed row are written anew, and the result is published in one
step. ``merge_into`` writes any other Parquet table to a new path; with Delta Lake installed it merges in place as one commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.gates import require_unique_key
from strata.sources.storage import scratch_path
from strata.sources.tables import table_folders, table_overwrite, table_scan, write_parts

MONTH = "_month"


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in ``batch``, plus every batch row; no stored row is deleted otherwise.

    Raises ``GateError`` when the batch repeats a key. Merging the same batch
    twice gives the same table; a NULL in a key equals a NULL.
    """
    require_unique_key(batch.select(*keys), keys, label="merge batch")
    new = batch.select(*[batch[k].alias(f"__new_{k}") for k in keys])
    same = [stored[k].eqNullSafe(new[f"__new_{k}"]) for k in keys]
    kept = stored.join(new, same, "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


def merge_into(
    spark: SparkSession,
    stored_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    target_path: str,
    fmt: str = "parquet",
) -> int:
    """Upsert ``batch`` into the table at ``stored_path``; return the rows of the merged table.

    Parquet tables are written to ``target_path`` (which must differ from
    ``stored_path``); Delta tables are merged in place and ``target_path`` is
    ignored.
    """
    if fmt == "delta":
        try:
            from delta.tables import DeltaTable
        except ImportError as missing:
            raise RuntimeError("fmt='delta' needs the delta-spark package") from missing
        require_unique_key(batch.select(*keys), keys, label="merge batch")
        cond = " AND ".join(f"t.`{k}` <=> s.`{k}`" for k in keys)
        (
            DeltaTable.forPath(spark, stored_path)
            .alias("t")
            .merge(batch.alias("s"), cond)
            .whenMatchedUpdateAll()
            .whenNotMatchedInsertAll()
            .execute()
        )
        return spark.read.format("delta").load(stored_path).count()
    if stored_path.rstrip("/") == target_path.rstrip("/"):
        raise ValueError("a Parquet merge must write to a new path")
    stored = table_scan(spark, stored_path, fmt=fmt)
    return table_overwrite(upsert(stored, batch, keys), target_path, fmt)


def _month(time: str) -> Column:
    """The UTC month of a timestamp as text, whatever the session's time zone is; ``none`` for NULL."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
    return F.coalesce(F.date_trunc("month", day).cast("date").cast("string"), F.lit("none"))


def write_by_month(df: DataFrame, path: str, time: str) -> int:
    """Store ``df`` in one folder per month of the timestamp column ``time``; return the rows written."""
    return write_parts(df.withColumn(MONTH, _month(time)), path, MONTH)


def merge_by_month(batch: DataFrame, path: str, keys: Sequence[str], time: str, stamps: Sequence[str] = ()) -> int:
    """Upsert ``batch`` into the table that ``write_by_month`` stored at ``path``; return the rows inserted or replaced.

    A row that differs from the stored row with its key replaces it, also where its month changed; a row that differs in ``stamps`` only
    changes nothing. Months without a change keep their files, and a batch merged again publishes no version.
    Raises ``GateError`` when the batch repeats a key, before anything is written. A NULL in a key equals a NULL.
    """
    spark = batch.sparkSession
    require_unique_key(batch.select(*keys), keys, label="merge batch")
    folders = table_folders(spark, path)
    stored = spark.read.parquet(*folders)
    columns = stored.columns
    compared = [c for c in columns if c not in stamps]
    old = stored.select(*[F.col(c).alias(f"__old_{c}") for c in compared], F.col("_metadata.file_path").alias("__file"))
    same_key = [F.col(k).eqNullSafe(F.col(f"__old_{k}")) for k in keys]
    same_row = F.col("__file").isNotNull()
    for c in compared:
        same_row = same_row & F.col(c).eqNullSafe(F.col(f"__old_{c}"))
    changes = scratch_path(spark, "merge_changes")
    new_rows = batch.select(*columns).withColumn(MONTH, _month(time))
    (
        new_rows.join(old, same_key, "left")
        .filter(~same_row)
        .select(*columns, MONTH, F.regexp_extract("__file", f"/{MONTH}=([^/]+)/", 1).alias("__old_month"))
        .write.parquet(changes)
    )
    changed = spark.read.parquet(changes)
    months = {m for r in changed.select(MONTH, "__old_month").distinct().collect() for m in r if m}
    if not months:
        return 0
    touched = [f for f in folders if f.rsplit(f"{MONTH}=", 1)[-1] in months]
    rows = changed.select(*columns, MONTH)
    if touched:
        before = spark.read.parquet(*touched).withColumn(MONTH, F.regexp_extract("_metadata.file_path", f"/{MONTH}=([^/]+)/", 1))
        rows = upsert(before, rows, keys)
    write_parts(rows, path, MONTH, keep=[f for f in folders if f not in touched and MONTH in f])
    return changed.count()
