"""Duplicate checks: repeated keys, their rows, exact copies against conflicts.

Rows are compared as structs, which are equal exactly when every value is
equal (NULL equal to NULL), so two different rows never look alike the way
their display signatures can.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import exact_key


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values on more than one row, with their row count; a NULL key is a group too."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs on more than one row, repeats kept; NULL keys drop out.

    A semi-join against the repeated keys, rather than a count over a window,
    so a hot key is split across tasks by adaptive skew handling instead of
    landing whole in one window partition.
    """
    repeated = duplicate_keys(df, keys).select(*keys)
    return df.join(repeated, list(keys), "left_semi")


def repeated_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs on more than one row, a NULL key included.

    Only the keys are counted, so where few repeat, a comparison of whole rows
    after this filter moves little text.
    """
    repeated = duplicate_keys(df, keys).select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return df.join(repeated, same, "left_semi")


def classify_duplicates(
    df: DataFrame, keys: Sequence[str], others: Sequence[str], copies_column: bool = False
) -> DataFrame:
    """Per key on more than one row: rows, distinct variants of ``others`` and the class.

    ``exact`` when all the key's rows agree on ``others``, else ``conflict``.
    Counting runs in two aggregations, first per (key, variant) and then per
    key, so a hot key with many variants is spread over tasks and reaches the
    final step as one partial row per task.
    """
    variants = df.groupBy(*keys, exact_key(others).alias("__variant")).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    per_key = (
        variants.groupBy(*keys)
        .agg(F.sum("__rows").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("rows") > 1)
    )
    cls = F.when(F.col("variants") == 1, F.lit("exact")).otherwise(F.lit("conflict")).alias("class")
    if copies_column:
        return per_key.select(*keys, "rows", "variants", (F.col("rows") - F.col("variants")).alias("copies"), cls)
    return per_key.select(*keys, "rows", "variants", cls)


def duplicate_class_totals(classified: DataFrame) -> DataFrame:
    """Keys and rows per class of a ``classify_duplicates`` report; always both classes, with zeros."""
    parts, none = [], F.lit(0).cast("long")
    for name in ("exact", "conflict"):
        inside = F.col("class") == name
        rows = F.coalesce(F.sum(F.when(inside, F.col("rows"))), none)
        parts.append(F.struct(F.lit(name).alias("class"), F.count_if(inside).alias("keys"), rows.alias("rows")))
    return classified.agg(F.array(*parts).alias("totals")).select(F.inline("totals"))


def conflict_example(df: DataFrame, keys: Sequence[str], others: Sequence[str]) -> DataFrame:
    """All rows of the smallest conflicting key, or no rows when no key conflicts.

    The chosen key is a single row, so it is broadcast to the semi-join.
    """
    conflicts = classify_duplicates(df, keys, others).filter(F.col("class") == "conflict")
    smallest = conflicts.agg(F.min(exact_key(keys)).alias("__k")).select("__k.*").dropna(how="all")
    if len(keys) == 1:
        smallest = conflicts.agg(F.min(keys[0]).alias(keys[0])).dropna()
    return df.join(F.broadcast(smallest), list(keys), "left_semi")


def exact_copies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct full rows that occur two or more times, with ``copies``, their occurrences."""
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
