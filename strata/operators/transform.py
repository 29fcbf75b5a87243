"""Row transforms: lineage stamps, typing, defaults, lookups and per-key collapsing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import instant_literal, typed
from strata.specs import AUDIT_PREFIX, PROCESSED_COLUMN


def stamp_ingestion(df: DataFrame, source_file: str, source_format: str, at: datetime | str | None) -> DataFrame:
    """Append ``_source_file``, ``_source_format`` and ``_ingestion_timestamp`` (one instant for all rows)."""
    return df.withColumns(
        {
            "_source_file": F.lit(source_file),
            "_source_format": F.lit(source_format),
            "_ingestion_timestamp": instant_literal(at),
        }
    )


def stamp_processed(df: DataFrame, at: datetime | str | None) -> DataFrame:
    """Append ``_silver_processed_timestamp``, the processing instant of this call."""
    return df.withColumn(PROCESSED_COLUMN, instant_literal(at))


def apply_types(df: DataFrame, types: Mapping[str, str], on_error: str = "null") -> DataFrame:
    """Cast the listed columns in place by the typing rule; other columns and order are unchanged.

    ``on_error="null"`` turns a failed cast into NULL. ``on_error="fail"`` first
    counts failed casts in one aggregate and raises ``ValueError`` naming the
    failing columns, so nothing downstream runs on a table that does not type.
    """
    if on_error not in ("null", "fail"):
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    if on_error == "fail":
        from strata.operators.profile import failed_cast_counts

        failures = {c: n for c, n in failed_cast_counts(df, types).items() if n}
        if failures:
            detail = ", ".join(f"{c} ({n} values)" for c, n in failures.items())
            raise ValueError(f"values fail their cast in column {detail}")
    return df.withColumns({c: typed(F.col(c), t) for c, t in types.items()})


def business_columns(df: DataFrame) -> DataFrame:
    """Drop lineage and audit columns (those whose name starts with an underscore)."""
    return df.select(*[c for c in df.columns if not c.startswith(AUDIT_PREFIX)])


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a per-column default; empty strings are kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def lookup_enrich(df: DataFrame, lookup: DataFrame, on: str, columns: Sequence[str]) -> DataFrame:
    """Left join adding ``columns`` of ``lookup`` where ``lookup[on]`` equals ``df[on]``.

    Unmatched and NULL-keyed rows are kept with NULLs. The columns of ``df``
    keep their order and the added columns follow. A repeated lookup key
    repeats rows, so callers that need one row per input check the lookup first
    (``require_unique_key``). The planner broadcasts a small lookup on its own.
    """
    right = lookup.select(F.col(on).alias("__lookup_key"), *columns)
    joined = df.join(right, df[on] == right["__lookup_key"], "left")
    return joined.select(*[df[c] for c in df.columns], *[right[c] for c in columns])


def group_mean(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Arithmetic mean of each column per key over all rows, each skipping its own NULLs."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in columns])


def _mode_order(count_col: str, columns: Sequence[str]) -> list:
    return [F.desc(count_col)] + [F.asc_nulls_last(c) for c in columns]


def group_mode(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], count_name: str | None = None
) -> DataFrame:
    """Most frequent combination of ``columns`` per key, NULL a possible value.

    Rows are counted per (key, combination) first, which collapses a hot key
    before the window; ties go to the smallest values in column order, NULL
    after any value. With ``count_name`` the winning count is kept.
    """
    counted = df.groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias("__rows"))
    w = Window.partitionBy(*keys).orderBy(*_mode_order("__rows", columns))
    best = counted.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1)
    out = [*keys, *columns] + ([F.col("__rows").alias(count_name)] if count_name else [])
    return best.select(*out)


def collapse_by_key(
    df: DataFrame, key: str, mean_columns: Sequence[str], mode_columns: Sequence[str]
) -> DataFrame:
    """One row per key value: the mean of ``mean_columns`` and the modal ``mode_columns`` combination.

    Equivalent to joining ``group_mean`` and ``group_mode`` on the key, but in a
    single aggregation per (key, combination) followed by one window per key:
    partial sums and counts travel with the combination counts, so the plan
    has two shuffles and no join. NULL keys form their own group here.
    """
    partial = df.groupBy(key, *mode_columns).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(c).alias(f"__sum_{c}") for c in mean_columns],
        *[F.count(c).alias(f"__n_{c}") for c in mean_columns],
    )
    by_key = Window.partitionBy(key)
    ranked = Window.partitionBy(key).orderBy(*_mode_order("__rows", mode_columns))
    means = {
        c: F.sum(f"__sum_{c}").over(by_key) / F.sum(f"__n_{c}").over(by_key) for c in mean_columns
    }
    return (
        partial.withColumns(means)
        .withColumn("__rank", F.row_number().over(ranked))
        .filter(F.col("__rank") == 1)
        .select(key, *mean_columns, *mode_columns, F.col("__rows").alias("mode_rows"))
    )
