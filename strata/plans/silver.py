"""Bronze to silver: typed, audited, enriched or collapsed tables, written only after their checks.

Every job that writes audits its casts in one aggregate, runs its gates, and only then
writes; a failed gate or a strict-mode cast failure raises before anything is
written, so a stored table from an earlier run stays as it was. Jobs return
the silver table (read back from storage when written) and their reports.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions import typed
from strata.operators.gates import GateError, require_all_keys, require_unique_key
from strata.operators.profile import cast_audit
from strata.operators.transform import apply_types, collapse_by_key, fill_defaults, lookup_enrich, stamp_processed
from strata.sources.storage import checkpoint_root
from strata.sources.tables import table_overwrite, table_scan
from strata.specs import LINEAGE_COLUMNS, REVIEW_GRAIN, UNKNOWN


@dataclass
class Refined:
    """A silver job's result: the table, its cast audit, rows written and extra reports."""

    table: DataFrame
    audit: DataFrame | None
    rows: int | None = None
    reports: dict[str, DataFrame] = field(default_factory=dict)


def materialized(df: DataFrame) -> DataFrame:
    """A small report computed once and held as a local DataFrame, so later uses do not recompute it."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def audited(bronze: DataFrame, types: Mapping[str, str], table_name: str, on_error: str, writes: bool = True) -> DataFrame | None:
    """Run the cast audit (one job); in ``"fail"`` mode raise if any value fails its cast.

    Where nothing is written and no cast can fail the job, the audit runs only when it is read.
    """
    if on_error not in ("null", "fail"):
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    audit = cast_audit(bronze, types, table_name) if types else None
    if audit is not None and (writes or on_error == "fail"):
        audit = materialized(audit)
    if on_error == "fail" and audit is not None:
        failing = [r for r in audit.collect() if r["new_nulls"] > 0]
        if failing:
            detail = ", ".join(f"{r['column_name']} ({r['new_nulls']} values)" for r in failing)
            raise ValueError(f"{table_name}: values fail their cast in column {detail}")
    return audit


def _store(table: DataFrame, out: str | None, fmt: str) -> tuple[DataFrame, int | None]:
    if out is None:
        return table, None
    rows = table_overwrite(table, out, fmt)
    return table_scan(table.sparkSession, out, fmt=fmt), rows


def refine_typed(
    bronze: DataFrame,
    table_name: str,
    types: Mapping[str, str],
    at: datetime | str | None = None,
    out: str | None = None,
    on_error: str = "null",
    fmt: str = "parquet",
) -> Refined:
    """Cast, audit and stamp a table; all rows and bronze lineage are kept."""
    audit = audited(bronze, types, table_name, on_error, out is not None)
    silver = stamp_processed(apply_types(bronze, types), at)
    table, rows = _store(silver, out, fmt)
    return Refined(table, audit, rows)


def refine_reference(bronze: DataFrame, at: datetime | str | None = None, out: str | None = None, fmt: str = "parquet") -> Refined:
    """Promote a lookup table unchanged, adding only the processing stamp."""
    table, rows = _store(stamp_processed(bronze, at), out, fmt)
    return Refined(table, None, rows)


def refine_reviews(
    bronze: DataFrame,
    types: Mapping[str, str],
    grain: Sequence[str] = REVIEW_GRAIN,
    at: datetime | str | None = None,
    out: str | None = None,
    on_error: str = "null",
    fmt: str = "parquet",
    table_name: str = "order_reviews",
) -> Refined:
    """Type reviews and enforce their grain before writing; a review on several orders keeps all rows."""
    audit = audited(bronze, types, table_name, on_error, out is not None)
    require_unique_key(bronze.select(*grain), grain, label=table_name)
    silver = stamp_processed(apply_types(bronze, types), at)
    table, rows = _store(silver, out, fmt)
    return Refined(table, audit, rows)


def category_gate(lookup: DataFrame, key: str = "product_category_name") -> DataFrame:
    """One row (rows, distinct_keys, passed) when the lookup has one row per key; raises otherwise."""
    rows, distinct = require_unique_key(lookup.select(key), [key], label="category lookup")
    return lookup.sparkSession.createDataFrame([(rows, distinct, True)], "rows bigint, distinct_keys bigint, passed boolean")


def english_categories(products: DataFrame, lookup: DataFrame, on: str, english: str) -> DataFrame:
    """Products with the English category after their business columns, NULL where the lookup has none."""
    business = [c for c in products.columns if c not in LINEAGE_COLUMNS]
    lineage = [c for c in products.columns if c in LINEAGE_COLUMNS]
    return lookup_enrich(products, lookup, on, [english]).select(*business, english, *lineage)


def refine_products(
    bronze: DataFrame,
    lookup: DataFrame,
    types: Mapping[str, str],
    on: str = "product_category_name",
    english: str = "product_category_name_english",
    at: datetime | str | None = None,
    out: str | None = None,
    on_error: str = "null",
    fmt: str = "parquet",
    table_name: str = "products",
) -> Refined:
    """Type products, add the English category, fill ``unknown`` and count unknowns.

    The lookup must be unique on its key, else the job raises before writing.
    A NULL category becomes ``unknown`` in both columns; a category missing
    from the lookup keeps its text and gets English ``unknown``. The unknown
    counts are observed during the write instead of by a separate scan.
    """
    category_gate(lookup, on)
    audit = audited(bronze, types, table_name, on_error, out is not None)
    enriched = english_categories(apply_types(bronze, types), lookup, on, english)
    observation = Observation("unknown_categories")
    enriched = enriched.observe(
        observation,
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col(on).isNull()).alias("null_category"),
        F.count_if(F.col(on).isNotNull() & F.col(english).isNull()).alias("untranslated"),
    )
    silver = stamp_processed(fill_defaults(enriched, {on: UNKNOWN, english: UNKNOWN}), at)
    table, rows = _store(silver, out, fmt)
    if rows is None:
        return Refined(table, audit, None, {"unknown": unknown_categories(bronze, lookup, on)})
    counts = observation.get
    spark = bronze.sparkSession
    unknown = spark.createDataFrame(
        [(counts["products"], counts["null_category"], counts["untranslated"], counts["null_category"] + counts["untranslated"])],
        "products bigint, null_category bigint, untranslated bigint, unknown_english bigint",
    )
    return Refined(table, audit, rows, {"unknown": unknown})


def unknown_categories(products: DataFrame, lookup: DataFrame, on: str = "product_category_name") -> DataFrame:
    """One row: products, NULL categories, untranslated categories and their sum, unknown_english."""
    keys = lookup.select(F.col(on).alias("__key")).distinct().withColumn("__known", F.lit(True))
    joined = products.join(keys, products[on] == keys["__key"], "left")
    return joined.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col(on).isNull()).alias("null_category"),
        F.count_if(F.col(on).isNotNull() & F.col("__known").isNull()).alias("untranslated"),
    ).withColumn("unknown_english", F.col("null_category") + F.col("untranslated"))


def refine_locations(
    bronze: DataFrame,
    types: Mapping[str, str],
    key: str = "geolocation_zip_code_prefix",
    mean: Sequence[str] = ("geolocation_lat", "geolocation_lng"),
    mode: Sequence[str] = ("geolocation_city", "geolocation_state"),
    at: datetime | str | None = None,
    out: str | None = None,
    on_error: str = "null",
    fmt: str = "parquet",
    table_name: str = "geolocation",
) -> Refined:
    """Collapse points to one row per typed key: mean coordinates and the modal (city, state) pair.

    The collapsed table is small (one row per key) and is checkpointed, so the
    gate and the write share one computation. The gate counts the keys of the typed source and raises
    if one has no row, which is always the case for a NULL key.
    """
    audit = audited(bronze, types, table_name, on_error, out is not None)
    typed_rows = apply_types(bronze, types)
    checkpoint_root(bronze.sparkSession)
    collapsed = collapse_by_key(typed_rows, key, list(mean), list(mode)).checkpoint()
    require_all_keys(typed_rows, collapsed, key, f"silver {table_name}")
    silver = stamp_processed(collapsed.filter(F.col(key).isNotNull()).select(key, *mean, *mode), at)
    table, rows = _store(silver, out, fmt)
    return Refined(table, audit, rows)


def typed_zip(column: str) -> Column:
    """A zip prefix typed as int, so '1037' and '01037' compare equal."""
    return typed(F.col(column), "int")


__all__ = [
    "GateError",
    "Refined",
    "category_gate",
    "english_categories",
    "materialized",
    "refine_locations",
    "refine_products",
    "refine_reference",
    "refine_reviews",
    "refine_typed",
    "typed_zip",
    "unknown_categories",
]
