"""Data-quality reports over a folder of stored raw tables.

Every function takes the session and a folder holding ``<table>.parquet`` and
returns a report DataFrame; nothing is printed. Values are compared as exact
text unless a report says it types them first, with the silver typing rule.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.gates import require_unique_key
from strata.operators.profile import (
    cast_audit,
    cast_failures,
    column_extents,
    column_ranges,
    counts_by_frequency,
    counts_by_value,
    key_duplicates,
    null_profile,
    orphan_report,
    table_summary,
    temporal_violations,
    timeline_violations,
    union_all,
    value_distributions,
)
from strata.operators.transform import apply_types, lookup_enrich, stamp_ingestion
from strata.plans.silver import category_gate, unknown_categories
from strata.sources.storage import scratch_path
from strata.sources.tables import TableFolder, table_overwrite, table_scan
from strata.functions.sql import sql_typed
from strata.specs import (
    DEFAULT_RUN_INSTANT,
    DISTRIBUTION_COLUMNS,
    MARKETPLACE,
    ORDER_TIMELINE_RULES,
    ORDER_TIMES,
    SOURCE_COLUMNS,
    Dataset,
)

log = logging.getLogger(__name__)


def read_tables(spark: SparkSession, root: str, names=None, dataset: Dataset = MARKETPLACE) -> dict[str, DataFrame]:
    """The stored tables of ``dataset`` (or just ``names``) under ``root``, by name."""
    folder = TableFolder(root)
    return {n: folder.read(spark, n) for n in (names or dataset.names)}


def typed_orders(spark: SparkSession, root: str, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """Orders with their timestamps typed as in silver; malformed text becomes NULL."""
    return apply_types(TableFolder(root).read(spark, "purchase_orders"), dataset["purchase_orders"].types)


def profile_table_summary(spark: SparkSession, root: str, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """Each table's columns, their stored types and the table's row count."""
    return table_summary(read_tables(spark, root, dataset=dataset))


def profile_key_duplicates(spark: SparkSession, root: str, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """Per table with a declared key: rows, distinct keys and surplus rows."""
    tables = read_tables(spark, root, dataset=dataset)
    return key_duplicates(tables, {t.name: t.key for t in dataset.tables.values()})


def profile_null_profile(spark: SparkSession, root: str, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """NULL count and percentage per table and column, listing columns with any NULL."""
    return null_profile(read_tables(spark, root, dataset=dataset))


def profile_orphans(spark: SparkSession, root: str, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """Child rows whose reference matches no parent row, for each declared reference."""
    return orphan_report(read_tables(spark, root, dataset=dataset), dataset.foreign_keys)


def order_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Order status values by frequency, most frequent first, exact text."""
    return counts_by_frequency(TableFolder(root).read(spark, "purchase_orders", ["order_status"]), "order_status")


def order_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest typed value of each of the five order timestamps."""
    return column_ranges(typed_orders(spark, root).select(*ORDER_TIMES), ORDER_TIMES)


def delivered_before_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose typed customer delivery time is strictly before their purchase time."""
    orders = typed_orders(spark, root)
    return temporal_violations(orders, "order_purchase_timestamp", "order_delivered_customer_date").select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date"
    )


def order_timeline_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per lifecycle rule, the orders whose later step is typed as earlier than the step before it."""
    return timeline_violations(typed_orders(spark, root), ORDER_TIMELINE_RULES)


def review_score_distribution(spark: SparkSession, root: str, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """Typed review scores by value, NULL first."""
    reviews = TableFolder(root).read(spark, "order_reviews", ["review_score"])
    return counts_by_value(apply_types(reviews, {"review_score": dataset["order_reviews"].types["review_score"]}), "review_score")


def table_column_ranges(spark: SparkSession, root: str, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """Earliest, latest and NULL count of every typed timestamp column of orders, items and reviews."""
    parts = []
    for name in ("purchase_orders", "order_items", "order_reviews"):
        times = {c: t for c, t in dataset[name].types.items() if t == "timestamp"}
        df = apply_types(TableFolder(root).read(spark, name, list(times)), times)
        parts.append(column_extents(df, list(times), name))
    return union_all(parts)


def value_distributions_report(spark: SparkSession, root: str) -> DataFrame:
    """Full distributions of the low-cardinality text columns, one row per exact value."""
    folder = TableFolder(root)
    return value_distributions((t, folder.read(spark, t, [c]), c) for t, c in DISTRIBUTION_COLUMNS)


def cast_audit_report(spark: SparkSession, root: str, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """For all silver casts: NULLs before and after typing and whether typing added any."""
    folder = TableFolder(root)
    return union_all(
        cast_audit(folder.read(spark, t.name, list(t.types)), t.types, t.name)
        for t in dataset.tables.values()
        if t.types
    )


def cast_failures_by_value(spark: SparkSession, root: str, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """Distinct raw values that fail their silver cast, per table and column, with their rows."""
    folder = TableFolder(root)
    return union_all(
        cast_failures(folder.read(spark, t.name, list(t.types)), t.types, t.name)
        for t in dataset.tables.values()
        if t.types
    )


def product_unknown_count(spark: SparkSession, root: str) -> DataFrame:
    """Products whose English category will be 'unknown': NULL categories plus untranslated ones."""
    folder = TableFolder(root)
    return unknown_categories(
        folder.read(spark, "products", ["product_category_name"]),
        folder.read(spark, "category_translation", ["product_category_name"]),
    )


def untranslated_categories(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL product categories with no lookup entry (exact text), with their product counts."""
    folder = TableFolder(root)
    products = folder.read(spark, "products", ["product_category_name"]).filter(F.col("product_category_name").isNotNull())
    counts = products.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    lookup = folder.read(spark, "category_translation", ["product_category_name"])
    return counts.join(lookup, "product_category_name", "left_anti")


def category_lookup_gate(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct keys of the category lookup; raises when a key repeats."""
    return category_gate(TableFolder(root).read(spark, "category_translation"))


def product_category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Products left-joined to the lookup's English name; unmatched products kept with NULL."""
    folder = TableFolder(root)
    return lookup_enrich(
        folder.read(spark, "products"),
        folder.read(spark, "category_translation"),
        "product_category_name",
        ["product_category_name_english"],
    )


def stamp_customers(
    spark: SparkSession, root: str, at: datetime | str | None = DEFAULT_RUN_INSTANT, dataset: Dataset = MARKETPLACE
) -> DataFrame:
    """Customers with the three lineage columns of their landing file appended."""
    spec = dataset["customers"]
    return stamp_ingestion(TableFolder(root).read(spark, "customers"), spec.landing_file, spec.landing_format, at)


def apply_types_strict(spark: SparkSession, root: str, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """Orders with typed timestamps, only if every non-NULL value casts; raises naming a failing column."""
    orders = TableFolder(root).read(spark, "purchase_orders")
    return apply_types(orders, dataset["purchase_orders"].types, on_error="fail")


def overwrite_twice(spark: SparkSession, root: str, target: str | None = None, table: str = "purchase_orders") -> DataFrame:
    """Write a table to ``target`` twice, each write replacing the last, and read it back.

    Each write's row count is logged. One that differs from the source's raises.
    """
    path = target or scratch_path(spark, f"overwrite_{table}")
    source = TableFolder(root).read(spark, table)
    expected = source.count()
    for _ in range(2):
        rows = table_overwrite(source, path)
        log.info("%s: %d rows written, %d in the source", table, rows, expected)
        if rows != expected:
            raise RuntimeError(f"an overwrite of {table} wrote {rows} of {expected} rows")
    return table_scan(spark, path)


def require_review_grain(spark: SparkSession, root: str) -> tuple[int, int]:
    """(rows, distinct (review_id, order_id) pairs) of stored reviews; raises when a pair repeats."""
    reviews = TableFolder(root).read(spark, "order_reviews", ["review_id", "order_id"])
    return require_unique_key(reviews, ["review_id", "order_id"], label="order_reviews")


# Reference queries in DuckDB SQL over the stored tables, registered as views
# under their table names; tests compare each report with its query.

ORDER_STATUS_DISTRIBUTION_SQL = """
SELECT order_status, count(*)::BIGINT AS count
FROM purchase_orders GROUP BY order_status
ORDER BY count DESC, order_status ASC NULLS LAST
"""

ORDER_DATE_RANGES_SQL = "SELECT " + ", ".join(
    f"min({sql_typed(c, 'timestamp')}) AS min_{c}, max({sql_typed(c, 'timestamp')}) AS max_{c}" for c in ORDER_TIMES
) + " FROM purchase_orders"

DELIVERED_BEFORE_PURCHASE_SQL = f"""
SELECT order_id, purchased AS order_purchase_timestamp, delivered AS order_delivered_customer_date
FROM (SELECT order_id, {sql_typed('order_purchase_timestamp', 'timestamp')} AS purchased,
             {sql_typed('order_delivered_customer_date', 'timestamp')} AS delivered
      FROM purchase_orders)
WHERE delivered < purchased
"""

ORDER_TIMELINE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, '{later}' AS later_column, '{earlier}' AS earlier_column, "
    f"count(*) FILTER (WHERE {sql_typed(later, 'timestamp')} < {sql_typed(earlier, 'timestamp')})::BIGINT AS violations "
    f"FROM purchase_orders"
    for rule, later, earlier in ORDER_TIMELINE_RULES
)

REVIEW_SCORE_DISTRIBUTION_SQL = f"""
SELECT {sql_typed('review_score', 'int')} AS review_score, count(*)::BIGINT AS count
FROM order_reviews GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""

TABLE_COLUMN_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min({sql_typed(c, 'timestamp')}) AS min_value, "
    f"max({sql_typed(c, 'timestamp')}) AS max_value, count(*) FILTER (WHERE {sql_typed(c, 'timestamp')} IS NULL)::BIGINT AS nulls "
    f"FROM {t}"
    for t in ("purchase_orders", "order_items", "order_reviews")
    for c, ty in MARKETPLACE[t].types.items()
    if ty == "timestamp"
)

VALUE_DISTRIBUTIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS count FROM {t} GROUP BY {c}"
    for t, c in DISTRIBUTION_COLUMNS
)

CAST_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS target_type, nulls_before, nulls_after, "
    f"nulls_after - nulls_before AS new_nulls, nulls_after > nulls_before AS flagged FROM ("
    f"SELECT count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls_before, "
    f"count(*) FILTER (WHERE {sql_typed(c, ty)} IS NULL)::BIGINT AS nulls_after FROM {t})"
    for t, c, ty in MARKETPLACE.cast_columns()
)

CAST_FAILURES_BY_VALUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, '{ty}' AS target_type, count(*)::BIGINT AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL AND {sql_typed(c, ty)} IS NULL GROUP BY {c}"
    for t, c, ty in MARKETPLACE.cast_columns()
)

PRODUCT_UNKNOWN_COUNT_SQL = """
SELECT count(*)::BIGINT AS products,
       count(*) FILTER (WHERE p.product_category_name IS NULL)::BIGINT AS null_category,
       count(*) FILTER (WHERE p.product_category_name IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM category_translation c WHERE c.product_category_name = p.product_category_name))::BIGINT AS untranslated,
       (count(*) FILTER (WHERE p.product_category_name IS NULL) + count(*) FILTER (WHERE p.product_category_name IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM category_translation c WHERE c.product_category_name = p.product_category_name)))::BIGINT AS unknown_english
FROM products p
"""

UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, count(*)::BIGINT AS products
FROM products p
WHERE product_category_name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM category_translation c WHERE c.product_category_name = p.product_category_name)
GROUP BY product_category_name
"""

CATEGORY_LOOKUP_GATE_SQL = """
SELECT count(*)::BIGINT AS rows, count(DISTINCT row(product_category_name))::BIGINT AS distinct_keys, true AS passed
FROM category_translation
"""

PRODUCT_CATEGORY_LOOKUP_SQL = """
SELECT p.*, c.product_category_name_english
FROM products p LEFT JOIN category_translation c ON c.product_category_name = p.product_category_name
"""

PROFILE_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, '{','.join(t.key)}' AS key_columns, count(*)::BIGINT AS rows, "
    f"count(DISTINCT row({', '.join(t.key)}))::BIGINT AS distinct_keys, "
    f"(count(*) - count(DISTINCT row({', '.join(t.key)})))::BIGINT AS surplus FROM {t.name}"
    for t in MARKETPLACE.tables.values()
    if t.key
)

PROFILE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS rows, "
    f"CASE WHEN count(*) > 0 THEN ((count(*) FILTER (WHERE {c} IS NULL) * 20000 + count(*)) // (2 * count(*)))::DOUBLE / 100 END AS null_pct "
    f"FROM {t}) WHERE null_count > 0"
    for t, columns in SOURCE_COLUMNS.items()
    for c in columns
)

PROFILE_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{fk.child}' AS child_table, '{fk.child_column}' AS child_column, '{fk.parent}' AS parent_table, "
    f"'{fk.parent_column}' AS parent_column, count(*)::BIGINT AS orphan_rows, "
    f"count(*) FILTER (WHERE ch.{fk.child_column} IS NULL)::BIGINT AS null_keys "
    f"FROM {fk.child} ch WHERE NOT EXISTS (SELECT 1 FROM {fk.parent} pa WHERE pa.{fk.parent_column} = ch.{fk.child_column})"
    for fk in MARKETPLACE.foreign_keys
)

STAMP_INGESTION_SQL = """
SELECT *, 'customers.csv' AS _source_file, 'csv' AS _source_format,
       TIMESTAMP '2024-01-01 00:00:00' AS _ingestion_timestamp
FROM customers
"""

TABLE_OVERWRITE_SQL = "SELECT * FROM purchase_orders"
