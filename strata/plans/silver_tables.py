"""Silver tables built from a folder of stored source tables.

Each function takes the session and the folder holding ``<table>.parquet``,
treats each stored table as its bronze form (the table plus its lineage, all
stamped with one run instant), runs the matching silver job and writes the
result under ``out`` (default: a new folder under the session's checkpoint
folder). The stored table is returned.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.sql import sql_select_typed, sql_typed
from strata.operators.profile import null_profile, uncovered_keys, union_all
from strata.operators.transform import apply_types, collapse_by_key, fill_defaults, stamp_ingestion, stamp_processed
from strata.plans.silver import (
    Refined,
    english_categories,
    refine_locations,
    refine_products,
    refine_reference,
    refine_reviews,
    refine_typed,
    typed_zip,
)
from strata.sources.storage import scratch_path
from strata.sources.tables import TableFolder
from strata.specs import DEFAULT_RUN_INSTANT, MARKETPLACE, REVIEW_GRAIN, SOURCE_COLUMNS, UNKNOWN, Dataset


_ZIP = "geolocation_zip_code_prefix"


def stored_as_bronze(
    spark: SparkSession, root: str, table: str, at: datetime | str | None = DEFAULT_RUN_INSTANT, dataset: Dataset = MARKETPLACE
) -> DataFrame:
    """A stored source table with the lineage its landing file would give it."""
    spec = dataset[table]
    return stamp_ingestion(TableFolder(root).read(spark, table), spec.landing_file, spec.landing_format, at)


def _out(spark: SparkSession, out: str | None, table: str) -> str:
    return out or scratch_path(spark, f"silver_{table}")


def refine_stored(
    spark: SparkSession,
    root: str,
    table: str,
    at: datetime | str | None = DEFAULT_RUN_INSTANT,
    out: str | None = None,
    on_error: str = "null",
    write: bool = True,
    dataset: Dataset = MARKETPLACE,
) -> Refined:
    """Run the silver job of ``table`` on its stored source; write it unless ``write`` is False."""
    bronze = stored_as_bronze(spark, root, table, at, dataset)
    target = _out(spark, out, table) if write else None
    types = dataset[table].types
    if table == "order_reviews":
        return refine_reviews(bronze, types, REVIEW_GRAIN, at, target, on_error)
    if table == "products":
        lookup = TableFolder(root).read(spark, "category_translation")
        return refine_products(bronze, lookup, types, at=at, out=target, on_error=on_error)
    if table == "geolocation":
        return refine_locations(bronze, types, at=at, out=target, on_error=on_error)
    if table == "category_translation":
        return refine_reference(bronze, at, target)
    return refine_typed(bronze, table, types, at, target, on_error)


def silver_frame(spark: SparkSession, root: str, table: str, at: datetime | str | None = DEFAULT_RUN_INSTANT) -> DataFrame:
    """The rows that the silver job of ``table`` makes, without its audit, gates and write."""
    rows = apply_types(stored_as_bronze(spark, root, table, at), MARKETPLACE[table].types)
    if table == "products":
        category, english = "product_category_name", "product_category_name_english"
        lookup = TableFolder(root).read(spark, "category_translation")
        rows = fill_defaults(english_categories(rows, lookup, category, english), {category: UNKNOWN, english: UNKNOWN})
    if table == "geolocation":
        zips = collapse_by_key(rows, _ZIP, ["geolocation_lat", "geolocation_lng"], ["geolocation_city", "geolocation_state"])
        rows = zips.filter(F.col(_ZIP).isNotNull()).drop("mode_rows")
    return stamp_processed(rows, at)


def silver_orders(spark: SparkSession, root: str, at=DEFAULT_RUN_INSTANT, out: str | None = None, on_error: str = "null") -> DataFrame:
    """Orders with their five timestamps typed, audited, stamped and written."""
    return refine_stored(spark, root, "purchase_orders", at, out, on_error).table


def silver_order_items(spark: SparkSession, root: str, at=DEFAULT_RUN_INSTANT, out: str | None = None, on_error: str = "null") -> DataFrame:
    """Order lines with sequence, shipping limit, price and freight typed; exact repeats kept."""
    return refine_stored(spark, root, "order_items", at, out, on_error).table


def silver_order_payments(spark: SparkSession, root: str, at=DEFAULT_RUN_INSTANT, out: str | None = None, on_error: str = "null") -> DataFrame:
    """Payments with sequence, installments and value typed."""
    return refine_stored(spark, root, "order_payments", at, out, on_error).table


def silver_customers(spark: SparkSession, root: str, at=DEFAULT_RUN_INSTANT, out: str | None = None, on_error: str = "null") -> DataFrame:
    """Customers with the zip prefix typed as int."""
    return refine_stored(spark, root, "customers", at, out, on_error).table


def silver_sellers(spark: SparkSession, root: str, at=DEFAULT_RUN_INSTANT, out: str | None = None, on_error: str = "null") -> DataFrame:
    """Sellers with the zip prefix typed as int."""
    return refine_stored(spark, root, "sellers", at, out, on_error).table


def silver_category_translation(spark: SparkSession, root: str, at=DEFAULT_RUN_INSTANT, out: str | None = None) -> DataFrame:
    """The category lookup promoted unchanged with its processing stamp."""
    return refine_stored(spark, root, "category_translation", at, out).table


def silver_order_reviews(spark: SparkSession, root: str, at=DEFAULT_RUN_INSTANT, out: str | None = None, on_error: str = "null") -> DataFrame:
    """Reviews typed, checked unique on (review_id, order_id), stamped and written."""
    return refine_stored(spark, root, "order_reviews", at, out, on_error).table


def silver_products(spark: SparkSession, root: str, at=DEFAULT_RUN_INSTANT, out: str | None = None, on_error: str = "null") -> DataFrame:
    """Products typed and enriched with the English category, unknowns filled."""
    return refine_stored(spark, root, "products", at, out, on_error).table


def silver_geolocation(spark: SparkSession, root: str, at=DEFAULT_RUN_INSTANT, out: str | None = None, on_error: str = "null") -> DataFrame:
    """One row per zip prefix: mean point and modal (city, state), gated and written."""
    return refine_stored(spark, root, "geolocation", at, out, on_error).table


def zip_coverage_of(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Distinct typed zips of customers and sellers with no row in the collapsed geolocation table."""
    key = "geolocation_zip_code_prefix"
    return union_all(
        uncovered_keys(df, F.col(col), geolocation, key).select(
            F.lit(name).alias("source_table"), F.col("value").alias("zip_code_prefix")
        )
        for name, df, col in (
            ("customers", customers, "customer_zip_code_prefix"),
            ("sellers", sellers, "seller_zip_code_prefix"),
        )
    )


def zip_coverage(spark: SparkSession, root: str, at=DEFAULT_RUN_INSTANT, out: str | None = None) -> DataFrame:
    """Write silver customers, sellers and geolocation, then list uncovered zips from the stored tables."""
    base = out or scratch_path(spark, "zip_coverage")
    stored = {t: refine_stored(spark, root, t, at, f"{base}/silver_{t}").table for t in ("customers", "sellers", "geolocation")}
    return zip_coverage_of(stored["customers"], stored["sellers"], stored["geolocation"])


def silver_null_profile(spark: SparkSession, root: str, at=DEFAULT_RUN_INSTANT, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """NULL count and percentage per column of the nine silver tables, NULLs from typing included."""
    tables = {t: refine_stored(spark, root, t, at, write=False, dataset=dataset).table for t in dataset.names}
    return null_profile(tables)


__all__ = [
    "refine_stored",
    "silver_category_translation",
    "silver_customers",
    "silver_frame",
    "silver_geolocation",
    "silver_null_profile",
    "silver_order_items",
    "silver_order_payments",
    "silver_order_reviews",
    "silver_orders",
    "silver_products",
    "silver_sellers",
    "stored_as_bronze",
    "typed_zip",
    "zip_coverage",
    "zip_coverage_of",
]


# Reference queries in DuckDB SQL over the stored tables, with the run instant
# fixed at the default; tests compare each silver table with its query.

_AT_SQL = "TIMESTAMP '2024-01-01 00:00:00'"


def _silver_sql(table: str) -> str:
    spec = MARKETPLACE[table]
    return (
        f"SELECT {sql_select_typed(list(SOURCE_COLUMNS[table]), spec.types)}, "
        f"'{spec.landing_file}' AS _source_file, '{spec.landing_format}' AS _source_format, "
        f"{_AT_SQL} AS _ingestion_timestamp, {_AT_SQL} AS _silver_processed_timestamp FROM {table}"
    )


SILVER_ORDERS_SQL = _silver_sql("purchase_orders")
SILVER_ORDER_ITEMS_SQL = _silver_sql("order_items")
SILVER_ORDER_PAYMENTS_SQL = _silver_sql("order_payments")
SILVER_CUSTOMERS_SQL = _silver_sql("customers")
SILVER_SELLERS_SQL = _silver_sql("sellers")
SILVER_CATEGORY_TRANSLATION_SQL = _silver_sql("category_translation")
SILVER_ORDER_REVIEWS_SQL = _silver_sql("order_reviews")

SILVER_PRODUCTS_SQL = (
    "SELECT product_id, coalesce(p.product_category_name, 'unknown') AS product_category_name, "
    + ", ".join(f"{sql_typed(c, 'int')} AS {c}" for c in SOURCE_COLUMNS["products"][2:])
    + ", coalesce(c.product_category_name_english, 'unknown') AS product_category_name_english, "
    f"'products.csv' AS _source_file, 'csv' AS _source_format, {_AT_SQL} AS _ingestion_timestamp, "
    f"{_AT_SQL} AS _silver_processed_timestamp "
    "FROM products p LEFT JOIN category_translation c ON c.product_category_name = p.product_category_name"
)

_TYPED_GEO = (
    f"(SELECT {sql_typed('geolocation_zip_code_prefix', 'int')} AS zip, {sql_typed('geolocation_lat', 'double')} AS lat, "
    f"{sql_typed('geolocation_lng', 'double')} AS lng, geolocation_city AS city, geolocation_state AS state FROM geolocation)"
)

SILVER_GEOLOCATION_SQL = f"""
SELECT m.zip AS geolocation_zip_code_prefix, m.lat AS geolocation_lat, m.lng AS geolocation_lng,
       p.city AS geolocation_city, p.state AS geolocation_state, {_AT_SQL} AS _silver_processed_timestamp
FROM (SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM {_TYPED_GEO} GROUP BY zip) m
JOIN (SELECT zip, city, state, row_number() OVER (
          PARTITION BY zip ORDER BY n DESC, city ASC NULLS LAST, state ASC NULLS LAST) AS rank
      FROM (SELECT zip, city, state, count(*) AS n FROM {_TYPED_GEO} GROUP BY zip, city, state)) p
  ON p.zip = m.zip AND p.rank = 1
"""

ZIP_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS source_table, z AS zip_code_prefix FROM (SELECT {sql_typed(c, 'int')} AS z FROM {t}) s "
    f"WHERE NOT EXISTS (SELECT 1 FROM {_TYPED_GEO} g WHERE g.zip = s.z)"
    for t, c in (("customers", "customer_zip_code_prefix"), ("sellers", "seller_zip_code_prefix"))
)
