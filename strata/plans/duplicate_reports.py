"""Grain and duplicate reports over stored raw tables: reviews, order lines and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import row_signature
from strata.operators.duplicates import (
    classify_duplicates,
    conflict_example,
    duplicate_class_totals,
    duplicate_keys,
    duplicate_rows,
    exact_copies,
    repeated_key_rows,
)
from strata.operators.profile import compare_keys
from strata.operators.transform import business_columns
from strata.sources.tables import TableFolder

REVIEW_KEY = ["review_id"]


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return business_columns(TableFolder(root).read(spark, "order_reviews"))


def _review_others(reviews: DataFrame) -> list[str]:
    return [c for c in reviews.columns if c not in REVIEW_KEY]


def review_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """review_id alone against (review_id, order_id) as the grain of reviews, with surplus rows."""
    reviews = TableFolder(root).read(spark, "order_reviews", ["review_id", "order_id"])
    counts = compare_keys(reviews, {"review_ids": ["review_id"], "pairs": ["review_id", "order_id"]})
    return counts.select(
        "rows",
        "distinct_review_ids",
        "distinct_pairs",
        (F.col("rows") - F.col("distinct_review_ids")).alias("review_id_surplus"),
        (F.col("rows") - F.col("distinct_pairs")).alias("pair_surplus"),
    )


def review_duplicate_ties(spark: SparkSession, root: str) -> DataFrame:
    """Each repeated review_id as 'exact' copies or 'conflict', by its other business columns."""
    reviews = _reviews(spark, root)
    return classify_duplicates(repeated_key_rows(reviews, REVIEW_KEY), REVIEW_KEY, _review_others(reviews))


def review_duplicate_class_totals(spark: SparkSession, root: str) -> DataFrame:
    """How many repeated review_ids are exact copies and how many conflict, and the rows they cover."""
    return duplicate_class_totals(review_duplicate_ties(spark, root)).withColumnRenamed("keys", "review_ids")


def review_row_signature(spark: SparkSession, root: str) -> DataFrame:
    """review_id and a readable NULL-aware signature of the row's other business columns."""
    reviews = _reviews(spark, root)
    return reviews.select("review_id", row_signature(_review_others(reviews)).alias("row_signature"))


def review_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every review row whose review_id occurs on more than one row."""
    return duplicate_rows(_reviews(spark, root), REVIEW_KEY)


def review_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """review_id values on more than one row, with their row counts."""
    return duplicate_keys(TableFolder(root).read(spark, "order_reviews", REVIEW_KEY), REVIEW_KEY)


def review_conflict_example(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the smallest review_id whose repeated rows disagree."""
    reviews = _reviews(spark, root)
    return conflict_example(repeated_key_rows(reviews, REVIEW_KEY), REVIEW_KEY, _review_others(reviews))


def geolocation_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per zip text on several rows: rows, distinct points, surplus copies and the class."""
    points = TableFolder(root).read(spark, "geolocation")
    key = ["geolocation_zip_code_prefix"]
    others = [c for c in points.columns if c not in key]
    return classify_duplicates(points, key, others, copies_column=True)


def order_items_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Order lines delivered more than once with identical content, with their number of copies."""
    return exact_copies(TableFolder(root).read(spark, "order_items"))


# Reference queries in DuckDB SQL over the stored tables; tests compare each report with its query.

_REVIEW_OTHERS = "order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp"

REVIEW_GRAIN_CHECK_SQL = """
SELECT count(*)::BIGINT AS rows,
       count(DISTINCT row(review_id))::BIGINT AS distinct_review_ids,
       count(DISTINCT row(review_id, order_id))::BIGINT AS distinct_pairs,
       (count(*) - count(DISTINCT row(review_id)))::BIGINT AS review_id_surplus,
       (count(*) - count(DISTINCT row(review_id, order_id)))::BIGINT AS pair_surplus
FROM order_reviews
"""

REVIEW_DUPLICATE_TIES_SQL = f"""
SELECT review_id, count(*)::BIGINT AS rows, count(DISTINCT row({_REVIEW_OTHERS}))::BIGINT AS variants,
       CASE WHEN count(DISTINCT row({_REVIEW_OTHERS})) = 1 THEN 'exact' ELSE 'conflict' END AS class
FROM order_reviews GROUP BY review_id HAVING count(*) > 1
"""

REVIEW_DUPLICATE_CLASS_TOTALS_SQL = f"""
SELECT c.class, count(t.class)::BIGINT, coalesce(sum(t.rows), 0)::BIGINT
FROM (VALUES ('exact'), ('conflict')) c(class) LEFT JOIN ({REVIEW_DUPLICATE_TIES_SQL}) t ON t.class = c.class GROUP BY c.class
"""

REVIEW_ROW_SIGNATURE_SQL = "SELECT review_id, " + " || '||' || ".join(
    f"coalesce({c}, '<<NULL>>')" for c in _REVIEW_OTHERS.split(", ")
) + " AS row_signature FROM order_reviews"

REVIEW_DUPLICATE_ROWS_SQL = """
SELECT r.* FROM order_reviews r
WHERE r.review_id IN (SELECT review_id FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1)
"""

REVIEW_DUPLICATE_IDS_SQL = """
SELECT review_id, count(*)::BIGINT AS count FROM order_reviews GROUP BY review_id HAVING count(*) > 1
"""

REVIEW_CONFLICT_EXAMPLE_SQL = f"""
SELECT r.* FROM order_reviews r
WHERE r.review_id = (SELECT min(review_id) FROM (
    SELECT review_id FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id
    HAVING count(*) > 1 AND count(DISTINCT row({_REVIEW_OTHERS})) > 1))
"""

GEOLOCATION_DUPLICATE_CLASSES_SQL = """
SELECT geolocation_zip_code_prefix, count(*)::BIGINT AS rows,
       count(DISTINCT row(geolocation_lat, geolocation_lng, geolocation_city, geolocation_state))::BIGINT AS variants,
       (count(*) - count(DISTINCT row(geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)))::BIGINT AS copies,
       CASE WHEN count(DISTINCT row(geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)) = 1
            THEN 'exact' ELSE 'conflict' END AS class
FROM geolocation GROUP BY geolocation_zip_code_prefix HAVING count(*) > 1
"""

ORDER_ITEMS_EXACT_COPIES_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, count(*)::BIGINT AS copies
FROM order_items GROUP BY ALL HAVING count(*) > 1
"""
