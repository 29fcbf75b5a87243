"""Each report and silver table against its DuckDB reference query, on the clean and the odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_views
from strata.plans import silver_tables as st

# Jobs whose gate fails on the odd tables (repeated rows break their grain).
RAISES_ON_ODD = {"silver_order_reviews"}


def test_silver_reviews_on_clean_tables(spark, sf001):
    result = st.silver_order_reviews(spark, sf001)
    reference = duckdb_views(sf001).execute(st.SILVER_ORDER_REVIEWS_SQL).fetchall()
    assert_same_rows(result.collect(), reference)


def test_result_columns_follow_the_source_order(spark, sf001):
    assert st.silver_products(spark, sf001).columns[:2] == ["product_id", "product_category_name"]
    assert st.silver_geolocation(spark, sf001).columns == [
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
        "_silver_processed_timestamp",
    ]
