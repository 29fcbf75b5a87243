"""Operators on small inputs built here, including NULL keys, ties and repeated rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.functions import row_signature
from strata.operators import (
    GateError,
    classify_duplicates,
    collapse_by_key,
    conflict_example,
    counts_by_frequency,
    counts_by_value,
    duplicate_keys,
    duplicate_rows,
    exact_copies,
    fill_defaults,
    group_mean,
    group_mode,
    key_duplicates,
    lookup_enrich,
    null_profile,
    orphan_report,
    require_unique_key,
    stamp_ingestion,
    table_summary,
    uncovered_keys,
    uncovered_rows,
    upsert,
)
from strata.operators.gates import require_all_keys
from strata.plans.silver import refine_locations, refine_products
from strata.specs import ForeignKey


def test_distinct_keys_count_null_as_a_value(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (None, "b")], "k int, v string")
    report = key_duplicates({"t": df}, {"t": ["k", "v"]}).first()
    assert (report["rows"], report["distinct_keys"], report["surplus"]) == (4, 3, 1)


def test_orphans_count_null_children(spark):
    child = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (None, "b"), (2, "c")], "k int, v string")
    parent = spark.createDataFrame([(1,)], "k int")
    row = orphan_report({"c": child, "p": parent}, [ForeignKey("c", "k", "p", "k")]).first()
    assert (row["orphan_rows"], row["null_keys"]) == (3, 2)


def test_uncovered_keys_and_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "z int")
    dim = spark.createDataFrame([(1,), (1,)], "z int")
    assert sorted(r[0] is None for r in uncovered_keys(df, "z", dim, "z").collect()) == [False, True]
    row = uncovered_rows(df, "z", dim, "z").first()
    assert tuple(row) == (5, 3, 2, 2)


def test_mode_breaks_ties_on_values_nulls_last(spark):
    df = spark.createDataFrame([(1, "b", "x"), (1, "a", "y"), (2, None, "x"), (2, "z", "x")], "zip int, city string, state string")
    rows = {r["zip"]: (r["city"], r["state"], r["n"]) for r in group_mode(df, ["zip"], ["city", "state"], "n").collect()}
    assert rows == {1: ("a", "y", 1), 2: ("z", "x", 1)}


def test_collapse_matches_mean_and_mode(spark):
    rows = [(1, 1.0, "a"), (1, 3.0, "a"), (1, None, "b"), (2, 5.0, "c"), (None, 7.0, "d")]
    df = spark.createDataFrame(rows, "zip int, lat double, city string")
    collapsed = {r["zip"]: (r["lat"], r["city"]) for r in collapse_by_key(df, "zip", ["lat"], ["city"]).collect()}
    means = {r["zip"]: r["lat"] for r in group_mean(df, ["zip"], ["lat"]).collect()}
    assert collapsed == {1: (2.0, "a"), 2: (5.0, "c"), None: (7.0, "d")}
    assert {k: v[0] for k, v in collapsed.items()} == means


def test_location_gate_names_a_null_key(spark):
    df = spark.createDataFrame([("1", "0", "0", "a", "x"), (None, "0", "0", "b", "x")], "z string, lat string, lng string, city string, state string")
    with pytest.raises(GateError, match="NULL"):
        refine_locations(df, {"z": "int", "lat": "double", "lng": "double"}, key="z", mean=["lat", "lng"], mode=["city", "state"])


def test_products_enrichment_and_lookup_gate(spark):
    products = spark.createDataFrame([("p1", "toys"), ("p2", "rare"), ("p3", None), ("p4", "")], "product_id string, product_category_name string")
    lookup = spark.createDataFrame([("toys", "Toys")], "product_category_name string, product_category_name_english string")
    result = refine_products(products, lookup, {})
    got = {r["product_id"]: (r["product_category_name"], r["product_category_name_english"]) for r in result.table.collect()}
    assert got == {"p1": ("toys", "Toys"), "p2": ("rare", "unknown"), "p3": ("unknown", "unknown"), "p4": ("", "unknown")}
    assert tuple(result.reports["unknown"].first()) == (4, 1, 2, 3)
    repeated = lookup.unionByName(lookup)
    with pytest.raises(GateError):
        refine_products(products, repeated, {})


def test_lookup_enrich_keeps_unmatched_and_order(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    lookup = spark.createDataFrame([("a", "A")], "k string, name string")
    out = lookup_enrich(df, lookup, "k", ["name"])
    assert out.columns == ["k", "v", "name"]
    assert sorted(out.collect(), key=lambda r: r["v"]) == [("a", 1, "A"), (None, 2, None)]


def test_fill_defaults_keeps_empty_strings(spark):
    df = spark.createDataFrame([(None,), ("",)], "c string")
    assert [r[0] for r in fill_defaults(df, {"c": "unknown"}).collect()] == ["unknown", ""]


def test_signature_collides_but_classes_do_not(spark):
    # Two rows of one key whose values differ but join to the same text.
    df = spark.createDataFrame([("k", "a||", "b"), ("k", "a", "||b")], "id string, x string, y string")
    sigs = {r[0] for r in df.select(row_signature(["x", "y"])).collect()}
    assert sigs == {"a||||b"}
    assert classify_duplicates(df, ["id"], ["x", "y"]).first()["class"] == "conflict"


def test_duplicates_and_conflict_example(spark):
    rows = [("r1", "o1", "5"), ("r1", "o1", "5"), ("r0", "o1", "4"), ("r0", "o2", "4"), ("r2", "o3", "3"), (None, "o4", "1"), (None, "o4", "1")]
    df = spark.createDataFrame(rows, "review_id string, order_id string, score string")
    keys = {r["review_id"]: r["count"] for r in duplicate_keys(df, ["review_id"]).collect()}
    assert keys == {"r1": 2, "r0": 2, None: 2}
    assert duplicate_rows(df, ["review_id"]).count() == 4
    classes = {r["review_id"]: r["class"] for r in classify_duplicates(df, ["review_id"], ["order_id", "score"]).collect()}
    assert classes == {"r1": "exact", "r0": "conflict", None: "exact"}
    example = conflict_example(df, ["review_id"], ["order_id", "score"]).collect()
    assert sorted(r["order_id"] for r in example) == ["o1", "o2"]
    assert exact_copies(df).count() == 2


def test_null_profile_uses_counts_and_survives_empty_tables(spark):
    big = spark.range(20001).select(F.when(F.col("id") == 0, F.lit(None)).otherwise(F.lit("x")).alias("c"))
    empty = spark.createDataFrame([], "c string")
    rows = null_profile({"big": big, "empty": empty}).collect()
    assert [(r["table_name"], r["null_count"], r["null_pct"]) for r in rows] == [("big", 1, 0.0)]
    summary = table_summary({"empty": empty}).collect()
    assert [(r["column_name"], r["rows"]) for r in summary] == [("c", 0)]


def test_distributions_are_whole_and_ordered(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("a",), ("c",)], "s string")
    assert [tuple(r) for r in counts_by_frequency(df, "s").collect()] == [("a", 2), ("b", 2), ("c", 1), (None, 1)]
    assert [tuple(r) for r in counts_by_value(df, "s").collect()] == [(None, 1), ("a", 2), ("b", 2), ("c", 1)]


def test_unique_key_gate(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    with pytest.raises(GateError, match="2 rows but 1 distinct"):
        require_unique_key(df, ["a", "b"])


def test_stamp_ingestion_appends_lineage(spark):
    df = spark.createDataFrame([("x",)], "c string")
    out = stamp_ingestion(df, "f.csv", "csv", "2024-01-01T00:00:00Z")
    assert out.columns == ["c", "_source_file", "_source_format", "_ingestion_timestamp"]
    assert out.select(F.unix_micros("_ingestion_timestamp")).first()[0] == 1704067200_000000


def test_upsert_replaces_inserts_and_rejects_repeats(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    merged = upsert(stored, batch, ["k"])
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 1), ("b", 20), ("c", 30)]
    assert sorted(tuple(r) for r in upsert(merged, batch, ["k"]).collect()) == [("a", 1), ("b", 20), ("c", 30)]
    with pytest.raises(GateError):
        upsert(stored, batch.unionByName(batch), ["k"])


def test_a_lost_key_fails_the_gate(spark):
    source = spark.createDataFrame([(1,), (1,), (2,), (3,)], "zip int")
    require_all_keys(source, source.distinct(), "zip", "zips")
    with pytest.raises(GateError, match="2 rows for 3 distinct zip values"):
        require_all_keys(source, source.distinct().filter("zip != 2"), "zip", "zips")
    with pytest.raises(GateError, match="1 NULL zip key"):
        require_all_keys(source.union(spark.createDataFrame([(None,)], "zip int")), source.distinct(), "zip", "zips")
