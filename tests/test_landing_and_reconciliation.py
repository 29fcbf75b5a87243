"""Corrupt landing records, publication after reconciliation, and class totals, with values written by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.operators.duplicates import duplicate_class_totals
from strata.operators.gates import GateError
from strata.plans.reconciliation import compare_with_source, publish_reconciled
from strata.sources.tables import table_overwrite, table_scan

# Made up for the test: quoted commas, quotes and a line break, a short record twice and a long one.
SELLERS = (
    "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
    's1,01037,"lages, sc",SC\n'
    's2,,"d""oeste\nnorte",SP\n'
    "s3,1\n"
    ",2,x,\n"
    "s3,1\n"
    's4,3,"a,b",RJ,more'
)


def test_lost_new_and_repeated_keys_are_counted(spark):
    source = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    silver = spark.createDataFrame([(1,), (3,), (None,)], "k int")
    assert tuple(compare_with_source(source, silver, ["k"], "t").first()) == ("t", 4, 3, 3, 3, 1, 1, False)
    assert compare_with_source(source, source, ["k"], "t").first()["passed"]
    assert compare_with_source(source, source.distinct(), ["k"], "t", per_key=True).first()["passed"]


def test_a_table_that_gains_rows_stops_the_publication(spark, sf0001, tmp_dir):
    root, out = f"{tmp_dir}/source", f"{tmp_dir}/out"
    for name in os.listdir(sf0001):
        if name.endswith(".parquet"):
            os.makedirs(root, exist_ok=True)
            os.symlink(f"{sf0001}/{name}", f"{root}/{name}")
    assert all(r["passed"] for r in publish_reconciled(spark, root, out).collect())
    before = table_scan(spark, f"{out}/products").count()
    lookup = spark.read.parquet(f"{sf0001}/category_translation.parquet")
    os.unlink(f"{root}/category_translation.parquet")
    lookup.union(lookup).write.parquet(f"{root}/category_translation.parquet")
    with pytest.raises(GateError, match="products"):
        publish_reconciled(spark, root, out)
    assert table_scan(spark, f"{out}/products").count() == before
    assert table_scan(spark, f"{out}/category_translation").count() == lookup.count()


def test_class_totals_list_both_classes(spark):
    classified = spark.createDataFrame([("a", 2, "exact"), ("b", 3, "exact")], "k string, rows bigint, class string")
    assert {tuple(r) for r in duplicate_class_totals(classified).collect()} == {("exact", 2, 5), ("conflict", 0, 0)}
    assert {tuple(r) for r in duplicate_class_totals(classified.limit(0)).collect()} == {("exact", 0, 0), ("conflict", 0, 0)}


def test_a_table_replaced_from_itself_survives_a_failed_write(spark, tmp_dir):
    path = f"{tmp_dir}/a table"
    table_overwrite(spark.range(100), path)
    table_overwrite(table_scan(spark, path).withColumn("id", F.col("id") + 1), path)
    failing = F.when(F.col("id") == 100, F.raise_error(F.lit("stop")).cast("long")).otherwise(0)
    with pytest.raises(Exception, match="stop"):
        table_overwrite(table_scan(spark, path).repartition(4).withColumn("id", failing), path)
    assert table_scan(spark, path).agg(F.count("id"), F.min("id"), F.max("id")).first() == (100, 1, 100)
    assert os.listdir(tmp_dir) == ["a table"]
