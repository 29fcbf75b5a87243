"""Landing readers and writers, overwrites, and jobs that must leave stored tables alone on failure."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.operators import GateError
from strata.plans import ingest_raw, landing_sources, refresh_lakehouse
from strata.plans.silver import refine_reviews
from strata.sources import (
    Lakehouse,
    csv_scan_inferred,
    csv_scan_raw,
    csv_to_ndjson,
    ndjson_scan_raw,
    table_overwrite,
    table_scan,
    write_csv,
    write_ndjson,
)
from strata.specs import MARKETPLACE


def _write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_csv_dialect(spark, tmp_dir):
    text = 'a,b,c\n"x, ""y""\nz",é,""\nshort\n1,2,3,4\n'
    path = _write_text(f"{tmp_dir}/t.csv", text)
    rows = csv_scan_raw(spark, path).collect()
    assert rows[0] == ('x, "y"\nz', "é", None)
    assert rows[1] == ("short", None, None)
    assert rows[2] == ("1", "2", "3")


def test_csv_malformed_records_can_be_kept(spark, tmp_dir):
    path = _write_text(f"{tmp_dir}/t.csv", "a,b\n1,2\nshort\n1,2,3\n")
    rows = csv_scan_raw(spark, path, columns=["a", "b"], keep_malformed=True).collect()
    assert [r["_corrupt_record"] is not None for r in rows] == [False, True, True]


def test_ndjson_keeps_text_and_flags_broken_lines(spark, tmp_dir):
    path = _write_text(f"{tmp_dir}/t.json", '{"n": 1.50, "b": true, "z": null, "o": {"k": 1}}\n{broken\n')
    df = ndjson_scan_raw(spark, path)
    assert df.columns == ["_corrupt_record", "b", "n", "o", "z"]
    first, second = df.collect()
    assert (first["n"], first["b"], first["z"], first["o"]["k"]) == ("1.50", "true", None, "1")
    assert second["_corrupt_record"] == "{broken"


def test_csv_round_trip_and_ndjson_conversion(spark, tmp_dir, odd):
    reviews = spark.read.parquet(f"{odd}/order_reviews.parquet")
    write_csv(reviews.repartition(3), f"{tmp_dir}/r.csv")
    back = csv_scan_raw(spark, f"{tmp_dir}/r.csv")
    assert back.exceptAll(reviews).count() == 0 and reviews.exceptAll(back).count() == 0
    written = csv_to_ndjson(spark, f"{tmp_dir}/r.csv", f"{tmp_dir}/r.json")
    assert written == reviews.count()
    again = ndjson_scan_raw(spark, f"{tmp_dir}/r.json").select(*reviews.columns)
    assert again.exceptAll(reviews).count() == 0 and reviews.exceptAll(again).count() == 0


def test_leading_zeros_survive_conversion(spark, tmp_dir):
    _write_text(f"{tmp_dir}/z.csv", "zip,n\n01037,5\nNA,\n,5.0\n")
    csv_to_ndjson(spark, f"{tmp_dir}/z.csv", f"{tmp_dir}/z.json")
    assert sorted(ndjson_scan_raw(spark, f"{tmp_dir}/z.json").collect(), key=str) == sorted(
        csv_scan_raw(spark, f"{tmp_dir}/z.csv").select("n", "zip").collect(), key=str
    )


@pytest.mark.parametrize("name", ["t", "with space/t"])
def test_overwrite_never_adds_rows_and_survives_failure(spark, tmp_dir, name):
    df = spark.range(10).withColumn("s", F.col("id").cast("string"))
    path = os.path.relpath(f"{tmp_dir}/{name}")
    assert table_overwrite(df, path) == 10
    assert table_overwrite(df, path) == 10
    assert table_scan(spark, path).count() == 10
    assert table_overwrite(table_scan(spark, path).filter("id < 4"), path) == 4
    with pytest.raises(Exception, match="too late"):
        table_overwrite(df.withColumn("s", F.when(F.col("id") == 9, F.raise_error(F.lit("too late"))).otherwise("x")), path)
    assert sorted(r.s for r in table_scan(spark, path).collect()) == list("0123")


def test_types_inferred_from_text(spark, tmp_dir):
    columns = {"i": "01037", "b": "3000000000", "d": "-1.5e3", "t": "2018-01-31 10:20:30"}
    texts = {"n1": "1.5d", "n2": "NaN", "n3": "10:20", "n4": "2018-01", "n5": "2018-01-31 10:20:30+02", "n6": "2018-02-31 10:20:30"}
    write_csv(spark.createDataFrame([{**columns, **texts}]), f"{tmp_dir}/v.csv")
    kinds = dict(csv_scan_inferred(spark, f"{tmp_dir}/v.csv").dtypes)
    assert kinds == {"i": "int", "b": "bigint", "d": "double", "t": "timestamp", **dict.fromkeys(texts, "string")}


def _landing(spark, root, src, tables=None):
    for spec in MARKETPLACE.tables.values():
        df = spark.read.parquet(f"{src}/{spec.name}.parquet")
        if spec.landing_format == "csv":
            write_csv(df, f"{root}/{spec.name}.csv")
        else:
            write_ndjson(df, f"{root}/{spec.name}.json")


def test_bronze_rerun_replaces_tables(spark, tmp_dir, sf0001):
    _landing(spark, f"{tmp_dir}/landing", sf0001)
    lake = Lakehouse(f"{tmp_dir}/lake")
    first = {r["table_name"]: r["rows"] for r in ingest_raw(spark, landing_sources(f"{tmp_dir}/landing"), lake, "2024-01-01T00:00:00Z").collect()}
    second = {r["table_name"]: r["rows"] for r in ingest_raw(spark, landing_sources(f"{tmp_dir}/landing"), lake, "2024-01-01T00:00:00Z").collect()}
    expected = {t: spark.read.parquet(f"{sf0001}/{t}.parquet").count() for t in MARKETPLACE.names}
    assert first == second == expected
    reviews = table_scan(spark, lake.bronze("order_reviews"))
    assert reviews.columns[:7] == sorted(reviews.columns[:7])
    assert {tuple(r) for r in reviews.select("_source_file", "_source_format").distinct().collect()} == {("order_reviews.json", "json")}


def test_failed_gate_leaves_the_stored_table(spark, tmp_dir):
    out = f"{tmp_dir}/silver_reviews"
    good = spark.createDataFrame([("r1", "o1", "5")], "review_id string, order_id string, review_score string")
    refine_reviews(good, {"review_score": "int"}, out=out)
    repeated = good.unionByName(good)
    with pytest.raises(GateError):
        refine_reviews(repeated, {"review_score": "int"}, out=out)
    assert table_scan(spark, out).collect()[0]["review_score"] == 5


def test_refresh_is_repeatable_and_checks_before_writing(spark, tmp_dir, sf0001, odd):
    _landing(spark, f"{tmp_dir}/landing", sf0001)
    report, coverage = refresh_lakehouse(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake", "2024-01-01T00:00:00Z")
    uncovered = sorted(coverage.collect(), key=str)
    rows = {(r["layer"], r["table_name"]): r["rows"] for r in report.collect()}
    assert len(rows) == 18
    lake = Lakehouse(f"{tmp_dir}/lake")
    before = table_scan(spark, lake.silver("purchase_orders")).collect()
    report_again, _ = refresh_lakehouse(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake", "2024-01-01T00:00:00Z")
    assert {(r["layer"], r["table_name"]): r["rows"] for r in report_again.collect()} == rows
    assert sorted(table_scan(spark, lake.silver("purchase_orders")).collect()) == sorted(before)
    assert sorted(table_scan(spark, lake.path("reports", "zip_coverage")).collect(), key=str) == uncovered
    # The odd reviews repeat (review_id, order_id) pairs: the run must stop before any write.
    _landing(spark, f"{tmp_dir}/odd_landing", odd)
    with pytest.raises(GateError):
        refresh_lakehouse(spark, f"{tmp_dir}/odd_landing", f"{tmp_dir}/lake", "2025-01-01T00:00:00Z")
    stamps = table_scan(spark, lake.bronze("purchase_orders")).select(F.unix_micros("_ingestion_timestamp")).distinct().collect()
    assert [r[0] for r in stamps] == [1704067200_000000]
