"""Merging into monthly folders. The orders are made up for the tests."""

from __future__ import annotations

import os

import pytest

from strata.operators.gates import GateError
from strata.operators.merge import merge_by_month, write_by_month
from strata.sources.tables import table_folders, table_scan, table_versions


def orders(spark, rows):
    times = spark.createDataFrame([(*r, 1) if len(r) == 3 else r for r in rows], "k string, v int, at string, stamp int")
    return times.selectExpr("k", "v", "cast(at as timestamp) at", "stamp")


def stored_rows(spark, path):
    return sorted(((r["k"], r["v"], str(r["at"])[:10]) for r in table_scan(spark, path).collect()), key=str)


def merge(batch, path):
    return merge_by_month(batch, path, ["k"], "at", stamps=["stamp"])


def files(spark, path):
    return {os.path.join(f, n) for f in table_folders(spark, path) for n in os.listdir(f.removeprefix("file:")) if n.endswith(".parquet")}


def test_only_changed_months_are_written(spark, tmp_dir):
    path = f"{tmp_dir}/orders"
    first = [("a", 1, "2020-01-05"), ("b", 1, "2020-02-05"), ("c", 1, "2020-03-05"), ("d", 1, None), (None, 1, "2020-01-31")]
    assert write_by_month(orders(spark, first), path, "at") == 5
    before, reader = files(spark, path), table_scan(spark, path)
    batch = orders(spark, [("a", 1, "2020-01-05", 2), ("b", 2, "2020-02-05"), ("e", 1, "2020-04-01"), (None, 1, "2020-01-31")])
    assert merge(batch, path) == 2
    after = files(spark, path)
    kept = {f for f in before if "_month=2020-02" not in f}
    assert len(kept) == 3 and kept < after and not (before - kept) & after
    assert stored_rows(spark, path) == sorted(
        [("a", 1, "2020-01-05"), ("b", 2, "2020-02-05"), ("c", 1, "2020-03-05"), ("d", 1, "None"), ("e", 1, "2020-04-01"), (None, 1, "2020-01-31")],
        key=str,
    )
    assert reader.count() == 5 and reader.filter("k = 'b'").first()["v"] == 1
    versions = table_versions(spark, path)
    assert merge(batch, path) == 0 and table_versions(spark, path) == versions


def test_a_row_moves_to_another_month_and_leaves_none_behind(spark, tmp_dir):
    path = f"{tmp_dir}/orders"
    write_by_month(orders(spark, [("a", 1, "2020-01-05"), ("b", 1, "2020-02-05")]), path, "at")
    assert merge(orders(spark, [("a", 1, "2020-02-09")]), path) == 1
    assert stored_rows(spark, path) == [("a", 1, "2020-02-09"), ("b", 1, "2020-02-05")]
    assert merge(orders(spark, [("a", 1, None), ("b", 1, None)]), path) == 2
    assert stored_rows(spark, path) == [("a", 1, "None"), ("b", 1, "None")]


def test_repeated_keys_and_empty_tables(spark, tmp_dir):
    path = f"{tmp_dir}/orders"
    assert write_by_month(orders(spark, [("a", 1, None)]).limit(0), path, "at") == 0
    assert table_scan(spark, path).columns == ["k", "v", "at", "stamp"] and table_scan(spark, path).count() == 0
    with pytest.raises(GateError):
        merge(orders(spark, [("a", 1, None), ("a", 2, None)]), path)
    assert len(table_versions(spark, path)) == 1
    assert merge(orders(spark, [("a", 1, None)]), path) == 1
    assert merge(orders(spark, [("b", 1, None)]).limit(0), path) == 0
    assert stored_rows(spark, path) == [("a", 1, "None")]
