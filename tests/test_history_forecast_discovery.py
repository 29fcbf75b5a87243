"""Order history from arriving files, the delivery forecast, discovered references and tables replaced while they are read."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.functions.inference import narrowest_type
from strata.plans import discovery, forecast
from strata.plans.discovery import REFERENCE_TABLES, discover_references, find_dependencies, find_references
from strata.sources.tables import table_overwrite, table_scan, table_versions

# Landing files made up for the test: name, modification time, content.
FILES = [
    ("a.csv", "2020-01-01 00:00:00", "id,status\n1,new\n2,new\n3,\n"),
    ("b.csv", "2020-01-02 00:00:00", "status,id\nnew,1\npaid,2\n,3\n"),
    ("c.csv", "2020-01-03 00:00:00", "id,status\n1,paid\n2,new\n4\n5,new,extra\n"),
    ("d.csv", "2020-01-04 00:00:00", "id,status\n1,paid\n2,new\n"),
    ("e.csv", "2020-01-05 00:00:00", "id,status\n"),
]
VERSIONS = {
    ("1", "new", 1, 3), ("1", "paid", 3, None), ("2", "new", 1, 2), ("2", "paid", 2, 3), ("2", "new", 3, None), ("3", None, 1, None),
}  # fmt: id, status, day from, day to


def test_a_reader_finishes_on_the_version_it_opened(spark, tmp_dir):
    path = f"{tmp_dir}/a table"
    assert table_overwrite(spark.range(10), path) == 10
    reader = table_scan(spark, path)
    table_overwrite(table_scan(spark, path).filter("id < 3"), path)
    assert reader.count() == 10 and table_scan(spark, path).count() == 3
    assert len(table_versions(spark, path)) == 2


def test_nulls_do_not_change_the_inferred_type(spark):
    rows = [("1", None, "2020-01-01 10:00:00", None), (None, "3000000000", None, None), ("-7", "5", "NA", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    assert tuple(df.agg(*[narrowest_type(c) for c in df.columns]).first()) == ("int", "bigint", "string", "string")
    assert df.filter("c IS NULL OR c != 'NA'").agg(narrowest_type("c")).first()[0] == "timestamp"


def _root_with(spark, source, tmp_dir, orders):
    for name in ("order_items", "customers", "sellers"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_dir}/{name}.parquet")
    orders.write.parquet(f"{tmp_dir}/purchase_orders.parquet")
    return tmp_dir


def test_forecast_tells_late_orders_apart_and_ignores_later_times(spark, sf001, tmp_dir):
    orders = spark.read.parquet(f"{sf001}/purchase_orders.parquet")
    scores = {r["order_id"]: r["late_probability"] for r in forecast.late_delivery_forecast(spark, sf001).collect()}
    new = F.col("order_purchase_timestamp") >= "2018-05-01"
    assert len(scores) == orders.filter(new).count() and all(0 <= p <= 1 for p in scores.values())
    known = forecast.orders_at_purchase(spark, sf001).filter(F.col("late").isNotNull()).select("order_id", "late").collect()
    late, punctual = ([scores[r["order_id"]] for r in known if r["order_id"] in scores and r["late"] == kind] for kind in (1, 0))
    pairs = sum((a > b) + (a == b) / 2 for a in late for b in punctual) / (len(late) * len(punctual))
    assert pairs >= 0.75

    changed = {c: F.when(~new, F.col(c)) for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")}
    root = _root_with(spark, sf001, tmp_dir, orders.withColumns(changed).withColumn("order_status", F.when(new, "lost").otherwise(F.col("order_status"))))
    again = {r["order_id"]: r["late_probability"] for r in forecast.late_delivery_forecast(spark, root).collect()}
    assert again == pytest.approx(scores, abs=1e-6)


def test_forecast_without_past_orders(spark, sf0001, tmp_dir):
    orders = spark.read.parquet(f"{sf0001}/purchase_orders.parquet").filter("order_purchase_timestamp >= '2018-05-01'")
    root = _root_with(spark, sf0001, tmp_dir, orders)
    assert {r["late_probability"] for r in forecast.late_delivery_forecast(spark, root).collect()} == {0.5}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_references_agree_with_comparing_all_columns(spark, request, folder):
    root = request.getfixturevalue(folder)
    columns = {}
    for t in REFERENCE_TABLES:
        for name, values in duckdb.sql(f"SELECT * FROM '{root}/{t}.parquet'").fetchnumpy().items():
            held = [v for v in values.tolist() if v is not None]
            if held:
                columns[t, name] = held, set(held)
    expected = set()
    for child, (rows, _) in columns.items():
        for parent, (parent_rows, keys) in columns.items():
            if parent != child and len(keys) == len(parent_rows):
                orphans = sum(v not in keys for v in rows)
                if orphans <= 0.05 * len(rows):
                    expected.add((*child, *parent, len(rows), orphans))
    got = discover_references(spark, root).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 5


def test_references_of_tables_without_values(spark):
    empty = spark.createDataFrame([(None,)], "a string")
    assert find_references({"t": empty, "u": empty.limit(0)}).count() == 0


@pytest.mark.parametrize("table", ["geolocation", "order_payments", "order_reviews"])
def test_dependencies_agree_with_trying_all_sets(spark, odd, table):
    df = spark.read.parquet(f"{odd}/{table}.parquet")
    rows = [r.asDict() for r in df.distinct().collect()]
    expected, determined = [], set()
    for own in (c for size in range(3) for c in combinations(df.columns, size)):
        for other in set(df.columns) - set(own):
            groups = defaultdict(Counter)
            for r in rows:
                groups[tuple(r[c] for c in own)][r[other]] += 1
            repeats, breaking = len(rows) - len(groups), sum(g.total() - max(g.values()) for g in groups.values())
            if repeats and breaking <= 0.05 * repeats and not any((part, other) in determined for n in range(len(own)) for part in combinations(own, n)):
                determined.add((own, other))
                expected.append((",".join(own), other, repeats, breaking))
    assert sorted(find_dependencies(df)) == sorted(expected)


def test_dependencies_of_tables_without_repeats(spark):
    assert find_dependencies(spark.createDataFrame([], "a string, b string")) == []
    assert find_dependencies(spark.createDataFrame([("x", None)], "a string, b string")) == []


def test_dependencies_counted_in_parts_are_the_same_and_read_fewer_rows(spark, monkeypatch):
    rows = [(str(n // 2 if n < 400 else n), str(n % 40), str(n % 40 // 4), str(n * 7919 % 1013), None if n % 9 else "x") for n in range(4000)]
    df = spark.createDataFrame(rows, "nearly_key string, zip string, state string, noise string, mark string")
    whole = find_dependencies(df)
    assert ("zip", "state", 3960, 0) in whole
    monkeypatch.setattr(discovery, "_SMALL_TABLE", 0)
    read = []
    kept_rules = discovery._kept_rules
    monkeypatch.setattr(discovery, "_kept_rules", lambda rows, total, rules, broken: read.append((total, {own for own, _ in rules})) or kept_rules(rows, total, rules, broken))
    assert sorted(find_dependencies(df)) == sorted(whole)
    # Only 400 rows share their nearly_key with another one.
    assert {total for total, sets in read if any("nearly_key" in own for own in sets)} == {400}
