"""Sketches, grain search and connected components against brute-force answers on small inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from strata.operators import approx_key_duplicates, approx_uncovered, connected_components, heavy_hitters, minimal_keys
from strata.plans import scale_reports


def test_heavy_hitters_list_every_heavy_value_exactly(spark):
    rng = random.Random(5)
    values = ["hot"] * 3000 + ["warm"] * 150 + [None] * 120 + [f"v{rng.randrange(4000)}" for _ in range(6730)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "c string").repartition(7)
    got = {r["value"]: r["est_rows"] for r in heavy_hitters(df, "c", 0.01, 0.001).collect()}
    truth = Counter(values)
    heavy = {v: n for v, n in truth.items() if n >= 100}
    assert got == heavy


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(50000).select((F.col("id") % 20011).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    row = approx_key_duplicates(df, "t", ["a", "b"]).first()
    assert abs(row["approx_distinct_keys"] - 20011) <= 0.05 * 20011
    assert row["rows"] == 50000


def test_approx_uncovered_counts_null_once(spark):
    df = spark.createDataFrame([(i,) for i in range(30)] + [(None,), (None,)], "z int")
    dim = spark.createDataFrame([(i,) for i in range(0, 30, 3)], "z int")
    assert approx_uncovered(df, F.col("z"), dim, F.col("z")).first()[0] == 21


def _brute_minimal(rows, columns, limit=3):
    n = len(rows)
    found = []
    for size in range(1, limit + 1):
        for combo in combinations(range(len(columns)), size):
            if any(set(f) <= set(combo) for f in found):
                continue
            if len({tuple(r[i] for i in combo) for r in rows}) == n:
                found.append(combo)
    return sorted(tuple(columns[i] for i in c) for c in found)


def test_minimal_keys_match_brute_force(spark):
    rng = random.Random(3)
    columns = ["a", "b", "c", "d", "e"]
    rows = [tuple(rng.choice(["x", "y", None]) if j < 3 else str(rng.randrange(4)) for j in range(5)) for _ in range(40)]
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert sorted(minimal_keys(df, 3)) == _brute_minimal(rows, columns)
    assert minimal_keys(df.unionByName(df.limit(1)), 3) == []


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"n{rng.randrange(300):03d}", f"n{rng.randrange(300):03d}") for _ in range(260)]
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    all_edges = edges + chain
    df = spark.createDataFrame(all_edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = {n: c for n, c in _brute_components([e for e in all_edges if e[0] != e[1]]).items()}
    assert got == want


def test_small_graphs_take_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    tracker = spark.sparkContext.statusTracker()
    chain = spark.range(40).selectExpr("id AS src", "id + 1 AS dst")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("small-graph", "components of a chain")
        found = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    stages = {s for job in tracker.getJobIdsForGroup("small-graph") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert found == dict.fromkeys(range(41), 0)
    assert 0 < tasks < 1500


def test_review_components_on_odd_tables(spark, odd):
    reviews = spark.read.parquet(f"{odd}/order_reviews.parquet").select("review_id", "order_id").collect()
    edges = [("0" + r["order_id"], "1" + r["review_id"]) for r in reviews if r["order_id"] and r["review_id"]]
    comp = _brute_components(edges)
    got = {r["order_id"]: (r["component"], r["orders"], r["reviews"]) for r in scale_reports.review_order_components(spark, odd).collect()}
    sizes = Counter(comp.values())
    orders_in = Counter(c for n, c in comp.items() if n.startswith("0"))
    for r in reviews:
        if r["order_id"] is None:
            continue
        node = "0" + r["order_id"]
        root = comp.get(node, node)
        expected_orders = orders_in.get(root, 1)
        expected_reviews = sizes.get(root, 1) - expected_orders if node in comp else 0
        assert got[r["order_id"]] == (root[1:], expected_orders, expected_reviews)
