"""Connected components of a large graph, by alternating large-star and small-star rounds.

The algorithm is that of Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014). Edges are kept once as (hi, lo) with hi > lo. With
m(u) the smallest of u and its smaller neighbours:

- large-star turns every edge (v, u) into (v, m(u));
- small-star links every node u with smaller neighbours, and each of those
  neighbours, to m(u).

Both steps are an aggregate and a join, with no per-node lists, so a
high-degree node is handled by partial aggregation and adaptive skew joins
rather than by one task holding all its edges. The rounds converge to stars
whose centres are the smallest node of each component, in O(log^2 n) rounds.
Each round is checkpointed to the session's checkpoint folder to cut lineage.
The steps of a small graph run in a few tasks each, however many shuffle
partitions the session has: most of them would be empty, but each costs files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import checkpoint_root

#: Edges up to which a graph is held in SMALL_PARTITIONS partitions.
SMALL = 1_000_000
SMALL_PARTITIONS = 8


def _gathered(df: DataFrame, small: bool) -> DataFrame:
    return df.coalesce(SMALL_PARTITIONS) if small else df


def _smallest_lower_neighbour(edges: DataFrame, small: bool) -> DataFrame:
    return _gathered(edges.groupBy("hi").agg(F.min("lo").alias("m")), small)


def _large_star(edges: DataFrame, small: bool) -> DataFrame:
    m = _smallest_lower_neighbour(edges, small).withColumnRenamed("hi", "node")
    joined = edges.join(m, edges["lo"] == m["node"], "left")
    moved = joined.select(edges["hi"], F.coalesce(m["m"], edges["lo"]).alias("lo"))
    return _gathered(_gathered(moved, small).distinct(), small)


def _small_star(edges: DataFrame, small: bool) -> DataFrame:
    m = _smallest_lower_neighbour(edges, small)
    moved = edges.join(m, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).filter(F.col("hi") != F.col("lo"))
    centre = m.select("hi", F.col("m").alias("lo"))
    return _gathered(_gathered(moved.unionByName(centre), small).distinct(), small)


def _same_edges(a: DataFrame, b: DataFrame, small: bool) -> bool:
    # Both sides are distinct sets: equal counts and no edge of one missing from the other.
    if a.count() != b.count():
        return False
    return _gathered(a.join(b, ["hi", "lo"], "left_anti"), small).isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Map each node on an edge to the smallest node of its component: columns node, component.

    ``src`` and ``dst`` must share a comparable type; self-loops and repeated
    edges are ignored. Nodes that appear on no edge are not in the result.
    """
    checkpoint_root(edges.sparkSession)
    current = (
        edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
        .filter(F.col("hi") != F.col("lo"))
        .distinct()
        .checkpoint()
    )
    small = current.count() <= SMALL
    current = _gathered(current, small)
    while True:
        following = _small_star(_large_star(current, small), small).checkpoint()
        if _same_edges(following, current, small):
            break
        current = following
    # All edges are stars now, so no centre is also a leaf.
    roots = _gathered(current.select(F.col("lo").alias("node")).distinct(), small).withColumn("component", F.col("node"))
    leaves = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return leaves.unionByName(roots)
