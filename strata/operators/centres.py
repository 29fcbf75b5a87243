"""Robust centres: the geometric median of each group of points, found by repeated aggregates.

The geometric median has the smallest mean distance to a group's points, so a few far-off points can't move it. Every
round measures a few places per group in one aggregate over the distinct points, keeps the best one and derives the next places from it: a
Weiszfeld step, which always comes closer, a Newton step, which comes closer fast, and the nearest point, as the median is
often one of the points. A group's points never meet in one task, as partial sums meet instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import scratch_path


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _measured(points: DataFrame, places: DataFrame) -> DataFrame:
    """Per place: the summed distance to its group's points, its pull towards them and the curvature there."""
    apart = points.join(places, points["group"].eqNullSafe(places["at_group"])).withColumns(
        {"dx": F.col("x") - F.col("cx"), "dy": F.col("y") - F.col("cy")}
    )
    apart = apart.withColumn("d", F.sqrt(F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")))
    away = F.col("d") > 0
    near = F.when(away, F.col("weight") / F.col("d"))
    cubed = near / (F.col("d") * F.col("d"))
    return apart.groupBy("group", "cx", "cy", "before").agg(
        F.sum("weight").alias("points"),
        F.sum(F.col("weight") * F.col("d")).alias("distance"),
        F.sum(F.when(away, 0).otherwise(F.col("weight"))).alias("here"),
        F.coalesce(F.sum(near * F.col("dx")), F.lit(0.0)).alias("pull_x"),
        F.coalesce(F.sum(near * F.col("dy")), F.lit(0.0)).alias("pull_y"),
        F.sum(near).alias("nearness"),
        F.sum(cubed * F.col("dy") * F.col("dy")).alias("hxx"),
        F.sum(cubed * F.col("dx") * F.col("dx")).alias("hyy"),
        F.sum(-cubed * F.col("dx") * F.col("dy")).alias("hxy"),
        # Both take the same point, as they see the same rows in the same order.
        F.min_by("x", F.when(away, F.col("d"))).alias("near_x"),
        F.min_by("y", F.when(away, F.col("d"))).alias("near_y"),
    )


def _next_places(best: DataFrame) -> DataFrame:
    """Where to look next from the best place of each group."""
    share = F.greatest(F.lit(0.0), 1 - F.col("here") / F.col("pull"))
    det = F.col("hxx") * F.col("hyy") - F.col("hxy") * F.col("hxy")
    px, py = share * F.col("pull_x"), share * F.col("pull_y")

    def place(x, y):
        return F.struct(x.alias("cx"), y.alias("cy"))

    steps = F.array(
        place(F.col("cx") + px / F.col("nearness"), F.col("cy") + py / F.col("nearness")),
        place(
            F.col("cx") + F.try_divide(F.col("hyy") * px - F.col("hxy") * py, det),
            F.col("cy") + F.try_divide(F.col("hxx") * py - F.col("hxy") * px, det),
        ),
        place(F.col("near_x"), F.col("near_y")),
    )
    found = best.select(F.col("group").alias("at_group"), F.col("distance").alias("before"), F.explode(F.array_distinct(steps)).alias("p"))
    return found.select("at_group", "p.cx", "p.cy", "before").filter(F.col("cx").isNotNull() & F.col("cy").isNotNull())


def geometric_medians(rows: DataFrame, key: str, x: str, y: str, tolerance: float = 0.001) -> DataFrame:
    """One row per value of ``key``, NULL being one: key, ``x`` and ``y`` of the centre, points, mean_distance.

    Points are the rows with both coordinates, repeats counted each time. The mean distance is at most ``tolerance`` (a share) above
    the smallest possible: the pull at a place, times twice the mean distance there, bounds what any other place can gain.
    A group without points has 0 points and NULLs. A group with an infinite coordinate keeps its first place, the median of
    each coordinate.
    """
    whole = F.col(x).isNotNull() & F.col(y).isNotNull()
    start = _stored(
        rows.groupBy(F.col(key).alias("group")).agg(
            F.count_if(whole).alias("points"),
            F.percentile_approx(F.when(whole, F.col(x)), 0.5).alias("cx"),
            F.percentile_approx(F.when(whole, F.col(y)), 0.5).alias("cy"),
        ),
        "centres_start",
    )
    points = _stored(
        rows.filter(whole).groupBy(F.col(key).alias("group"), F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias("weight")),
        "centres_points",
    )
    found = start.filter("points = 0").select("group", "cx", "cy", "points", F.lit(None).cast("double").alias("mean_distance"))
    places = start.filter("points > 0").select(F.col("group").alias("at_group"), "cx", "cy", F.lit(None).cast("double").alias("before"))
    previous = None
    while True:
        tried = _measured(points, places)
        if previous is not None:
            tried = tried.unionByName(previous.select(tried.columns))
        columns = [c for c in tried.columns if c != "group"]
        best = tried.groupBy("group").agg(F.min_by(F.struct(*columns), F.struct("distance", "cx", "cy")).alias("b")).select("group", "b.*")
        best = best.withColumn("pull", F.hypot("pull_x", "pull_y"))
        # The place of the round before has no "before" that it improves on, so a group whose new places are no better ends.
        left = (F.col("pull") - F.col("here")) / F.col("points")
        ends = (left <= tolerance / (2 + 2 * tolerance)) | F.isnan(left) | (F.col("before") <= F.col("distance"))
        best = _stored(best.withColumn("ends", F.coalesce(ends, F.lit(False))), "centres_round")
        done = best.filter("ends")
        found = found.unionByName(done.select("group", "cx", "cy", "points", (F.col("distance") / F.col("points")).alias("mean_distance")))
        going = best.filter("not ends")
        if going.isEmpty():
            break
        previous = going.withColumn("before", F.col("distance"))
        places = _next_places(going)
    return found.select(F.col("group").alias(key), F.col("cx").alias(x), F.col("cy").alias(y), "points", "mean_distance")
