"""Where a zip prefix is and what its city is called, both safe from a minority of wrong rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.centres import geometric_medians
from strata.operators.spellings import with_spelling_class
from strata.plans.geo_reports import PLACE, POINT, ZIP, typed_points

CITY, STATE = PLACE


def robust_centres(spark: SparkSession, root: str) -> DataFrame:
    """Per typed zip: the place with the smallest mean distance to its points, in degrees, and that distance.

    Unlike the mean of silver geolocation, it stays where most points are when a few lie far away.
    """
    return geometric_medians(typed_points(spark, root), ZIP, *POINT)


def city_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Per typed zip: the city that most rows name, with all its spellings voting together."""
    return name_cities(typed_points(spark, root))


def name_cities(points: DataFrame) -> DataFrame:
    """Per zip of ``points``: the most frequent text of the city with most rows, its state, spellings and rows.

    Texts of one state that differ by accents, case, spaces or one character are one city, also through others. A NULL city is a
    city of its own, with 0 spellings. Ties go to the smallest city text, then state, NULL last.
    """
    counts = points.groupBy(ZIP, STATE, CITY).agg(F.count(F.lit(1)).alias("rows"))
    places = (
        with_spelling_class(counts, [ZIP, STATE], CITY, "place")
        .groupBy(ZIP, STATE, "place")
        .agg(
            F.min_by(CITY, F.struct(-F.col("rows"), F.col(CITY).isNull(), F.col(CITY))).alias(CITY),
            F.count(CITY).alias("spellings"),
            F.sum("rows").alias("place_rows"),
        )
    )
    first = F.struct(-F.col("place_rows"), F.col(CITY).isNull(), F.col(CITY), F.col(STATE).isNull(), F.col(STATE))
    top = places.groupBy(ZIP).agg(
        F.min_by(F.struct(CITY, STATE, "spellings", "place_rows"), first).alias("top"), F.sum("place_rows").alias("zip_rows")
    )
    return top.select(ZIP, "top.*", "zip_rows")
