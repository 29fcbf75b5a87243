"""Approximate counting for planning at scale: distinct keys, heavy values and coverage.

- Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, Apache
  DataSketches), one compact binary buffer per task merged across tasks: no
  shuffle of the keys themselves. Keys are sketched as their exact text
  encoding, so composite keys and NULLs count exactly as distinct values do.
- Heavy values use a Misra-Gries summary per partition (Agarwal et al.,
  "Mergeable Summaries", 2012). With ``k`` counters a summary undercounts any
  value by at most ``n / (k + 1)``, and summaries merge by adding counters, so
  the sum over partitions undercounts by at most ``N / (k + 1)``. Only values
  whose summed counter reaches ``(share - error) * N`` can hold ``share`` of
  the rows, and there are at most ``1 / (share - error)`` of them, so that
  candidate set has a proven size bound and is broadcast to an exact recount.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import encoded_key

# Sketch size: 2^14 buckets give a relative standard error of about 0.8%, so a
# 5% error bound is over six standard errors.
SKETCH_LG_K = 14


def approx_distinct(columns: Sequence[str], lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct combinations of ``columns``, NULL counting as a value."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(encoded_key(columns), lg_k))).cast("long")


def approx_key_duplicates(df: DataFrame, table_name: str, key: Sequence[str], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row: exact rows, estimated distinct keys and estimated surplus rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"), approx_distinct(key, lg_k).alias("approx_distinct_keys")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        "rows",
        "approx_distinct_keys",
        (F.col("rows") - F.col("approx_distinct_keys")).alias("approx_surplus"),
    )


def approx_uncovered(df: DataFrame, key: Column, dim: DataFrame, dim_key: Column, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row: the estimated number of distinct ``key`` values equal to no ``dim_key`` value.

    NULL counts as one uncovered value. The anti-join keeps rows, not distinct
    values, and adaptive execution broadcasts or splits it as the sizes require.
    """
    values = df.select(key.alias("value"))
    known = dim.select(dim_key.alias("value")).distinct()
    uncovered = values.join(known, values["value"] == known["value"], "left_anti")
    return uncovered.agg(approx_distinct(["value"], lg_k).alias("approx_uncovered"))


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType(), True),
        T.StructField("is_null", T.BooleanType(), False),
        T.StructField("counter", T.LongType(), False),
    ]
)


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        nulls = 0
        for batch in batches:
            values = batch["value"]
            missing = values.isna()
            nulls += int(missing.sum())
            counts = values[~missing].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = int(counters.nlargest(capacity + 1).iloc[-1])
                counters = counters[counters > cut] - cut
        out = pd.DataFrame(
            {"value": counters.index.astype(object), "is_null": False, "counter": counters.to_numpy("int64")}
        )
        if nulls:
            out = pd.concat(
                [out, pd.DataFrame({"value": [None], "is_null": [True], "counter": [nulls]})], ignore_index=True
            )
        yield out

    return summarize


def heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Values of ``column`` (as text, NULL a value) on at least ``min_share`` of the rows.

    Returns value, est_rows and share. Counts of the listed values are exact;
    the summary only picks candidates. ``error`` sets the summary size
    (``1 / error`` counters per partition) and must be below ``min_share``.
    """
    if not 0 < error < min_share < 1:
        raise ValueError("need 0 < error < min_share < 1")
    capacity = math.ceil(1 / error)
    text = df.select(F.col(column).cast("string").alias("value"))
    total = text.count()
    if total == 0:
        return text.sparkSession.createDataFrame([], "value string, est_rows bigint, share double")
    summaries = text.mapInPandas(_misra_gries(capacity), _SUMMARY_SCHEMA)
    floor = math.floor((min_share - error) * total)
    candidates = (
        summaries.groupBy("value", "is_null")
        .agg(F.sum("counter").alias("counter"))
        .filter(F.col("counter") >= F.lit(max(floor, 1)))
        .select("value")
    )
    # At most 1 / (min_share - error) candidates by the summary's bound.
    exact = text.join(F.broadcast(candidates), text["value"].eqNullSafe(candidates["value"]), "left_semi")
    return (
        exact.groupBy("value")
        .agg(F.count(F.lit(1)).alias("est_rows"))
        .withColumn("share", F.col("est_rows") / F.lit(float(total)))
        .filter(F.col("est_rows") >= F.lit(math.ceil(min_share * total)))
    )
