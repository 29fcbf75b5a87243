"""Drift between months: how far a month's amounts lie from those of all months before.

Each month and column is summarised once, by a quantile sketch of bounded size. Sketches can be merged, so a new month is compared with the
stored summaries of earlier ones and never with their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profile import union_all
from strata.plans.gold import month_number, month_text, one_per_key, typed_table
from strata.sources.storage import scratch_path
from strata.sources.tables import table_overwrite, table_scan

#: Size of a sketch. Its shares are within half a percent of the true ones.
SKETCH_SIZE = 1000
#: Steps of one distribution at which it is compared with another.
STEPS = 200
AMOUNTS = {"order_items": ("price", "freight_value"), "order_payments": ("payment_value",)}


def monthly_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every amount of the marketplace with the UTC month in which its order was purchased."""
    moments = one_per_key(typed_table(spark, root, "purchase_orders"), "order_id", "order_purchase_timestamp")
    months = moments.select("order_id", month_text(month_number("order_purchase_timestamp")).alias("month")).filter("order_purchase_timestamp IS NOT NULL")
    amounts = union_all(
        typed_table(spark, root, table, ["order_id", column]).select("order_id", F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("value"))
        for table, columns in AMOUNTS.items()
        for column in columns
    )
    return amounts.filter(F.col("value").isNotNull()).join(months, "order_id")


def summarise_months(amounts: DataFrame) -> DataFrame:
    """One row per table, column and month: ``value_count`` and a ``sketch`` of the values."""
    return amounts.groupBy("table_name", "column_name", "month").agg(
        F.count("value").alias("value_count"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")
    )


def spread(sketch: str) -> Column:
    """STEPS values of a sketch that cut its distribution into equal parts."""
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit((n + 0.5) / STEPS) for n in range(STEPS)]))


def greatest_difference(one: str, other: str) -> Column:
    """The greatest difference, over all amounts, between the shares of two distributions up to that amount, both given by ``spread``."""
    up_to = lambda values, amount: F.size(F.filter(values, lambda v: v <= amount))
    distances = F.transform(F.array_distinct(F.concat(one, other)), lambda x: F.abs(up_to(one, x) - up_to(other, x)))
    return F.array_max(distances) / STEPS


def compare_months(summaries: DataFrame) -> DataFrame:
    """Each month's ``median`` and its ``drift`` from all earlier months together; the first month of a column has no drift."""
    column = ["table_name", "column_name"]
    earlier = summaries.select(*column, F.col("month").alias("earlier"), F.col("sketch").alias("earlier_sketch"))
    before = (
        summaries.join(earlier, column)
        .filter(F.col("earlier") < F.col("month"))
        .groupBy(*column, "month")
        .agg(F.kll_merge_agg_double("earlier_sketch").alias("before"))
    )
    spreads = {"own_spread": spread("sketch"), "earlier_spread": spread("before")}
    return summaries.join(before, [*column, "month"], "left").withColumns(spreads).select(
        *column,
        "month",
        "value_count",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median"),
        F.when(F.col("before").isNotNull(), greatest_difference("own_spread", "earlier_spread")).alias("drift"),
    )


def monthly_value_drift(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store a summary of each month's amounts and compare every month with those before."""
    path = out or scratch_path(spark, "monthly_summaries")
    table_overwrite(summarise_months(monthly_amounts(spark, root)), path)
    return compare_months(table_scan(spark, path))
