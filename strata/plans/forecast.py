"""A forecast of late deliveries, learned from past orders and made when an order is placed."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import days_between, one_per_key, typed_table
from strata.sources.storage import scratch_path
from strata.sources.tables import table_overwrite, table_scan

log = logging.getLogger(__name__)

_PLACES = ("customer_state", "seller_state")
_AMOUNTS = ("promised_days", "lines", "sellers", "price", "freight", "seller_late_share")
#: Bounds of the promised delivery times, in days, that get a weight of their own.
_PROMISES = [float("-inf"), *map(float, range(6, 40, 3)), float("inf")]
#: Orders that a seller's late share is drawn towards the mean by, as few orders say little about a seller.
_DOUBT = 30


def orders_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each order with what is known when it is placed, and ``late``, its outcome, which is NULL if unknown."""
    orders = typed_table(spark, root, "purchase_orders").select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        F.coalesce(days_between("order_purchase_timestamp", "order_estimated_delivery_date"), F.lit(0.0)).alias("promised_days"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double").alias("late"),
    )
    lines = typed_table(spark, root, "order_items").distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.count_distinct("seller_id").cast("double").alias("sellers"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.min("seller_id").alias("seller_id"),
    )
    customers = one_per_key(typed_table(spark, root, "customers"), "customer_id", "customer_state")
    sellers = one_per_key(typed_table(spark, root, "sellers"), "seller_id", "seller_state")
    known = orders.join(lines, "order_id", "left").join(customers, "customer_id", "left").join(sellers, "seller_id", "left")
    return known.fillna(0.0, ["lines", "sellers", "price", "freight"]).fillna("unknown", list(_PLACES))


def late_delivery_forecast(spark: SparkSession, root: str, since: str = "2018-05-01", out: str | None = None) -> DataFrame:
    """The probability that each order placed on or after ``since`` (UTC) arrives after its estimated date.

    Learns from the earlier orders whose outcome is known. A later state of a scored order can't change its score. How well late orders are told
    from punctual ones is logged. Without any earlier outcome every probability is 0.5.
    """
    staged = out or scratch_path(spark, "late_delivery_forecast")
    table_overwrite(orders_at_purchase(spark, root), f"{staged}/orders")
    orders = table_scan(spark, f"{staged}/orders")
    start = F.unix_micros("order_purchase_timestamp") >= F.unix_micros(F.lit(f"{since} 00:00:00+00:00").cast("timestamp"))
    past, new = orders.filter(~start & F.col("late").isNotNull()), orders.filter(start)
    mean = past.agg(F.avg("late")).first()[0]
    if mean is None:
        scored = new.withColumn("late_probability", F.lit(0.5))
    else:
        # An order's own outcome must not be among those that its seller is judged by while learning.
        totals = past.groupBy("seller_id").agg(F.sum("late").alias("late_sum"), F.count("late").alias("late_count"))
        share = lambda own, one: (F.coalesce("late_sum", F.lit(0.0)) - own + F.lit(_DOUBT * mean)) / (F.coalesce("late_count", F.lit(0)) - one + _DOUBT)
        judged = lambda rows, own, one: rows.join(totals, "seller_id", "left").withColumn("seller_late_share", share(own, one))
        shares = judged(past, F.when(F.col("seller_id").isNotNull(), F.col("late")).otherwise(0.0), F.when(F.col("seller_id").isNotNull(), 1).otherwise(0))
        # A fitted model holds on to its training run, which can't be sent to tasks; a stored one doesn't.
        model = f"{staged}/model-{uuid.uuid4().hex[:12]}"
        _classifier().fit(shares).save(model)
        scored = PipelineModel.load(model).transform(judged(new, F.lit(0.0), F.lit(0))).withColumn("late_probability", vector_to_array("probability")[1])
    table_overwrite(scored.select("order_id", "late_probability", "late"), f"{staged}/scores")
    scores = table_scan(spark, f"{staged}/scores")
    log.info("late orders score above punctual ones in %s of all pairs", ranking_quality(scores))
    return scores.select("order_id", "late_probability")


def _classifier() -> Pipeline:
    indexed, encoded = [f"{c}_index" for c in _PLACES], [f"{c}_code" for c in _PLACES]
    return Pipeline(
        stages=[
            Bucketizer(splits=_PROMISES, inputCol="promised_days", outputCol="promise"),
            StringIndexer(inputCols=list(_PLACES), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=["promise", *indexed], outputCols=["promise_code", *encoded], handleInvalid="keep"),
            VectorAssembler(inputCols=[*_AMOUNTS, "promise_code", *encoded], outputCol="features"),
            LogisticRegression(labelCol="late", regParam=0.001, maxIter=50),
        ]
    )


def ranking_quality(scores: DataFrame) -> float | None:
    """In what share of all pairs a late order scores above a punctual one, ties counting half; None without both kinds."""
    known = scores.filter(F.col("late").isNotNull())
    if known.select("late").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="late", numBins=0).evaluate(known)
