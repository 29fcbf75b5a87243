"""Reports for planning at scale: estimated key counts, heavy values, grain search and review graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.operators.keys import minimal_keys_report
from strata.operators.profile import union_all
from strata.operators.sketches import approx_key_duplicates, approx_uncovered, heavy_hitters
from strata.functions import typed
from strata.sources.tables import TableFolder
from strata.specs import MARKETPLACE, SKEW_COLUMNS, Dataset


def approx_distinct_keys(spark: SparkSession, root: str, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """Per table: exact rows, estimated distinct keys (HyperLogLog sketch, about 0.8% standard error) and surplus."""
    folder = TableFolder(root)
    parts = []
    for spec in dataset.tables.values():
        key = list(spec.key) or (["geolocation_zip_code_prefix"] if spec.name == "geolocation" else [])
        if key:
            parts.append(approx_key_duplicates(folder.read(spark, spec.name, key), spec.name, key))
    return union_all(parts)


def hot_keys(spark: SparkSession, root: str, min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values holding at least ``min_share`` of a table's rows in the watched columns, counted exactly."""
    folder = TableFolder(root)
    return union_all(
        heavy_hitters(folder.read(spark, t, [c]), c, min_share, error).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "est_rows", "share"
        )
        for t, c in SKEW_COLUMNS
    )


def approx_uncovered_zips(spark: SparkSession, root: str) -> DataFrame:
    """Per customers and sellers: the estimated number of distinct typed zips with no geolocation."""
    folder = TableFolder(root)
    geo = folder.read(spark, "geolocation", ["geolocation_zip_code_prefix"])
    geo_zip = typed(F.col("geolocation_zip_code_prefix"), "int")
    return union_all(
        approx_uncovered(folder.read(spark, t, [c]), typed(F.col(c), "int"), geo, geo_zip).select(
            F.lit(t).alias("source_table"), "approx_uncovered"
        )
        for t, c in (("customers", "customer_zip_code_prefix"), ("sellers", "seller_zip_code_prefix"))
    )


def discover_minimal_keys(spark: SparkSession, root: str, max_columns: int = 3, dataset: Dataset = MARKETPLACE) -> DataFrame:
    """Every minimal column set of up to ``max_columns`` columns that identifies each table's rows."""
    folder = TableFolder(root)
    return minimal_keys_report({t: folder.read(spark, t) for t in dataset.names}, max_columns)


# Order nodes sort before review nodes, so a component's smallest node is its smallest order.
_ORDER_NODE, _REVIEW_NODE = "0", "1"


def review_order_components(spark: SparkSession, root: str) -> DataFrame:
    """Orders linked through shared reviews: each order's component (its smallest order) and sizes."""
    links = TableFolder(root).read(spark, "order_reviews", ["review_id", "order_id"])
    edges = links.filter(F.col("review_id").isNotNull() & F.col("order_id").isNotNull()).select(
        F.concat(F.lit(_ORDER_NODE), "order_id").alias("src"),
        F.concat(F.lit(_REVIEW_NODE), "review_id").alias("dst"),
    )
    labelled = connected_components(edges)
    orders = links.filter(F.col("order_id").isNotNull()).select(
        F.concat(F.lit(_ORDER_NODE), "order_id").alias("node")
    ).distinct()
    order_labels = orders.join(labelled, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.unionByName(
        order_labels.join(labelled.select("node"), "node", "left_anti")
    ).groupBy("component").agg(
        F.count_if(F.col("node").startswith(_ORDER_NODE)).alias("orders"),
        F.count_if(F.col("node").startswith(_REVIEW_NODE)).alias("reviews"),
    )
    return order_labels.join(sizes, "component").select(
        F.expr("substring(node, 2)").alias("order_id"),
        F.expr("substring(component, 2)").alias("component"),
        "orders",
        "reviews",
    )
