"""Reports that hold one source against another: payments, reviews, places, and silver tables against their sources."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import typed
from strata.functions.sql import sql_typed
from strata.operators.gates import GateError
from strata.operators.profile import union_all
from strata.operators.transform import apply_types
from strata.plans.geo_reports import ZIP, zip_modal_city_state
from strata.plans.silver_tables import silver_frame, stored_as_bronze
from strata.sources.storage import scratch_path
from strata.sources.tables import TableFolder, publish, table_overwrite, table_scan
from strata.specs import DEFAULT_RUN_INSTANT, MARKETPLACE, REVIEW_GRAIN

log = logging.getLogger(__name__)

_EXACT = "decimal(30,10)"


def exact_amount(column: str) -> Column:
    """A text amount as an exact decimal; text that is no number by the typing rule counts as 0."""
    number = F.when(typed(F.col(column), "double").isNotNull(), F.trim(column).try_cast(_EXACT))
    return F.coalesce(number, F.lit(0).cast(_EXACT))


def payment_item_differences(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose settled payments differ from their lines' price plus freight by more than a cent."""
    folder = TableFolder(root)
    lines = (
        folder.read(spark, "order_items")
        .withColumn("amount", exact_amount("price") + exact_amount("freight_value"))
        .groupBy("order_id", "order_item_id")
        .agg(F.min("amount").alias("due"))
        .select("order_id", F.lit(1).alias("items"), "due", F.lit(0).alias("payments"), F.lit(0).cast(_EXACT).alias("paid"))
    )
    payments = folder.read(spark, "payment_settlements").select(
        "order_id", F.lit(0).alias("items"), F.lit(0).cast(_EXACT).alias("due"), F.lit(1).alias("payments"), exact_amount("payment_value").alias("paid")
    )
    totals = lines.unionByName(payments).groupBy("order_id").agg(*[F.sum(c).alias(c) for c in ("items", "due", "payments", "paid")])
    difference = F.col("paid") - F.col("due")
    money = lambda c, name: c.cast("decimal(18,2)").alias(name)
    return totals.filter(F.abs(difference) > F.lit("0.01").cast("decimal(3,2)")).select(
        "order_id", "items", money(F.col("due"), "items_total"), "payments", money(F.col("paid"), "payments_total"), money(difference, "difference")
    )


def answer_delays(spark: SparkSession, root: str) -> DataFrame:
    """How many whole hours reviews wait for their answer, per source and score."""
    columns = ["review_score", "review_creation_date", "review_answer_timestamp"]
    parts = []
    for table in ("order_reviews", "partner_reviews"):
        rows = apply_types(TableFolder(root).read(spark, table, columns), MARKETPLACE["order_reviews"].types)
        waited = F.unix_micros("review_answer_timestamp") - F.unix_micros("review_creation_date")
        hours = F.floor(waited / F.lit(3_600e6)).cast("long")
        parts.append(rows.select(F.lit(table).alias("source_table"), "review_score", hours.alias("delay_hours")))
    counts = union_all(parts).groupBy("source_table", "review_score", "delay_hours").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.withColumn("before_creation", F.coalesce(F.col("delay_hours") < 0, F.lit(False)))


def seller_places(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with a city and the modal city of their zip, to compare them."""
    sellers = TableFolder(root).read(spark, "sellers", ["seller_id", "seller_zip_code_prefix", "seller_city"])
    zips = zip_modal_city_state(spark, root).select(F.col(ZIP).alias("zip_code_prefix"), "geolocation_city")
    return (
        sellers.withColumn("zip_code_prefix", typed(F.col("seller_zip_code_prefix"), "int"))
        .join(zips, "zip_code_prefix")
        .filter(F.col("seller_city").isNotNull() & F.col("geolocation_city").isNotNull())
        .select("seller_id", "zip_code_prefix", "seller_city", "geolocation_city")
    )


def seller_city_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Sellers whose city is a different text than the modal city of their zip.

    Logs how many sellers could be compared and how many of them disagree.
    """
    path = scratch_path(spark, "seller_places")
    compared = table_overwrite(seller_places(spark, root), path)
    conflicts = table_scan(spark, path).filter(F.col("seller_city") != F.col("geolocation_city"))
    log.info("%d sellers compared with the city of their zip, %d disagree", compared, conflicts.count())
    return conflicts


def compare_with_source(source: DataFrame, silver: DataFrame, keys: list[str], name: str, per_key: bool = False) -> DataFrame:
    """One row: rows and distinct keys of both tables, and the keys that only one of them has.

    Each side is counted by key on its own before they meet. ``per_key`` tables have one silver row per source key.
    """
    none = F.lit(0).cast("long")
    own = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("source"), none.alias("silver"))
    other = silver.groupBy(*keys).agg(none.alias("source"), F.count(F.lit(1)).alias("silver"))
    both = own.unionByName(other).groupBy(*keys).agg(F.sum("source").alias("source"), F.sum("silver").alias("silver"))
    counts = both.agg(
        F.coalesce(F.sum("source"), none).alias("source_rows"),
        F.coalesce(F.sum("silver"), none).alias("silver_rows"),
        F.count_if(F.col("source") > 0).alias("source_keys"),
        F.count_if(F.col("silver") > 0).alias("silver_keys"),
        F.count_if(F.col("silver") == 0).alias("lost_keys"),
        F.count_if(F.col("source") == 0).alias("new_keys"),
    )
    kept = F.col("silver_rows") == F.col("source_keys" if per_key else "source_rows")
    return counts.select(F.lit(name).alias("table_name"), "*", ((F.col("lost_keys") == 0) & (F.col("new_keys") == 0) & kept).alias("passed"))


def publish_reconciled(spark: SparkSession, root: str, out: str | None = None, at=DEFAULT_RUN_INSTANT) -> DataFrame:
    """Build all silver tables aside, compare each with its source, and publish them to ``out`` only if all pass.

    Returns the comparison. Raises ``GateError`` naming each table that lost or gained rows, with nothing published.
    """
    staged, target = scratch_path(spark, "silver_staged"), out or scratch_path(spark, "silver")
    reports = []
    for name, spec in MARKETPLACE.tables.items():
        table_overwrite(silver_frame(spark, root, name, at), f"{staged}/{name}")
        keys = list({"order_reviews": REVIEW_GRAIN, "geolocation": (ZIP,)}.get(name, spec.key))
        source = apply_types(stored_as_bronze(spark, root, name, at).select(*keys), {c: t for c, t in spec.types.items() if c in keys})
        reports.append(compare_with_source(source, table_scan(spark, f"{staged}/{name}", keys), keys, name, name == "geolocation"))
    report = union_all(reports)
    rows = report.collect()
    failed = [
        f"{r.table_name} ({r.source_rows} source rows with {r.source_keys} keys, {r.silver_rows} silver rows with {r.silver_keys} keys)"
        for r in rows
        if not r.passed
    ]
    if failed:
        raise GateError(f"silver differs from its source: {', '.join(failed)}; nothing was published")
    for name in MARKETPLACE.names:
        publish(spark, f"{staged}/{name}", f"{target}/{name}")
    return spark.createDataFrame(rows, report.schema)


# Reference queries in DuckDB SQL over the stored tables; tests compare each report with its query.


def _amount_sql(column: str) -> str:
    return f"coalesce(CASE WHEN {sql_typed(column, 'double')} IS NOT NULL THEN TRY_CAST({column} AS DECIMAL(30, 10)) END, 0)"


PAYMENT_ITEM_DIFFERENCES_SQL = f"""
WITH lines AS (SELECT order_id, order_item_id, min({_amount_sql('price')} + {_amount_sql('freight_value')}) AS due FROM order_items GROUP BY ALL),
due AS (SELECT order_id, count(*) AS items, sum(due) AS due FROM lines GROUP BY order_id),
paid AS (SELECT order_id, count(*) AS payments, sum({_amount_sql('payment_value')}) AS paid FROM payment_settlements GROUP BY order_id)
SELECT order_id, coalesce(items, 0), coalesce(due, 0)::DECIMAL(18, 2), coalesce(payments, 0), coalesce(paid, 0)::DECIMAL(18, 2),
       (coalesce(paid, 0) - coalesce(due, 0))::DECIMAL(18, 2)
FROM due FULL JOIN paid USING (order_id) WHERE abs(coalesce(paid, 0) - coalesce(due, 0)) > 0.01
"""

ANSWER_DELAYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}', score, floor(s / 3600)::BIGINT AS hours, count(*), coalesce(hours < 0, FALSE)
FROM (SELECT {sql_typed('review_score', 'int')} AS score,
             epoch({sql_typed('review_answer_timestamp', 'timestamp')}) - epoch({sql_typed('review_creation_date', 'timestamp')}) AS s FROM {t})
GROUP BY ALL"""
    for t in ("order_reviews", "partner_reviews")
)

SELLER_CITY_CONFLICTS_SQL = """
WITH counted AS (SELECT geolocation_zip_code_prefix::INT AS zip, geolocation_city AS city, geolocation_state AS state, count(*) AS n FROM geolocation GROUP BY ALL),
modal AS (SELECT zip, city FROM counted QUALIFY row_number() OVER (PARTITION BY zip ORDER BY n DESC, city NULLS LAST, state NULLS LAST) = 1)
SELECT seller_id, zip, seller_city, city FROM sellers JOIN modal ON zip = seller_zip_code_prefix::INT WHERE seller_city <> city
"""
