"""Refresh the whole lakehouse: landing files to bronze, then every silver table in dependency order.

The landing files are parsed once, into staged bronze tables. All gates and
strict-mode audits run on those, so a run that fails a check stops with that error and leaves every
table stored by an earlier run as it was. Then the staged tables are published as bronze, then silver is written: the category lookup before products, customers and sellers before the
zip coverage report, which reads the stored silver tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import instant, typed
from strata.operators.gates import GateError, require_unique_key
from strata.plans.bronze import ingest_raw, landing_sources
from strata.plans.silver import (
    audited,
    category_gate,
    refine_locations,
    refine_products,
    refine_reference,
    refine_reviews,
    refine_typed,
)
from strata.plans.silver_tables import zip_coverage_of
from strata.sources.tables import Lakehouse, publish, staging_folder, table_overwrite, table_scan
from strata.specs import MARKETPLACE, REVIEW_GRAIN, Dataset

REPORT_SCHEMA = "layer string, table_name string, rows bigint"

# Silver jobs in dependency order: the lookup before products.
SILVER_ORDER = (
    "category_translation",
    "purchase_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "sellers",
    "products",
    "geolocation",
)


def preflight(read: dict[str, DataFrame], dataset: Dataset, on_error: str) -> None:
    """Run every gate and, in strict mode, every cast audit on the staged bronze tables; raise on the first failure."""
    if on_error == "fail":
        for name, df in read.items():
            audited(df, dataset[name].types, name, on_error)
    category_gate(read["category_translation"])
    require_unique_key(read["order_reviews"].select(*REVIEW_GRAIN), REVIEW_GRAIN, label="order_reviews")
    zip_col = "geolocation_zip_code_prefix"
    nulls = read["geolocation"].agg(F.count_if(typed(F.col(zip_col), "int").isNull()).alias("n")).first()["n"]
    if nulls:
        raise GateError(f"silver geolocation: {nulls} rows have a NULL {zip_col} key, which cannot be kept")


def refresh_lakehouse(
    spark: SparkSession,
    landing_root: str,
    lakehouse_root: str,
    at: datetime | str | None = None,
    on_error: str = "null",
    dataset: Dataset = MARKETPLACE,
    fmt: str = "parquet",
) -> tuple[DataFrame, DataFrame]:
    """Refresh bronze and silver from ``landing_root``; return (rows per written table, uncovered zips).

    The uncovered zips are stored as the ``reports_zip_coverage`` table of the lakehouse.
    """
    moment = instant(at)
    lake = Lakehouse(lakehouse_root, fmt)
    sources = {s.table: s for s in landing_sources(landing_root, dataset)}
    with staging_folder(spark, lakehouse_root) as folder:
        staged = Lakehouse(folder)
        ingested = ingest_raw(spark, list(sources.values()), staged, moment).collect()
        preflight({name: staged.read(spark, "bronze", name) for name in sources}, dataset, on_error)
        for name in sources:
            if fmt == "parquet":
                publish(spark, staged.bronze(name), lake.bronze(name))
            else:
                table_overwrite(staged.read(spark, "bronze", name), lake.bronze(name), fmt)
    report = [("bronze", r["table_name"], r["rows"]) for r in ingested]
    bronze = {name: table_scan(spark, lake.bronze(name), fmt=fmt) for name in sources}
    stored: dict[str, DataFrame] = {}
    for name in SILVER_ORDER:
        types = dataset[name].types
        out = lake.silver(name)
        if name == "category_translation":
            result = refine_reference(bronze[name], moment, out, fmt)
        elif name == "order_reviews":
            result = refine_reviews(bronze[name], types, REVIEW_GRAIN, moment, out, on_error, fmt)
        elif name == "products":
            lookup = stored["category_translation"].select("product_category_name", "product_category_name_english")
            result = refine_products(bronze[name], lookup, types, at=moment, out=out, on_error=on_error, fmt=fmt)
        elif name == "geolocation":
            result = refine_locations(bronze[name], types, at=moment, out=out, on_error=on_error, fmt=fmt)
        else:
            result = refine_typed(bronze[name], name, types, moment, out, on_error, fmt)
        stored[name] = result.table
        report.append(("silver", name, result.rows))
    coverage_path = lake.path("reports", "zip_coverage")
    table_overwrite(zip_coverage_of(stored["customers"], stored["sellers"], stored["geolocation"]), coverage_path, fmt)
    return spark.createDataFrame(report, REPORT_SCHEMA), table_scan(spark, coverage_path, fmt=fmt)
