"""Landing files to bronze: every source row once, all values as text, plus lineage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.functions import instant
from strata.operators.transform import stamp_ingestion
from strata.sources.files import csv_scan_raw, ndjson_scan_raw
from strata.sources.tables import Lakehouse, table_overwrite
from strata.specs import MARKETPLACE, Dataset

REPORT_SCHEMA = "table_name string, source_file string, source_format string, rows bigint"


@dataclass(frozen=True)
class LandingSource:
    """A landing source: table name, path of its file or folder of part files, and format."""

    table: str
    path: str
    fmt: str

    @property
    def file_name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]


def landing_sources(landing_root: str, dataset: Dataset = MARKETPLACE) -> list[LandingSource]:
    """The sources of ``dataset`` as ``<table>.csv`` or ``<table>.json`` under ``landing_root``."""
    root = landing_root.rstrip("/")
    return [LandingSource(t.name, f"{root}/{t.landing_file}", t.landing_format) for t in dataset.tables.values()]


def read_landing(spark: SparkSession, source: LandingSource, multiline: bool = True) -> DataFrame:
    """A landing source as all-text rows (CSV by its header, NDJSON with columns by name)."""
    if source.fmt == "csv":
        return csv_scan_raw(spark, source.path, multiline=multiline)
    if source.fmt == "json":
        return ndjson_scan_raw(spark, source.path)
    raise ValueError(f"unknown landing format {source.fmt!r}")


def as_bronze(spark: SparkSession, source: LandingSource, at: datetime | str | None, multiline: bool = True) -> DataFrame:
    """A landing source read as text and stamped with its lineage."""
    return stamp_ingestion(read_landing(spark, source, multiline), source.file_name, source.fmt, at)


def ingest_raw(
    spark: SparkSession,
    sources: Sequence[LandingSource],
    lakehouse: Lakehouse,
    at: datetime | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load each source one-to-one into ``bronze_<table>``; report rows written per table.

    All tables of a run share one ingestion instant. Each write replaces its
    table, so a rerun never adds rows; the row count comes from the write
    itself, not from a second scan.
    """
    moment = instant(at)
    report = []
    for source in sources:
        rows = table_overwrite(as_bronze(spark, source, moment, multiline), lakehouse.bronze(source.table), lakehouse.fmt)
        report.append((source.table, source.file_name, source.fmt, rows))
    return spark.createDataFrame(report, REPORT_SCHEMA)
