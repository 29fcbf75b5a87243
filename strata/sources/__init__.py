"""Readers and writers for landing files and stored tables."""

from strata.sources.files import (
    csv_scan_inferred,
    csv_scan_raw,
    csv_to_ndjson,
    ndjson_scan_raw,
    text_schema,
    write_csv,
    write_ndjson,
)
from strata.sources.storage import checkpoint_root, path_exists, scratch_path
from strata.sources.tables import Lakehouse, TableFolder, observed_write, table_overwrite, table_scan

__all__ = [
    "Lakehouse",
    "TableFolder",
    "checkpoint_root",
    "csv_scan_inferred",
    "csv_scan_raw",
    "csv_to_ndjson",
    "ndjson_scan_raw",
    "observed_write",
    "path_exists",
    "scratch_path",
    "table_overwrite",
    "table_scan",
    "text_schema",
    "write_csv",
    "write_ndjson",
]
