"""DataFrame -> DataFrame operators: transforms, profiles, duplicates, gates and sketches."""

from strata.operators.components import connected_components
from strata.operators.duplicates import (
    classify_duplicates,
    conflict_example,
    duplicate_class_totals,
    duplicate_keys,
    duplicate_rows,
    exact_copies,
)
from strata.operators.gates import GateError, key_counts, require_key_preservation, require_unique_key
from strata.operators.keys import minimal_keys, minimal_keys_of_tables, minimal_keys_report
from strata.operators.merge import merge_into, upsert
from strata.operators.profile import (
    cast_audit,
    cast_failures,
    column_extents,
    column_ranges,
    compare_keys,
    count_where,
    counts_by_frequency,
    counts_by_value,
    failed_cast_counts,
    inferred_types,
    key_duplicates,
    lineage_preview,
    null_counts,
    null_profile,
    orphan_report,
    schema_rows,
    table_summary,
    temporal_violations,
    timeline_violations,
    uncovered_keys,
    uncovered_rows,
    union_all,
    value_distributions,
)
from strata.operators.sketches import approx_distinct, approx_key_duplicates, approx_uncovered, heavy_hitters
from strata.operators.transform import (
    apply_types,
    business_columns,
    collapse_by_key,
    fill_defaults,
    group_mean,
    group_mode,
    lookup_enrich,
    stamp_ingestion,
    stamp_processed,
)

__all__ = [name for name in dir() if not name.startswith("_")]
