"""Table jobs and reports: bronze ingestion, silver refinement, full refresh and data-quality reports."""

from strata.plans.bronze import LandingSource, as_bronze, ingest_raw, landing_sources, read_landing
from strata.plans.refresh import refresh_lakehouse
from strata.plans.silver import (
    Refined,
    refine_locations,
    refine_products,
    refine_reference,
    refine_reviews,
    refine_typed,
)

__all__ = [
    "LandingSource",
    "Refined",
    "as_bronze",
    "ingest_raw",
    "landing_sources",
    "read_landing",
    "refine_locations",
    "refine_products",
    "refine_reference",
    "refine_reviews",
    "refine_typed",
    "refresh_lakehouse",
]
