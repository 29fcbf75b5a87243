"""strata: typed, checked and profiled marketplace tables on Spark.

The package turns landing files into all-text *bronze* tables with lineage,
refines them into typed *silver* tables behind audits and gates, and profiles
data quality. Every operator is a ``DataFrame -> DataFrame`` function built
from Spark built-ins; reports are DataFrames.

Subpackages:

- ``functions``: column expressions (the typing rule, signatures, percentages).
- ``sources``: file and table readers and writers.
- ``operators``: transforms, profiles, duplicate checks, gates, sketches,
  key discovery, connected components and merges.
- ``plans``: the table jobs and reports over a folder of stored tables.
- ``streaming``: the Structured Streaming versions of ingestion and refinement.
"""

from strata.specs import MARKETPLACE, DEFAULT_RUN_INSTANT

__all__ = ["MARKETPLACE", "DEFAULT_RUN_INSTANT"]
