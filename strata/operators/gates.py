"""Quality gates: checks that stop a job before it writes a table with the wrong grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import exact_key


class GateError(ValueError):
    """A gate found a table with the wrong grain; nothing was written."""


def key_counts(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """(rows, distinct keys) of ``df``, exact, a NULL in a key counting as a value."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(exact_key(keys)).alias("keys")
    ).first()
    return int(row["rows"]), int(row["keys"])


def require_unique_key(df: DataFrame, keys: Sequence[str], label: str = "table") -> tuple[int, int]:
    """Raise ``GateError`` with both counts unless every row has its own key; never removes rows."""
    rows, distinct = key_counts(df, keys)
    if rows != distinct:
        raise GateError(
            f"{label} is not unique on ({', '.join(keys)}): {rows} rows but {distinct} distinct keys"
        )
    return rows, distinct


def require_key_preservation(distinct_keys: int, result_rows: int, null_keys: int, key: str, label: str) -> None:
    """Raise ``GateError`` unless a per-key result has one row for every distinct source key.

    A NULL key counts as a distinct key but cannot be a row of a keyed table,
    so its presence fails the gate and the message names it.
    """
    if result_rows != distinct_keys:
        reason = f"; {null_keys} NULL {key} key cannot be kept" if null_keys else ""
        raise GateError(
            f"{label}: {result_rows} rows for {distinct_keys} distinct {key} values{reason}"
        )


def require_all_keys(source: DataFrame, result: DataFrame, key: str, label: str) -> None:
    """Raise ``GateError`` unless ``result`` has as many rows with a key as ``source`` has distinct values, each counted on its own side."""
    keys = source.select(key).distinct().agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col(key).isNull()).alias("nulls")).first()
    rows = result.filter(F.col(key).isNotNull()).count()
    require_key_preservation(int(keys["keys"]), rows, int(keys["nulls"]), key, label)
