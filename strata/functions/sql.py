"""The typing rule written in DuckDB SQL, for the reference queries that check the Spark jobs.

These build SQL text only; they mirror ``strata.functions.typing`` so that a
reference query types values exactly as the jobs do.
"""

from __future__ import annotations

INT_SQL_PATTERN = " *[+-]?[0-9]+ *"
DOUBLE_SQL_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
TIMESTAMP_SQL_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"


def sql_typed(column: str, target: str) -> str:
    """DuckDB expression typing ``column`` (a text column) by the typing rule."""
    if target == "int":
        return f"(CASE WHEN regexp_full_match({column}, '{INT_SQL_PATTERN}') THEN TRY_CAST(trim({column}) AS INTEGER) END)"
    if target == "double":
        return f"(CASE WHEN regexp_full_match({column}, '{DOUBLE_SQL_PATTERN}') THEN TRY_CAST(trim({column}) AS DOUBLE) END)"
    if target == "timestamp":
        return f"(CASE WHEN regexp_full_match({column}, '{TIMESTAMP_SQL_PATTERN}') THEN TRY_CAST({column} AS TIMESTAMP) END)"
    raise ValueError(f"no SQL form for type {target!r}")


def sql_select_typed(columns: list[str], types: dict[str, str]) -> str:
    """A select list that types the columns in ``types`` in place and keeps the others."""
    return ", ".join(f"{sql_typed(c, types[c])} AS {c}" if c in types else c for c in columns)
