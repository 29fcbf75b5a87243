"""Grain discovery: all minimal column sets that identify a table's rows.

Candidates are checked level by level (one, two, then three columns). A set
that contains a unique set is never a candidate, so each unique set found is
minimal. Each row emits one encoded key per candidate, distinct (table,
candidate, key) triples are counted per candidate, and a candidate is unique
when its count equals the row count. A level does this first for some rows of
each table, where one repeat disproves a candidate for good, and then for all
rows with the few candidates left; both are one Spark job for all tables.
Partial aggregation removes repeated keys before the shuffle, so a hot value
does not skew it. A table with a repeated full row has no unique set, which a
first job checks for every table at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import encoded_key, exact_key
from strata.operators.profile import union_all


# Rows of each table that are searched for a repeat before all rows are.
FIRST_ROWS = 10_000


def _keyed(df: DataFrame, table: int, candidates: list[tuple[str, ...]]) -> DataFrame:
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table"), F.lit(i).alias("candidate"), encoded_key(cols).alias("key")
                    )
                    for i, cols in enumerate(candidates)
                ]
            )
        )
    )


def _without_repeats(
    frames: Mapping[int, DataFrame], rows: Mapping[int, int], candidates: Mapping[int, list[tuple[str, ...]]]
) -> dict[int, list[tuple[str, ...]]]:
    """The candidates of each table that have as many distinct values as the table has rows."""
    if not candidates:
        return {}
    keyed = union_all(_keyed(frames[i], i, c) for i, c in candidates.items())
    counts = keyed.distinct().groupBy("table", "candidate").agg(F.count(F.lit(1)).alias("n")).collect()
    distinct = {(int(r["table"]), int(r["candidate"])): int(r["n"]) for r in counts}
    kept = {i: [c for j, c in enumerate(combos) if distinct.get((i, j), 0) == rows[i]] for i, combos in candidates.items()}
    return {i: combos for i, combos in kept.items() if combos}


def minimal_keys_of_tables(tables: Mapping[str, DataFrame], max_columns: int = 3) -> dict[str, list[tuple[str, ...]]]:
    """All minimal unique column sets of up to ``max_columns`` columns for each table.

    One job checks every table for a repeated full row; then each level looks at
    all tables that still have candidates.
    """
    names = list(tables)
    frames = [tables[n] for n in names]
    stats = union_all(
        df.agg(
            F.lit(i).alias("table"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(exact_key(df.columns)).alias("full"),
        )
        for i, df in enumerate(frames)
    ).collect()
    rows = {int(r["table"]): int(r["rows"]) for r in stats}
    open_tables = {int(r["table"]) for r in stats if r["rows"] == r["full"]}
    first_frames = {i: df.limit(FIRST_ROWS) for i, df in enumerate(frames)}
    first_rows = {i: min(n, FIRST_ROWS) for i, n in rows.items()}
    found: dict[int, list[tuple[str, ...]]] = {i: [] for i in range(len(frames))}
    for size in range(1, max_columns + 1):
        candidates = {
            i: [
                combo
                for combo in combinations(frames[i].columns, size)
                if not any(set(u) <= set(combo) for u in found[i])
            ]
            for i in open_tables
            if size <= len(frames[i].columns)
        }
        candidates = {i: c for i, c in candidates.items() if c}
        if not candidates:
            break
        left = _without_repeats(first_frames, first_rows, candidates)
        for i, combos in _without_repeats(dict(enumerate(frames)), rows, left).items():
            found[i] += combos
    return {names[i]: found[i] for i in range(len(frames))}


def minimal_keys(df: DataFrame, max_columns: int = 3) -> list[tuple[str, ...]]:
    """All minimal unique column sets of up to ``max_columns`` columns, in table column order."""
    return minimal_keys_of_tables({"table": df}, max_columns)["table"]


def minimal_keys_report(tables: Mapping[str, DataFrame], max_columns: int = 3) -> DataFrame:
    """One row per table and minimal unique set: table_name, key_columns (joined by ','), size."""
    spark = next(iter(tables.values())).sparkSession
    found = minimal_keys_of_tables(tables, max_columns)
    rows = [(t, ",".join(k), len(k)) for t, keys in found.items() for k in keys]
    return spark.createDataFrame(rows, "table_name string, key_columns string, size int")
