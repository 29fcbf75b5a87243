"""Profiling operators: sizes, keys, NULLs, cast audits, ranges, orphans and distributions.

Each report is one aggregate per table (several columns share one pass), and
reports over several tables are unions, so one Spark job computes the whole
report. Reports are small DataFrames with fixed schemas.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.inference import narrowest_type
from strata.functions import cast_fails, exact_key, half_up_percent, type_name, typed
from strata.specs import ForeignKey, LINEAGE_COLUMNS

# Columns per aggregate in wide tables; a single aggregate over thousands of
# columns makes a very large plan.
COLUMN_BATCH = 400


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union of reports with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def _batches(items: Sequence, size: int = COLUMN_BATCH) -> list[Sequence]:
    return [items[i : i + size] for i in range(0, len(items), size)] or [items]


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: position (1-based), column_name, data_type, and the table's rows."""
    parts = []
    for name, df in tables.items():
        layout = [
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(df.schema.fields, start=1)
        ]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), _rows(layout), "rows"
            )
        )
    return union_all(parts).select("table_name", "position", "column_name", "data_type", "rows")


def key_duplicates(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per keyed table: rows, distinct keys (NULL a value) and surplus rows = rows - distinct keys."""
    parts = []
    for name, key in keys.items():
        if not key:
            continue
        parts.append(
            tables[name]
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(exact_key(key)).alias("distinct_keys"),
            )
            .select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                "rows",
                "distinct_keys",
                (F.col("rows") - F.col("distinct_keys")).alias("surplus"),
            )
        )
    return union_all(parts)


def compare_keys(df: DataFrame, candidates: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row: rows and the distinct count of each candidate key (named ``distinct_<name>``)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(exact_key(cols)).alias(f"distinct_{n}") for n, cols in candidates.items()],
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, null_count and rows, zeros included."""
    parts = []
    for batch in _batches(df.columns):
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(batch)],
        )
        parts.append(
            counts.select(
                F.lit(table_name).alias("table_name"),
                _rows(
                    [
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"n{i}").alias("null_count"),
                            F.col("rows").alias("rows"),
                        )
                        for i, c in enumerate(batch)
                    ]
                ),
            )
        )
    return union_all(parts)


def null_profile(tables: Mapping[str, DataFrame], only_nonzero: bool = True) -> DataFrame:
    """NULL count and exact half-up percentage per table and column, most NULLs first.

    Columns are listed when their count is above zero (not their rounded
    percentage), so one NULL in 20,001 rows shows as 0.0. An empty table lists
    nothing and raises nothing.
    """
    counts = union_all(null_counts(df, name) for name, df in tables.items())
    if only_nonzero:
        counts = counts.filter(F.col("null_count") > 0)
    return counts.select(
        "table_name",
        "column_name",
        "null_count",
        "rows",
        half_up_percent("null_count", "rows").alias("null_pct"),
    ).orderBy(F.desc("null_count"), "table_name", "column_name")


def cast_audit(df: DataFrame, types: Mapping[str, str], table_name: str) -> DataFrame:
    """Per cast column: NULLs before and after typing, the increase and whether it is above zero.

    One aggregate per table. The audit reports and never stops a job.
    """
    items = list(types.items())
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"b{i}") for i, (c, _) in enumerate(items)],
        *[F.count_if(typed(F.col(c), t).isNull()).alias(f"a{i}") for i, (c, t) in enumerate(items)],
    )
    report = counts.select(
        _rows(
            [
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit(type_name(t)).alias("target_type"),
                    F.col(f"b{i}").alias("nulls_before"),
                    F.col(f"a{i}").alias("nulls_after"),
                )
                for i, (c, t) in enumerate(items)
            ]
        )
    )
    new = F.col("nulls_after") - F.col("nulls_before")
    return report.withColumns({"new_nulls": new, "flagged": new > 0})


def failed_cast_counts(df: DataFrame, types: Mapping[str, str]) -> dict[str, int]:
    """Failed casts per column, computed in one aggregate and returned to the caller."""
    items = list(types.items())
    if not items:
        return {}
    row = df.agg(*[F.count_if(cast_fails(c, t)).alias(f"f{i}") for i, (c, t) in enumerate(items)]).first()
    return {c: int(row[f"f{i}"]) for i, (c, _) in enumerate(items)}


def cast_failures(df: DataFrame, types: Mapping[str, str], table_name: str) -> DataFrame:
    """Distinct non-NULL raw values that fail their cast, per column, with their row counts.

    The table is read once; failing values are rare, so they are filtered
    before the shuffle that counts them.
    """
    candidates = df.select(
        _rows(
            [
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(type_name(t)).alias("target_type"),
                    F.col(c).cast("string").alias("raw_value"),
                    cast_fails(c, t).alias("failed"),
                )
                for c, t in types.items()
            ]
        )
    )
    return (
        candidates.filter("failed")
        .groupBy("column_name", "raw_value", "target_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "raw_value", "target_type", "rows")
    )


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``min_<c>`` and ``max_<c>`` of each column, ignoring NULLs."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def column_extents(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """One row per column: min_value, max_value (NULLs ignored) and nulls."""
    counts = df.agg(
        *[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)],
        *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)],
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    return counts.select(
        _rows(
            [
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(f"lo{i}").alias("min_value"),
                    F.col(f"hi{i}").alias("max_value"),
                    F.col(f"n{i}").alias("nulls"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row with the number of rows where each named predicate is true (NULL does not count)."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def temporal_violations(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Rows where ``later`` is strictly before ``earlier``; equal or NULL times are not violations."""
    return df.filter(F.col(later) < F.col(earlier))


def timeline_violations(df: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row per (rule, later, earlier): the rows where ``later < earlier``, zeros listed."""
    counts = count_where(df, {f"r{i}": F.col(later) < F.col(earlier) for i, (_, later, earlier) in enumerate(rules)})
    return counts.select(
        _rows(
            [
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(later).alias("later_column"),
                    F.lit(earlier).alias("earlier_column"),
                    F.col(f"r{i}").alias("violations"),
                )
                for i, (rule, later, earlier) in enumerate(rules)
            ]
        )
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    # Map-side partial aggregation collapses hot values before any shuffle.
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def orphan_report(tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Per reference: child rows whose value equals no parent value, and how many of them are NULL.

    Child values are counted with map-side partial aggregation before they meet the
    parent. The left join with a flag keeps that order; the optimizer would move an anti-join below the count.
    """
    parts = []
    for fk in foreign_keys:
        child = _value_counts(tables[fk.child], fk.child_column)
        parent = tables[fk.parent].select(F.col(fk.parent_column).alias("value")).distinct().withColumn("covered", F.lit(True))
        orphans = (
            child.join(parent, child["value"] == parent["value"], "left")
            .filter(F.col("covered").isNull())
            .select(child["value"], "n")
        )
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            ).select(
                F.lit(fk.child).alias("child_table"),
                F.lit(fk.child_column).alias("child_column"),
                F.lit(fk.parent).alias("parent_table"),
                F.lit(fk.parent_column).alias("parent_column"),
                F.col("orphan_rows").cast("long"),
                F.col("null_keys").cast("long"),
            )
        )
    return union_all(parts)


def uncovered_keys(df: DataFrame, key: Column | str, dim: DataFrame, dim_key: Column | str) -> DataFrame:
    """Distinct values of ``key`` (NULL one of them, always uncovered) equal to no ``dim_key`` value."""
    k = F.col(key) if isinstance(key, str) else key
    d = F.col(dim_key) if isinstance(dim_key, str) else dim_key
    values = df.select(k.alias("value")).distinct()
    known = dim.select(d.alias("value"))
    return values.join(known, values["value"] == known["value"], "left_anti")


def uncovered_rows(df: DataFrame, key: Column | str, dim: DataFrame, dim_key: Column | str) -> DataFrame:
    """One row: rows, orphan_rows (key equal to no dim value), null_keys and uncovered distinct values."""
    k = F.col(key) if isinstance(key, str) else key
    d = F.col(dim_key) if isinstance(dim_key, str) else dim_key
    values = df.groupBy(k.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = dim.select(d.alias("value")).distinct().withColumn("covered", F.lit(True))
    joined = values.join(known, values["value"] == known["value"], "left").select(
        values["value"], "n", F.coalesce("covered", F.lit(False)).alias("covered")
    )
    orphan = ~F.col("covered")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(orphan & F.col("value").isNull(), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("null_keys"),
        F.count_if(orphan).alias("uncovered_zips"),
    )


def counts_by_frequency(df: DataFrame, column: str) -> DataFrame:
    """The whole value distribution of ``column``, most frequent first, ties by value, NULL last."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last(column))
    )


def counts_by_value(df: DataFrame, column: str) -> DataFrame:
    """The whole value distribution of ``column`` in ascending value order, NULL first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(F.asc_nulls_first(column))


def value_distributions(columns: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Full distributions as text: one row per (table, column, value), NULL one value."""
    return union_all(
        df.groupBy(F.col(c).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "count")
        for t, df, c in columns
    )


def lineage_preview(df: DataFrame, n: int = 2) -> DataFrame:
    """The lineage columns of the first ``n`` rows in lineage order, a deterministic peek at provenance."""
    cols = list(LINEAGE_COLUMNS)
    return df.select(*cols).orderBy(*cols).limit(n)


def schema_rows(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), column_name and data_type in simple form."""
    spark = df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def inferred_types(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of an all-text read: table_name, column_name, inferred_type; one aggregate for the table."""
    kinds = df.agg(*[narrowest_type(c).alias(c) for c in df.columns])
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("inferred_type")) for c in df.columns])
    return kinds.select(F.lit(table_name).alias("table_name"), F.inline(each))
