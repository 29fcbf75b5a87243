"""References between tables and dependencies between columns that nobody declared, found in the values themselves."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profile import union_all
from strata.plans.profiling import read_tables
from strata.sources.storage import scratch_path
from strata.sources.tables import table_overwrite, table_scan
from strata.specs import MARKETPLACE

REFERENCE_TABLES = (*MARKETPLACE.names, "payment_settlements", "partner_reviews")


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How many rows hold each value, as exact text, for every column of every table."""
    cells = union_all(
        df.select(F.lit(name).alias("table"), F.explode(F.create_map(*[v for c in df.columns for v in (F.lit(c), F.col(c).cast("string"))])).alias("column", "value"))
        for name, df in tables.items()
    )
    return cells.filter(F.col("value").isNotNull()).groupBy("table", "column", "value").agg(F.count("value").alias("rows"))


def find_references(tables: Mapping[str, DataFrame], covered: float = 0.95) -> DataFrame:
    """Pairs of columns in which the child's values are found in the parent, which has none of them twice.

    ``covered`` is the least share of the child's non-NULL rows that have a parent. A value meets only the few columns that
    could be keys, so the comparison grows with the number of different values.
    """
    spark = next(iter(tables.values())).sparkSession
    path = scratch_path(spark, "value_counts")
    table_overwrite(value_counts(tables), path)
    counts = table_scan(spark, path)
    sizes = counts.groupBy("table", "column").agg(F.sum("rows").alias("child_rows"), F.max("rows").alias("most"))
    keys = sizes.filter("most = 1").select(F.col("table").alias("parent_table"), F.col("column").alias("parent_column"))
    parents = counts.join(keys, (F.col("table") == F.col("parent_table")) & (F.col("column") == F.col("parent_column"))).select(
        "parent_table", "parent_column", "value"
    )
    found = (
        counts.join(parents, "value")
        .filter((F.col("table") != F.col("parent_table")) | (F.col("column") != F.col("parent_column")))
        .groupBy("table", "column", "parent_table", "parent_column")
        .agg(F.sum("rows").alias("found"))
    )
    return (
        found.join(sizes, ["table", "column"])
        .filter(F.col("found") >= F.lit(covered) * F.col("child_rows"))
        .select(
            F.col("table").alias("child_table"),
            F.col("column").alias("child_column"),
            "parent_table",
            "parent_column",
            "child_rows",
            (F.col("child_rows") - F.col("found")).alias("orphan_rows"),
        )
    )


def discover_references(spark: SparkSession, root: str) -> DataFrame:
    """Every reference between the marketplace's columns, declared or not, with its orphaned rows."""
    return find_references(read_tables(spark, root, REFERENCE_TABLES))


DEPENDENCY_SCHEMA = "table_name string, determined_by string, determined_column string, repeat_rows bigint, breaking_rows bigint"
#: Tables up to this many rows are counted at once, larger ones in parts that end at these eighths of the groups.
_SMALL_TABLE = 1_000_000
_PART_ENDS = (1, 4, 8)
#: A column with at most this share of rows in repeated values has these rows stored apart.
_FEW_REPEATS = 0.3

Rule = tuple[tuple[str, ...], str]


def _column_counts(rows: DataFrame) -> dict[str, tuple[int, int]]:
    """For each column, how many rows hold its most frequent value and how many a value that others hold too."""
    cells = rows.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column"), F.col(c).alias("value")) for n, c in enumerate(rows.columns)])))
    counted = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    repeated = F.sum(F.when(F.col("rows") > 1, F.col("rows")).otherwise(0))
    return {rows.columns[n]: (most, again) for n, most, again in counted.groupBy("column").agg(F.max("rows"), repeated).collect()}


def _kept_rules(rows: DataFrame, total: int, rules: list[Rule], broken: float) -> dict[Rule, tuple[int, int]]:
    """The rules that hold, or whose columns are a key, with the rows that repeat the columns and the fewest rows that break the rule.

    A part of the groups is counted at a time. A rule that more rows break there than all repeated rows of the table would
    allow can't hold, so the other parts are only counted for what is left.
    """
    left = {rule: (0, 0, 0) for rule in rules}
    low = 0
    for high in _PART_ENDS if total > _SMALL_TABLE else (8,):
        cases, order = [], list(left)
        for own in dict.fromkeys(own for own, _ in order):
            value = F.xxhash64(*own)
            own_rules = [F.struct(F.lit(n).alias("rule"), value.alias("own"), F.col(rule[1]).alias("other")) for n, rule in enumerate(order) if rule[0] == own]
            cases.append(F.when(F.pmod(value, F.lit(8)).between(low, high - 1), F.array(*own_rules)))
        if not cases:
            break
        counted = rows.select(F.inline(F.flatten(F.array_compact(F.array(*cases))))).groupBy("rule", "own", "other").agg(F.count(F.lit(1)).alias("rows"))
        groups = counted.groupBy("rule", "own").agg(F.sum("rows").alias("rows"), F.max("rows").alias("most"))
        for n, *more in groups.groupBy("rule").agg(F.sum("rows"), F.sum(F.col("rows") - 1), F.sum(F.col("rows") - F.col("most"))).collect():
            seen, repeats, breaking = (a + b for a, b in zip(left[order[n]], more))
            left[order[n]] = seen, repeats, breaking
            if breaking > broken * (repeats + total - seen):
                del left[order[n]]
        low = high
    return {rule: (repeats, breaking) for rule, (_, repeats, breaking) in left.items()}


def find_dependencies(df: DataFrame, most_columns: int = 2, broken: float = 0.05) -> list[tuple[str, str, int, int]]:
    """Smallest sets of columns that nearly determine another column of ``df``, with the rows that repeat the set and those that break the rule.

    A set determines a column if at most the share ``broken`` of its repeated rows break the rule. NULL is a value
    like any other, and equal rows count once. Larger sets are only tried where no part of them determines the column
    or is a key already. Values are compared by 64-bit hashes. Rows with a value that no other row has neither repeat a set with
    that column nor break its rules, so where most are such rows, only the others are read again.
    """
    spark = df.sparkSession
    stored = lambda rows, name: (table_overwrite(rows, path := scratch_path(spark, name)), table_scan(spark, path))
    total, rows = stored(df.select(*[F.xxhash64(F.col(c)).alias(c) for c in df.columns]).distinct(), "dependency_rows")
    if total < 2:
        return []
    counts = _column_counts(rows)
    found = [("", c, total - 1, total - most) for c, (most, _) in counts.items() if total - most <= broken * (total - 1)]
    determined = [((), c) for _, c, _, _ in found]
    keys = [(c,) for c, (_, again) in counts.items() if not again]
    repeated = {}
    for c, (_, again) in counts.items():
        if 0 < again <= _FEW_REPEATS * total:
            values = rows.groupBy(c).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select(c)
            repeated[c] = stored(rows.join(values, c, "left_semi"), "dependency_repeats")
    for size in range(1, most_columns + 1):
        by_source: dict[str | None, list[Rule]] = {}
        for own in combinations(df.columns, size):
            if any(set(key) <= set(own) for key in keys):
                continue
            source = min((c for c in own if c in repeated), key=lambda c: repeated[c][0], default=None)
            others = [c for c in df.columns if c not in own and not any(c == column and set(part) <= set(own) for part, column in determined)]
            by_source.setdefault(source, []).extend((own, other) for other in others)
        for source, rules in by_source.items():
            number, read = repeated.get(source, (total, rows))
            for (own, other), (repeats, breaking) in _kept_rules(read, number, rules, broken).items():
                if repeats:
                    determined.append((own, other))
                    found.append((",".join(own), other, repeats, breaking))
                else:
                    keys.append(own)
    return found


def discover_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the marketplace's tables nearly determine which others, and how many rows break each rule."""
    tables = read_tables(spark, root)
    # Most jobs are short, so some tables are searched side by side.
    with ThreadPoolExecutor(3) as pool:
        found = [(name, *rule) for name, rules in zip(tables, pool.map(find_dependencies, tables.values())) for rule in rules]
    return spark.createDataFrame(found, DEPENDENCY_SCHEMA)
