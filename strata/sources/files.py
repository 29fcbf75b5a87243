"""Landing-file readers and writers: headed CSV and newline-delimited JSON.

Readers keep every value as text. The CSV dialect quotes with ``"`` and
escapes a quote by doubling it, so quoted fields may hold commas, quotes and
line breaks; an empty field, quoted or not, reads as NULL; a short record is
padded with NULLs and extra fields are dropped. JSON keeps numbers and
booleans as their text and orders columns by name.

A source may be one file or a folder of part files. Multi-line CSV cannot be
split inside a file, so a large source should arrive as many files; each file
is then read by its own task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.inference import narrowest_type

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}

# Writer options that make a CSV rendering read back unchanged: no trimming,
# doubled quotes, NULL as an empty unquoted field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CORRUPT_COLUMN = "_corrupt_record"


def text_schema(columns: Sequence[str], corrupt_column: bool = False) -> T.StructType:
    """An all-text schema for ``columns``, optionally with a column for malformed records."""
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    if corrupt_column:
        fields.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    return T.StructType(fields)


def csv_scan_raw(
    spark: SparkSession,
    path: str | Sequence[str],
    multiline: bool = True,
    columns: Sequence[str] | None = None,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read headed CSV with every column as text.

    With ``columns`` the schema is declared instead of taken from the header;
    ``keep_malformed`` then adds ``_corrupt_record`` holding any record with
    too few or too many fields.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    if columns is not None:
        reader = reader.schema(text_schema(columns, keep_malformed))
        if keep_malformed:
            reader = reader.option("mode", "PERMISSIVE").option(
                "columnNameOfCorruptRecord", CORRUPT_COLUMN
            )
    return reader.csv(path if isinstance(path, str) else list(path))


def csv_scan_inferred(spark: SparkSession, path: str | Sequence[str], multiline: bool = True) -> DataFrame:
    """Read headed CSV, each column as the narrowest type that all its values fit (a full extra scan)."""
    raw = csv_scan_raw(spark, path, multiline)
    kinds = raw.agg(*[narrowest_type(c).alias(c) for c in raw.columns]).first().asDict()
    return raw.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in kinds.items()])


def ndjson_scan_raw(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read one JSON object per line with numbers and booleans kept as text.

    Columns come ordered by name; a malformed line adds ``_corrupt_record``.
    """
    return spark.read.option("primitivesAsString", "true").json(
        path if isinstance(path, str) else list(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Render ``df`` as headed CSV part files in folder ``path`` that read back unchanged."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def write_ndjson(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as one JSON object per line, keeping explicit nulls and non-ASCII text."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def csv_to_ndjson(spark: SparkSession, source: str, target: str, multiline: bool = True) -> int:
    """Convert a CSV source to NDJSON with every value a JSON string or null; return records written.

    Values are never re-typed, so leading zeros, ``'5'`` and ``'5.0'`` keep
    their text and an NDJSON read returns what the CSV read returned.
    """
    from strata.sources.tables import observed_write

    df = csv_scan_raw(spark, source, multiline=multiline)
    return observed_write(df, lambda d: write_ndjson(d, target))
