"""The typing rule: strict text-to-type parsing built from Spark built-ins.

Silver casts must not depend on the session's ANSI setting or time zone, and
must reject text that Spark's own cast accepts too generously (``1.5d``,
``0x1p3``, ``NaN``, a tab before a number, single-digit months). Each rule is a
regular expression guard followed by ``try_cast``, so the whole expression
stays inside whole-stage code generation.

- int: optional spaces, an optional sign and decimal digits, within 32 bits.
  ``'01037'`` is 1037; ``'4.0'``, ``'1,250'`` and ``'NA'`` give NULL.
- double: decimal or exponent notation with optional spaces; ``'12,50'`` gives NULL.
- timestamp: a real date ``yyyy-MM-dd``, optionally followed by a space or ``T``
  and a real time ``HH:mm:ss[.fraction]``, read as UTC. ``'2018-02-30 11:20:05'``
  and ``'31/05/2018 10:20'`` give NULL.

Any other Spark type falls back to ``try_cast``. A failed cast gives NULL and
NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"\A *[+-]?[0-9]+ *\z"
DOUBLE_TEXT = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"

_ALIASES = {
    "integer": "int",
    "int": "int",
    "double": "double",
    "float64": "double",
    "timestamp": "timestamp",
}


def type_name(target: str) -> str:
    """Simple form of a target type name, such as ``int`` for ``integer``."""
    return _ALIASES.get(target.strip().lower(), target.strip().lower())


def typed(column: Column | str, target: str) -> Column:
    """``column`` parsed as ``target`` by the typing rule; NULL where it does not parse."""
    text = (F.col(column) if isinstance(column, str) else column).cast("string")
    kind = type_name(target)
    if kind == "int":
        return F.when(text.rlike(INT_TEXT), text.try_cast("int"))
    if kind == "double":
        return F.when(text.rlike(DOUBLE_TEXT), text.try_cast("double"))
    if kind == "timestamp":
        # A trailing 'Z' makes the parse UTC whatever the session zone is.
        with_time = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
        return F.when(
            text.rlike(TIMESTAMP_TEXT), F.concat(with_time, F.lit("Z")).try_cast("timestamp")
        )
    return text.try_cast(kind)


def cast_fails(column: Column | str, target: str) -> Column:
    """True where a non-NULL value does not parse as ``target``."""
    col = F.col(column) if isinstance(column, str) else column
    return col.isNotNull() & typed(col, target).isNull()
