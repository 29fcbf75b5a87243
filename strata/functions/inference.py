"""The narrowest type that every value of a text column fits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def narrowest_type(column: str) -> Column:
    """An aggregate: the first of int, bigint, double and timestamp that fits every non-NULL value, else string.

    A double is written as a decimal or exponent number and a timestamp is a real moment
    ``yyyy-MM-dd HH:mm:ss``. A column without a value is string.
    """
    value = F.col(f"`{column}`")
    whole = value.rlike("^[+-]?[0-9]+$")
    fits = {
        "int": whole & value.try_cast("int").isNotNull(),
        "bigint": whole & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(_NUMBER),
        "timestamp": value.rlike(_MOMENT) & F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
    }
    return F.coalesce(*[F.when(F.bool_and(F.when(value.isNotNull(), fit)), kind) for kind, fit in fits.items()], F.lit("string"))
