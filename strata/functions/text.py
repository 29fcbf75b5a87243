"""Text and number helpers used by reports: signatures, exact keys, percentages, instants."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNATURE_SEPARATOR = "||"
NULL_MARKER = "<<NULL>>"


def row_signature(columns: Sequence[str]) -> Column:
    """A readable, NULL-aware signature of ``columns``, for display.

    Values appear as their text, NULL as ``<<NULL>>``, joined with ``||``. Two
    different rows can share a signature when a value holds the separator, so
    comparisons of rows use structs instead (see ``exact_key``).
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARKER)) for c in columns]
    return F.concat_ws(SIGNATURE_SEPARATOR, *parts)


def exact_key(columns: Sequence[str]) -> Column:
    """A non-NULL struct of ``columns``: equal exactly when every value is equal, NULL equal to NULL."""
    return F.struct(*[F.col(c) for c in columns])


def encoded_key(columns: Sequence[str]) -> Column:
    """An injective text encoding of ``columns`` (a JSON array), so keys of different shapes share one type."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))


def half_up_percent(part: str, whole: str) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals, exactly, for count columns.

    Computed as ``(20000 * part + whole) div (2 * whole)`` hundredths in 64-bit
    integer arithmetic, so ties round up on the true ratio rather than on a
    binary approximation. NULL when ``whole`` is 0.
    """
    return F.expr(
        f"CASE WHEN `{whole}` > 0 THEN "
        f"CAST((`{part}` * 20000 + `{whole}`) div (2 * `{whole}`) AS DOUBLE) / 100 END"
    )


def instant(at: datetime | str | None = None) -> datetime:
    """An aware UTC datetime for ``at``: now when None, naive values taken as UTC."""
    if at is None:
        return datetime.now(timezone.utc)
    if isinstance(at, str):
        at = datetime.fromisoformat(at.replace("Z", "+00:00"))
    if at.tzinfo is None:
        return at.replace(tzinfo=timezone.utc)
    return at.astimezone(timezone.utc)


def instant_literal(at: datetime | str | None = None) -> Column:
    """A timestamp literal for ``at``, independent of the session time zone."""
    moment = instant(at)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    delta = moment - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
