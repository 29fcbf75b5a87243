"""Column expressions shared by operators: the typing rule and text helpers."""

from strata.functions.text import (
    encoded_key,
    exact_key,
    half_up_percent,
    instant,
    instant_literal,
    row_signature,
)
from strata.functions.typing import cast_fails, type_name, typed

__all__ = [
    "cast_fails",
    "encoded_key",
    "exact_key",
    "half_up_percent",
    "instant",
    "instant_literal",
    "row_signature",
    "type_name",
    "typed",
]
