"""Column expressions shared by every step: trimming, field splitting,
strict number parsing and report text formatting."""

from tradelens.functions.text import (
    BLANKS,
    field_array,
    field_count,
    field_at,
    is_four_digits,
    strip,
    normalize,
)
from tradelens.functions.numbers import integer_value, real_value
from tradelens.functions.render import double_text

__all__ = [
    "BLANKS",
    "field_array",
    "field_count",
    "field_at",
    "is_four_digits",
    "strip",
    "normalize",
    "integer_value",
    "real_value",
    "double_text",
]
