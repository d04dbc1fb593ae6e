"""Scalar column expressions: money arithmetic, address text and calendar parts."""

from dropmart.functions.calendar import day_parts
from dropmart.functions.money import keep_factor, line_value, ratio2, round2
from dropmart.functions.text import city, city_or_null

__all__ = [
    "city",
    "city_or_null",
    "day_parts",
    "keep_factor",
    "line_value",
    "ratio2",
    "round2",
]
