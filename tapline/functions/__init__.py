"""Column expressions shared by the operators."""

from tapline.functions.columns import (
    count_true,
    parse_strict_date,
    percentage,
    same_value,
    utc_date,
)

__all__ = [
    "count_true",
    "parse_strict_date",
    "percentage",
    "same_value",
    "utc_date",
]
