"""Column expressions shared by the operators: missing-value tokens, numbers, dates, text."""

from ordermill.functions.dates import day_month_year, padded_day_month_year
from ordermill.functions.numbers import (
    exact_number, integer_number, negated, number_sign, rounded_decimal, summable_number,
)
from ordermill.functions.text import (
    NULL_TOKENS,
    null_if_token,
    normalize_header_name,
    pad_postal_code,
)

__all__ = [
    "NULL_TOKENS",
    "day_month_year",
    "exact_number",
    "negated",
    "number_sign",
    "summable_number",
    "integer_number",
    "normalize_header_name",
    "null_if_token",
    "pad_postal_code",
    "padded_day_month_year",
    "rounded_decimal",
]
