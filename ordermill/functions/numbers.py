"""Numbers written as text: exact values, integers and warehouse decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional sign, digits, and optionally a point followed by digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# The digits before the point without leading zeros, and those after it without trailing zeros.
_DIGITS_PATTERN = r"^[+-]?0*([0-9]*)(?:\.([0-9]*?)0*)?\z"
_UPWARD, _DOWNWARD = "0123456789", "9876543210"
# Sorts after every digit, so that of two negative numbers the one with more decimals is smaller.
_END = "~"


def number_sign(c: Column) -> Column:
    """-1, 0 or 1 for a text that is a number of any length; NULL for missing or other text."""
    sign = F.when(~c.rlike("[1-9]"), 0).when(c.startswith("-"), -1).otherwise(1)
    return F.when(c.rlike(NUMBER_PATTERN), sign)


def exact_number(c: Column) -> Column:
    """The value a text cell denotes, however many digits it has; NULL if it is not a number.

    The result is a struct (sign, width, digits). Structs of equal values are equal, whatever
    their spelling, and they sort as the numbers do.
    """
    whole, part = (F.regexp_extract(c, _DIGITS_PATTERN, group) for group in (1, 2))
    sign, digits = number_sign(c), F.concat(whole, part)
    return F.when(sign.isNotNull(), F.struct(
        sign.alias("sign"), (sign * F.length(whole)).alias("width"),
        F.when(sign < 0, F.concat(F.translate(digits, _UPWARD, _DOWNWARD), F.lit(_END)))
         .otherwise(digits).alias("digits")))


def negated(number: Column) -> Column:
    """The exact number with the other sign: its plain min finds the largest number."""
    sign, digits = number["sign"], number["digits"]
    flipped = F.translate(digits, _UPWARD + _END, _DOWNWARD)
    return F.when(number.isNotNull(), F.struct(
        (-sign).alias("sign"), (-number["width"]).alias("width"),
        F.when(sign > 0, F.concat(flipped, F.lit(_END))).otherwise(flipped).alias("digits")))


def summable_number(c: Column) -> Column:
    """The number as decimal(38,18) for sums; NULL beyond 20 digits before the point."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("decimal(38,18)"))


def rounded_decimal(c: Column, precision: int, scale: int) -> Column:
    """Text -> decimal(precision, scale), rounded half away from zero; NULL if it does not fit."""
    # the digit after the last one kept decides the rounding; later digits never do
    cut = F.regexp_replace(c, rf"(\.[0-9]{{{scale + 1}}})[0-9]+\z", "$1")
    number = F.when(c.rlike(NUMBER_PATTERN), cut.try_cast(f"decimal(38,{scale + 1})"))
    return F.round(number, scale).try_cast(f"decimal({precision},{scale})")


def integer_number(c: Column) -> Column:
    """Text of an optional sign and digits -> int; NULL for other text or overflow."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))
