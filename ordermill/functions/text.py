"""Text expressions: missing-value spellings, header names and postal codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing" in the order feeds: empty text, one space and the
# default missing-value spellings of common spreadsheet and dataframe exports.
# Matching is exact and case-sensitive.
NULL_TOKENS = (
    "", " ", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
)


def null_if_token(c: Column, tokens=NULL_TOKENS) -> Column:
    """The cell, or NULL when it is NULL or exactly one of the missing-value tokens."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def normalize_header_name(c: Column) -> Column:
    """Header cell -> column name: trim white space, lower-case, spaces and hyphens to '_'."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.translate(F.lower(trimmed), " -", "__")


def pad_postal_code(c: Column, width: int = 5) -> Column:
    """Left-pad a short code with zeros; longer codes are never cut, NULL stays NULL."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)
