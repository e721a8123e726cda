"""Day-month-year dates written as text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day of one or two digits, month of one or two digits, four-digit year, separated by '-'.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def day_month_year(c: Column) -> Column:
    """The date a d-m-yyyy text names, or NULL when it is missing, malformed or not a real day.

    Unpadded days and months are valid; year 0000 is not.
    """
    well_formed = c.rlike(DATE_TEXT_PATTERN) & ~c.endswith("-0000")
    return F.when(well_formed, F.try_to_date(c, "d-M-yyyy"))


def padded_day_month_year(d: Column) -> Column:
    """A date as zero-padded dd-mm-yyyy text."""
    return F.date_format(d, "dd-MM-yyyy")


def date_in_formats(c: Column, formats: tuple[str, ...]) -> Column:
    """The real day that a text names in the first fitting format, else NULL; a time is dropped.

    Formats use the letters y, M, d, H, m and s. Every part must have its full number of digits.
    """
    found = []
    for form in formats:
        digits = re.sub(r"([yMdHms])\1*", lambda part: f"[0-9]{{{len(part[0])}}}", re.escape(form))
        day = F.when(c.rlike(rf"^{digits}\z"), F.try_to_timestamp(c, F.lit(form)).cast("date"))
        found.append(F.when(F.year(day) >= 1, day))
    return F.coalesce(*found, F.lit(None).cast("date"))
