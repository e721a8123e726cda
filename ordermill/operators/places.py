"""One country, state and region for every ship-to city and postal code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AGREED = ("country", "state", "region")
PLACE = ("city", "postal_code")


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))]


def agreed_places(staging: DataFrame) -> DataFrame:
    """Each non-null city and postal code with its agreed country, state and region.

    Of the combinations on its rows the one with the fewest nulls is taken, then the most frequent,
    then the first in byte order with nulls last. row_count counts the place's rows, corrected_rows
    those that have another combination. Rows are counted per combination before a place is decided,
    so a busy place costs no more than others.
    """
    variants = (staging.where(F.col("city").isNotNull() & F.col("postal_code").isNotNull())
                .groupBy(*PLACE, *AGREED).agg(F.count(F.lit(1)).alias("rows")))
    nulls = sum((F.col(c).isNull().cast("int") for c in AGREED), F.lit(0))
    order = F.struct(nulls, -F.col("rows"), *[part for c in AGREED for part in _nulls_last(c)])
    best = F.min_by(F.struct(*AGREED, "rows"), order)
    found = variants.groupBy(*PLACE).agg(best.alias("best"), F.sum("rows").alias("row_count"))
    return found.select(*PLACE, *[F.col(f"best.{c}").alias(c) for c in AGREED], "row_count",
                        (F.col("row_count") - F.col("best.rows")).alias("corrected_rows"))


def corrected_rows(staging: DataFrame, places: DataFrame) -> DataFrame:
    """The staged rows, each with the agreed country, state and region of its place. Rows without a
    city or postal code stay as they are. Only places with something to correct are joined."""
    wrong = places.where("corrected_rows > 0").select(*PLACE, F.struct(*AGREED).alias("_agreed"))
    joined = staging.join(wrong, list(PLACE), "left")
    return joined.select(*[
        F.when(F.col("_agreed").isNotNull(), F.col(f"_agreed.{c}")).otherwise(F.col(c)).alias(c) if c in AGREED
        else F.col(c) for c in staging.columns])
