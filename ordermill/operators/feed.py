"""Preparing the merged order feed: missing values, row tags, arrival order and warehouse types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import (
    NULL_TOKENS,
    exact_number,
    integer_number,
    number_sign,
    null_if_token,
    rounded_decimal,
)
from ordermill.schemas import ARRIVAL_COLUMNS, FEED_COLUMNS, ROW_UID


def normalize_null_tokens(df: DataFrame, keep=("source_file",), tokens=NULL_TOKENS) -> DataFrame:
    """Turn every missing-value spelling into NULL in each string column except `keep`.

    Other cells are left byte for byte; applying the step twice changes nothing more.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "string" and field.name not in keep:
            c = null_if_token(c, tokens).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def tag_rows(df: DataFrame) -> DataFrame:
    """Give every physical row a unique tag so that identical repeated rows stay apart.

    Apply directly on a file scan (or a stored snapshot): the scan's splits are fixed, so a
    recomputed task yields the same tags, and no filter is ever pushed below the tag.
    """
    if ROW_UID in df.columns:
        return df
    return df.withColumn(ROW_UID, F.monotonically_increasing_id())


ARRIVAL_CODE = "_arrival"


def with_arrival_code(df: DataFrame) -> DataFrame:
    """Add `_arrival`, a struct that sorts rows in arrival order: landing time, file name, line
    number, then the row tag for repeated rows. "First arrival of a group" is its plain min,
    whatever the number of files or lines."""
    if ARRIVAL_CODE in df.columns:
        return df
    return df.withColumn(ARRIVAL_CODE, F.struct(*[F.col(c) for c in (*ARRIVAL_COLUMNS, ROW_UID)]))


def tag_of(code: Column) -> Column:
    """The row tag at the end of an arrival code."""
    return code.getField(ROW_UID)


def conform_feed_types(df: DataFrame) -> DataFrame:
    """Give the (null-normalised) feed its warehouse types and canonical column order.

    Amounts become decimals rounded half away from zero, quantity an int; text that is not a
    number, or does not fit, becomes NULL. Dates and all other text are kept as they are.
    """
    typed = {
        "sales": rounded_decimal(F.col("sales"), 18, 2),
        "profit": rounded_decimal(F.col("profit"), 18, 2),
        "discount": rounded_decimal(F.col("discount"), 9, 4),
        "quantity": integer_number(F.col("quantity")),
    }
    cols = [F.col("row_id").cast("bigint").alias("row_id")]
    for name in FEED_COLUMNS:
        cols.append(typed[name].alias(name) if name in typed else F.col(name))
    known = {"row_id", *FEED_COLUMNS}
    cols += [F.col(c) for c in df.columns if c not in known]
    out = df.select(*cols)
    if "landed_at" in out.columns:
        out = out.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    return out


def with_exact_amounts(df: DataFrame) -> DataFrame:
    """Add what the rules compare: the exact sales, and the signs of sales, quantity and profit."""
    return df.withColumns({
        "_sales_x": exact_number(F.col("sales")),
        "_sales_sign": number_sign(F.col("sales")),
        "_quantity_sign": number_sign(F.col("quantity")),
        "_profit_sign": number_sign(F.col("profit")),
    })
