"""Row-level audit of the merged feed against the rule catalog.

The input is the merged feed as text after missing-value normalisation, with its arrival
columns (landed_at, source_file, line_no) and a row tag from `feed.tag_rows`. Every rule runs
on every row. Only the two duplicate rules need other rows, and only rows whose key repeats: these
are stored and compared with map-side aggregations per key and a join on the unique row tag, so a
hot key never lands whole on one task and no window spans a key group. All other rows are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import day_month_year, padded_day_month_year, pad_postal_code
from ordermill.operators.clean import repeated_keys
from ordermill.operators.feed import ARRIVAL_CODE, tag_of, with_arrival_code, with_exact_amounts
from ordermill.operators.ranking import split_by_keys
from ordermill.operators.rules import (
    CATEGORY_HINT_DEFAULT,
    CHECKS,
    FIX,
    KNOWN_CATEGORIES,
    REMOVE,
    VALID,
    checks_with,
)
from ordermill.schemas import BUSINESS_KEY, ROW_UID
from ordermill.sinks.warehouse_store import stored


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def flag_duplicates(x: DataFrame) -> DataFrame:
    """Add dup_key and dup_amount: the row is not the first arrival of its key (and sales).

    Requires _sales_x (exact sales). Rows of keys that come once are first, and are not compared.
    """
    single, repeated = split_by_keys(x, BUSINESS_KEY, repeated_keys(x, BUSINESS_KEY))
    alone = with_arrival_code(single).withColumns({"dup_key": F.lit(False), "dup_amount": F.lit(False)})
    return alone.unionByName(compared_duplicates(stored(repeated)))


def compared_duplicates(x: DataFrame) -> DataFrame:
    """As flag_duplicates, with all rows compared.

    The first of a key is also the first of its (key, sales) group, so the key-level firsts are
    derived from the smaller per-amount result. Both combine rows before the shuffle.
    """
    key = list(BUSINESS_KEY)
    x = with_arrival_code(x)
    per_amount = x.groupBy(*key, "_sales_x").agg(F.min(ARRIVAL_CODE).alias("_first"))
    per_key = (per_amount.groupBy(*key).agg(F.min("_first").alias("_first"))
               .select(tag_of(F.col("_first")).alias(ROW_UID), F.lit(True).alias("_first_key")))
    marks = (per_amount.select(tag_of(F.col("_first")).alias(ROW_UID))
             .join(per_key, ROW_UID, "left"))
    return (x.join(marks.withColumn("_first_amount", F.lit(True)), ROW_UID, "left")
             .withColumn("dup_key", F.col("_first_key").isNull())
             .withColumn("dup_amount", F.col("_first_amount").isNull())
             .drop("_first_key", "_first_amount"))


def row_flags(x: DataFrame) -> DataFrame:
    """Add the per-row rule flags (never NULL) and the parsed dates."""
    x = x.withColumns({
        "_order_d": day_month_year(F.col("order_date")),
        "_ship_d": day_month_year(F.col("ship_date")),
    })
    missing = None
    for c in ("order_id", "customer_id", "product_id", "order_date", "ship_date"):
        term = F.col(c).isNull()
        missing = term if missing is None else missing | term
    missing = missing | F.col("_quantity_sign").isNull() | F.col("_sales_sign").isNull()
    return x.withColumns({
        "missing_mandatory": missing,
        "negative_sales": _false_if_null(F.col("_sales_sign") < 0),
        "quantity_profit": _false_if_null((F.col("_quantity_sign") < 0) & (F.col("_profit_sign") > 0)),
        "quantity_sales": _false_if_null((F.col("_quantity_sign") == 0) & (F.col("_sales_sign") > 0)),
        "bad_order_date": F.col("_order_d").isNull(),
        "bad_ship_date": F.col("_ship_d").isNull(),
        "order_after_ship": _false_if_null(F.col("_order_d") > F.col("_ship_d")),
        "unexpected_category": ~_false_if_null(F.col("category").isin(list(KNOWN_CATEGORIES))),
        "bad_postal_length": ~_false_if_null(F.length("postal_code") == 5),
    })


def _any(checks) -> Column:
    out = F.lit(False)
    for c in checks:
        out = out | F.col(c.flag)
    return out


def audit_feed(feed: DataFrame) -> DataFrame:
    """The audited feed: input columns plus every flag, the issue arrays and the disposition.

    inconsistency_type and inconsistent_cols list, in rule order, the label and offending
    columns of each rule the row breaks; both are empty (never NULL) for a clean row.
    disposition is remove, fix or valid from the actions of the labels carried.
    """
    return with_issue_lists(row_flags(flag_duplicates(with_exact_amounts(feed))))


def with_issue_lists(x: DataFrame) -> DataFrame:
    """Add the issue arrays and the disposition from the flag columns."""
    types = F.array_compact(F.array(*[F.when(F.col(c.flag), F.lit(c.label)) for c in CHECKS]))
    cols = F.array_compact(F.array(*[F.when(F.col(c.flag), F.lit(c.columns)) for c in CHECKS]))
    disposition = (F.when(_any(checks_with(REMOVE)), F.lit(REMOVE))
                    .when(_any(checks_with(FIX)), F.lit(FIX))
                    .otherwise(F.lit(VALID)))
    return x.withColumns({
        "inconsistency_type": types,
        "inconsistent_cols": cols,
        "disposition": disposition,
    })


def audit_rows(audited: DataFrame) -> DataFrame:
    return audited.select("source_file", "line_no", "row_id", "inconsistency_type",
                          "inconsistent_cols")


def row_disposition(audited: DataFrame) -> DataFrame:
    return audited.select("source_file", "line_no", "row_id", "disposition")


def flagged_rows(audited: DataFrame, flag: str, *extra: Column) -> DataFrame:
    """The rows one rule flags, identified by file, line and row id."""
    return audited.where(F.col(flag)).select("source_file", "line_no", "row_id", *extra)


def invalid_dates(audited: DataFrame) -> DataFrame:
    """One row per row and date column whose text is missing or not a valid date."""
    per_column = F.array(
        F.struct(F.lit("order_date").alias("column_name"),
                 F.col("order_date").alias("raw_value"),
                 F.col("bad_order_date").alias("bad")),
        F.struct(F.lit("ship_date").alias("column_name"),
                 F.col("ship_date").alias("raw_value"),
                 F.col("bad_ship_date").alias("bad")))
    return (audited.where(F.col("bad_order_date") | F.col("bad_ship_date"))
                   .select("source_file", "line_no", "row_id", F.inline(per_column))
                   .where("bad").drop("bad"))


def category_hint() -> Column:
    return F.when(F.col("category").isin(list(KNOWN_CATEGORIES)), F.col("category")) \
            .otherwise(F.lit(CATEGORY_HINT_DEFAULT))


def audit_detail(audited: DataFrame) -> DataFrame:
    """Row-level audit output: issue lists, disposition and the proposed repairs."""
    return audited.select(
        "source_file", "line_no", "row_id", "inconsistency_type", "inconsistent_cols",
        "disposition",
        padded_day_month_year(F.col("_order_d")).alias("order_date_fix"),
        padded_day_month_year(F.col("_ship_d")).alias("ship_date_fix"),
        pad_postal_code(F.col("postal_code")).alias("postal_code_fix"),
        category_hint().alias("category_hint"),
    )
