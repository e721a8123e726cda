"""Cleaning the audited feed: amount rules, one row per key, date and postal repairs.

The steps run in order and a dropped row carries the reason of the first step that drops it.
Most keys come once, and their rows are never shuffled. Choosing the surviving row of any other key
is one grouped min over exact sales and arrival (combined before the shuffle, so a hot key is
pre-aggregated); survivors are then picked by a join on the unique row tag, never by a window over
the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import day_month_year, negated, pad_postal_code
from ordermill.operators.feed import (
    ARRIVAL_CODE, conform_feed_types, tag_of, with_arrival_code, with_exact_amounts,
)
from ordermill.operators.ranking import ensure_checkpoint_dir, key_hash, split_by_keys
from ordermill.operators.rules import (
    DROP_DUPLICATE,
    DROP_NEGATIVE_SALES,
    DROP_QUANTITY_PROFIT,
    DROP_QUANTITY_SALES,
)
from ordermill.schemas import BUSINESS_KEY, ROW_UID, TYPED_ORDER_COLUMNS
from ordermill.sinks.warehouse_store import stored


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def amount_drop_reason() -> Column:
    """Reason of the first amount rule that drops the row; NULL when it survives.

    Comparisons with a missing value are false, so such rows survive.
    """
    s, q, p = F.col("_sales_sign"), F.col("_quantity_sign"), F.col("_profit_sign")
    return (F.when(_true(s < 0), F.lit(DROP_NEGATIVE_SALES))
             .when(_true((q < 0) & (p > 0)), F.lit(DROP_QUANTITY_PROFIT))
             .when(_true((q == 0) & (s > 0)), F.lit(DROP_QUANTITY_SALES)))


def mark_survivors(x: DataFrame, keys=BUSINESS_KEY) -> DataFrame:
    """Add _kept: the row is the best of its key (NULL keys equal): highest exact sales,
    missing sales last, then earliest arrival."""
    keys = list(keys)
    x = with_arrival_code(x)
    sales = F.col("_sales_x")
    best = F.struct(sales.isNull().alias("unsold"), negated(sales).alias("least"), F.col(ARRIVAL_CODE).alias("arrival"))
    winners = (x.groupBy(*keys).agg(F.min(best).alias("_best"))
               .select(tag_of(F.col("_best.arrival")).alias(ROW_UID), F.lit(True).alias("_kept")))
    return x.join(winners, ROW_UID, "left").withColumn("_kept", F.col("_kept").isNotNull())


def _judged(feed: DataFrame) -> DataFrame:
    return with_arrival_code(with_exact_amounts(feed)).withColumn("_amount_reason", amount_drop_reason())


def cleaning_outcome(feed: DataFrame) -> DataFrame:
    """Every feed row with _drop_reason (NULL for rows that are kept).

    The rows of repeated keys are stored and compared with each other; all others are judged alone.
    """
    single, repeated = split_by_keys(feed, BUSINESS_KEY, repeated_keys(feed, BUSINESS_KEY))
    return lone_outcome(single).unionByName(compared_outcome(stored(repeated)))


def lone_outcome(feed: DataFrame) -> DataFrame:
    """As cleaning_outcome, for rows whose key comes once: only the amount rules can drop them."""
    return _judged(feed).withColumn("_drop_reason", F.col("_amount_reason"))


def compared_outcome(feed: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """As cleaning_outcome, for few rows, or rows whose keys mostly repeat: all of them are compared.

    `per` names columns that scope the one-row-per-key rule (for example the source file,
    to clean each landed file on its own).
    """
    x = _judged(feed)
    survivors = mark_survivors(x.where(F.col("_amount_reason").isNull()), (*per, *BUSINESS_KEY))
    dropped = x.where(F.col("_amount_reason").isNotNull()) \
               .withColumn("_drop_reason", F.col("_amount_reason"))
    survivors = survivors.withColumn(
        "_drop_reason", F.when(~F.col("_kept"), F.lit(DROP_DUPLICATE)))
    return dropped.unionByName(survivors.drop("_kept"))


def repeated_keys(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The hashes of all keys that the feed holds more than once, stored. Only rows of these keys
    have to meet others."""
    return stored(feed.groupBy(key_hash(keys).alias("key_hash")).agg(F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1").select("key_hash"))


def repair(kept: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed clean rows: dates parsed (NULL when invalid), short postal codes zero-padded."""
    return conform_feed_types(kept).withColumns({
        "order_date": day_month_year(F.col("order_date")),
        "ship_date": day_month_year(F.col("ship_date")),
        "postal_code": pad_postal_code(F.col("postal_code")),
    }).select(*TYPED_ORDER_COLUMNS, "source_file", *keep)


def clean_rows(outcome: DataFrame) -> DataFrame:
    return repair(outcome.where(F.col("_drop_reason").isNull()))


def clean_feed(feed: DataFrame) -> DataFrame:
    """Cleaned feed: amount rules applied, one row per key, repaired dates and postal codes."""
    return clean_rows(cleaning_outcome(feed))


def dropped_rows(outcome: DataFrame) -> DataFrame:
    """Quarantine: each dropped row, unrepaired, with the first reason that applies."""
    return (outcome.where(F.col("_drop_reason").isNotNull())
                   .select("source_file", "line_no", "row_id", "order_id", "product_id",
                           "sales", F.col("_drop_reason").alias("drop_reason")))


def dedup_keep_highest(feed: DataFrame) -> DataFrame:
    """One row per key over all rows: highest sales, earliest arrival on ties."""
    x = mark_survivors(with_exact_amounts(feed))
    return x.where("_kept").select(*BUSINESS_KEY, "source_file", "line_no", "row_id", "sales")


def repair_dates(feed: DataFrame) -> DataFrame:
    return feed.select("source_file", "line_no", "row_id",
                       day_month_year(F.col("order_date")).alias("order_date"),
                       day_month_year(F.col("ship_date")).alias("ship_date"))


def repair_postal_code(feed: DataFrame) -> DataFrame:
    return feed.select("source_file", "line_no", "row_id", "postal_code",
                       pad_postal_code(F.col("postal_code")).alias("repaired"))


BUCKET_BITS = 16


def _lead_within(df: DataFrame, value: str, bucket: str, out: str) -> DataFrame:
    return df.withColumn(out, F.lead(value).over(Window.partitionBy(bucket).orderBy(value)))


def next_present(ids: DataFrame, col: str = "id") -> DataFrame:
    """For each distinct id, the next larger id present (NULL for the largest).

    Ids are bucketed by their high bits so that every window partition holds at most 2^16
    values. The step across buckets runs on per-bucket minima, bucketed once more, and only
    the level-two buckets (one per 2^32 ids of range) meet in a single ordered window.
    """
    x = ids.withColumn("_b1", F.shiftright(F.col(col), BUCKET_BITS))
    x = _lead_within(x, col, "_b1", "_next")
    buckets = (x.groupBy("_b1").agg(F.min(col).alias("_lo"))
                .withColumn("_b2", F.shiftright(F.col("_b1"), BUCKET_BITS)))
    buckets = _lead_within(buckets, "_b1", "_b2", "_next_b1")
    lows = buckets.select(F.col("_b1").alias("_next_b1"), F.col("_lo").alias("_next_lo"))
    buckets = buckets.join(lows, "_next_b1", "left")
    tops = (buckets.groupBy("_b2").agg(F.min("_lo").alias("_lo2"))
                   .withColumn("_next_lo2", F.lead("_lo2").over(Window.orderBy("_b2"))))
    buckets = (buckets.join(tops.select("_b2", "_next_lo2"), "_b2", "left")
                      .select("_b1", F.coalesce("_next_lo", "_next_lo2").alias("_after")))
    return (x.join(buckets, "_b1", "left")
             .select(col, F.coalesce("_next", "_after").alias("next_id")))


def row_id_gaps(clean: DataFrame) -> DataFrame:
    """Maximal runs of row ids absent between the smallest and largest id of the clean rows."""
    ids = clean.where(F.col("row_id").isNotNull()).select(F.col("row_id").alias("id")).distinct()
    ensure_checkpoint_dir(clean.sparkSession)
    ids = ids.checkpoint()  # read several times below; cleaning runs once
    nxt = next_present(ids, "id")
    return (nxt.where(F.col("next_id") - F.col("id") > 1)
               .select((F.col("id") + 1).alias("gap_start"),
                       (F.col("next_id") - 1).alias("gap_end")))
