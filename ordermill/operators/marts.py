"""The three data marts and their manifest, built from the star schema.

Sums run on exact decimals and are converted to double last; ratios divide the exact sums
and give NULL for a zero or NULL divisor. Ranking follows the warehouse convention that a
NULL total sorts as the largest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.ranking import dense_rank_within, ensure_checkpoint_dir, join_null_safe


def month_of(c: str = "order_date"):
    return F.date_format(F.col(c), "yyyy-MM")


def star(fact: DataFrame, customers: DataFrame, products: DataFrame,
         places: DataFrame) -> DataFrame:
    """Fact rows with the member attributes the marts use (left joins on surrogate keys)."""
    return (fact
            .join(customers.select("customer_sk", "customer_id", "customer_name", "segment"),
                  "customer_sk", "left")
            .join(products.select("product_sk", "product_id", "product_name"),
                  "product_sk", "left")
            .join(places.select("geography_sk", "state"), "geography_sk", "left")
            .withColumn("month", month_of()))


def refreshed_sales_by_state_month(mart: DataFrame, fact: DataFrame, places: DataFrame,
                                   changed: DataFrame) -> DataFrame:
    """The mart after facts were added to `fact`: only the groups of `changed` recompute.

    `changed` holds (state, month). Those groups are recomputed from all their fact rows
    (distinct customers are not additive); every other group is kept as it is.
    """
    months = changed.select("month").distinct()
    rows = fact.withColumn("month", month_of()).join(F.broadcast(months), "month", "left_semi")
    rows = join_null_safe(_places_joined(rows, places), changed, ["state", "month"], "left_semi")
    kept = join_null_safe(mart, changed, ["state", "month"], "left_anti")
    return kept.unionByName(sales_by_state_month_of(rows))


def _places_joined(fact: DataFrame, places: DataFrame) -> DataFrame:
    return fact.join(places.select("geography_sk", "state"), "geography_sk", "inner")


def sales_by_state_month(fact: DataFrame, places: DataFrame) -> DataFrame:
    """Per state and order month: sales, quantity, price, delivery days, profit, margin, customers."""
    return sales_by_state_month_of(_places_joined(fact, places).withColumn("month", month_of()))


def sales_by_state_month_of(rows: DataFrame) -> DataFrame:
    """The monthly state mart from fact rows that already carry state and month."""
    g = (rows.groupBy("state", "month")
         .agg(F.sum("sales").alias("_sales"), F.sum("quantity").alias("_qty"),
              F.avg("delivery_days").alias("avg_delivery_days"),
              F.sum("profit").alias("_profit"),
              F.count_distinct("customer_sk").alias("distinct_customers")))
    return g.select(
        "state", "month",
        F.col("_sales").cast("double").alias("total_sales"),
        F.col("_qty").cast("bigint").alias("total_quantity"),
        F.try_divide(F.col("_sales").cast("double"), F.col("_qty")).alias("avg_price"),
        F.col("avg_delivery_days").cast("double"),
        F.col("_profit").cast("double").alias("total_profit"),
        F.try_divide(F.col("_profit").cast("double"), F.col("_sales").cast("double")).alias("profit_margin"),
        F.col("distinct_customers").cast("bigint"))


def customer_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact sales per customer member (members without fact rows do not appear)."""
    return (fact.join(customers.select("customer_sk", "customer_id", "customer_name", "segment"),
                      "customer_sk", "inner")
                .groupBy("customer_id", "customer_name", "segment")
                .agg(F.sum("sales").alias("_total")))


def best_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Customers dense-ranked by sales within segment, keeping ranks up to n (ties kept).

    The rank filter becomes a partial per-partition limit before the shuffle, so only the
    leading ranks of each segment travel.
    """
    totals = customer_sales(fact, customers)
    w = Window.partitionBy("segment").orderBy(F.col("_total").desc_nulls_first())
    ranked = totals.withColumn("rank_in_segment", F.dense_rank().over(w)) \
                   .where(F.col("rank_in_segment") <= n)
    return ranked.select("customer_id", "customer_name", "segment",
                         F.col("_total").cast("double").alias("total_sales"),
                         F.col("rank_in_segment").cast("bigint"))


def customer_rank(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer member with fact rows, dense-ranked by sales within segment."""
    totals = customer_sales(fact, customers)
    ranked = dense_rank_within(totals, ["segment"], "_total", F.col("_total").desc_nulls_first(),
                               "rank_in_segment")
    return ranked.select("customer_id", "customer_name", "segment",
                         F.col("_total").cast("double").alias("total_sales"),
                         F.col("rank_in_segment").cast("bigint"))


def products_by_state(fact: DataFrame, products: DataFrame, places: DataFrame) -> DataFrame:
    """Sales per product and state with dense ranks from the top and from the bottom."""
    totals = (_places_joined(fact, places)
              .join(products.select("product_sk", "product_id", "product_name"),
                    "product_sk", "inner")
              .groupBy("product_id", "product_name", "state")
              .agg(F.sum("sales").alias("_total")))
    ensure_checkpoint_dir(fact.sparkSession)
    totals = totals.checkpoint()  # ranked from both ends; the fact is joined once
    ranked = dense_rank_within(totals, ["state"], "_total", F.col("_total").desc_nulls_first(),
                               "rank_top")
    ranked = dense_rank_within(ranked, ["state"], "_total", F.col("_total").asc_nulls_last(),
                               "rank_bottom")
    return ranked.select("product_id", "product_name", "state",
                         F.col("_total").cast("double").alias("total_sales"),
                         "rank_top", "rank_bottom")


# The columns tried, in order, as a mart's guessed key for the manifest.
MANIFEST_KEY_CANDIDATES = ("row_id", "customer_id", "product_id", "state")


def mart_manifest(marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: row count and distinct count of the first candidate key column present."""
    parts = []
    for name, mart in marts.items():
        key = next((c for c in MANIFEST_KEY_CANDIDATES if c in mart.columns), None)
        distinct = F.count_distinct(key) if key else F.count(F.lit(1))
        parts.append(mart.agg(F.lit(name).alias("mart_name"),
                              F.count(F.lit(1)).cast("bigint").alias("row_count"),
                              distinct.cast("bigint").alias("distinct_key_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
