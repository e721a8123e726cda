"""KPIs of the glossary at their grains: totals, margins, ranks, delivery days, customers.

Multi-grain KPIs emit one (grain, grain_value) pair per fact row and grain and aggregate
once, so a single scan of the star serves every grain; distinct counts aggregate in two
levels (grain value and customer first) to stay exact and skew-tolerant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.marts import products_by_state
from ordermill.operators.ranking import dense_rank_within

MEASURE_GRAINS = (("month", "month"), ("state", "state"), ("product", "product_id"),
                  ("customer", "customer_id"), ("segment", "segment"))
CUSTOMER_GRAINS = (("month", "month"), ("state", "state"), ("segment", "segment"))


def _by_grain(df: DataFrame, grains, *carry: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(g).alias("grain"), F.col(c).cast("string")
                               .alias("grain_value")) for g, c in grains])
    return df.select(F.inline(pairs), *carry)


def measures_by_grain(star_rows: DataFrame) -> DataFrame:
    """Total sales, quantity, profit and profit margin at each glossary grain."""
    g = (_by_grain(star_rows, MEASURE_GRAINS, "sales", "quantity", "profit")
         .groupBy("grain", "grain_value")
         .agg(F.sum("sales").alias("_s"), F.sum("quantity").alias("_q"),
              F.sum("profit").alias("_p")))
    return g.select("grain", "grain_value", F.col("_s").cast("double").alias("total_sales"),
                    F.col("_q").cast("bigint").alias("total_quantity"),
                    F.col("_p").cast("double").alias("total_profit"),
                    F.try_divide(F.col("_p").cast("double"), F.col("_s").cast("double"))
                     .alias("profit_margin"))


def distinct_customers(star_rows: DataFrame) -> DataFrame:
    """Exact distinct customers per month, per state and per segment (NULL is a value)."""
    pairs = _by_grain(star_rows, CUSTOMER_GRAINS, "customer_sk").distinct()
    return pairs.groupBy("grain", "grain_value").agg(
        F.count("customer_sk").cast("bigint").alias("distinct_customers"))


def approx_customers_by_state_month(fact: DataFrame, places: DataFrame,
                                    rsd: float = 0.01) -> DataFrame:
    """Distinct customers per state and month estimated with HyperLogLog++ (relative sd)."""
    rows = fact.join(places.select("geography_sk", "state"), "geography_sk", "inner")
    return (rows.withColumn("month", F.date_format("order_date", "yyyy-MM"))
                .groupBy("state", "month")
                .agg(F.approx_count_distinct("customer_sk", rsd).cast("double")
                     .alias("approx_customers")))


def delivery_days_by_state(fact: DataFrame, places: DataFrame) -> DataFrame:
    rows = fact.join(places.select("geography_sk", "state"), "geography_sk", "inner")
    return rows.groupBy("state").agg(
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count("delivery_days").cast("bigint").alias("dated_count"))


def delivery_days_by_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Average delivery days per product, dense-ranked slowest-first and fastest-first."""
    per = (fact.join(products.select("product_sk", "product_id", "product_name"),
                     "product_sk", "inner")
               .groupBy("product_id", "product_name")
               .agg(F.avg("delivery_days").cast("double").alias("avg_delivery_days")))
    v = "avg_delivery_days"
    per = dense_rank_within(per, [], v, F.col(v).desc_nulls_first(), "rank_slowest")
    per = dense_rank_within(per, [], v, F.col(v).asc_nulls_last(), "rank_fastest")
    return per.select("product_id", "product_name", v, "rank_slowest", "rank_fastest")


def top_bottom_products(fact: DataFrame, products: DataFrame, places: DataFrame,
                        n: int = 5) -> DataFrame:
    """products_by_state rows within the top n or the bottom n of their state (ties kept)."""
    pbs = products_by_state(fact, products, places)
    return pbs.where((F.col("rank_top") <= n) | (F.col("rank_bottom") <= n))


def monthly_sales_by_state(fact: DataFrame, places: DataFrame) -> DataFrame:
    rows = fact.join(places.select("geography_sk", "state"), "geography_sk", "inner")
    return (rows.withColumn("month", F.date_format("order_date", "yyyy-MM"))
                .groupBy("state", "month")
                .agg(F.sum("sales").cast("double").alias("total_sales")))
