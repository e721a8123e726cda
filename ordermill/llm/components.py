"""Connected components of a link table, without collecting links or components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ranking import ensure_checkpoint_dir


def smallest_reachable(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    Alternates the large-star and small-star steps: each round joins every node with its
    smallest neighbour, so the links turn into one star per component in about log(n) rounds.
    Every round is written to the session's checkpoint folder, which cuts the lineage and
    survives lost executors. Self links, repeated links and links with a null end are ignored;
    an empty link table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("low")))
             .distinct().checkpoint())
    before = _summary(stars)
    while True:
        both = stars.union(stars.select("low", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (both.join(least, "node").where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())
        least = large.groupBy("node").agg(F.min("other").alias("low"))
        stars = (large.join(least, "node").where(F.col("other") != F.col("low"))
                 .select("other", "low").union(least).toDF("node", "low").distinct().checkpoint())
        after = _summary(stars)
        if after == before:
            return stars.withColumnRenamed("low", "component")
        before = after


def _summary(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low")),
                           F.bit_xor(F.xxhash64("low", "node"))).first())
