"""Temperature mixing of sources, with DataFrame operations only.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the natural shares, 0
gives every source the same. The exponent is searched by bisection: the smallest one, so the
flattest mix, for which no source is repeated more often than allowed, or the one at which the
weights reach a wanted entropy.

The weights are realised as passes over each source. Every pass deals the documents to blocks by
a new hash; whole passes use all blocks, and the last one stops at the block where the source's
token budget ends. A row's position is how far its source has got by then, so every stretch of
the rows in order of position holds the sources at their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermill.llm.columns import free_name
from ordermill.operators.ranking import ensure_checkpoint_dir, join_null_safe

BLOCKS = 1024
SLICES, ROUNDS = 32, 5
MAX_BROADCAST_SOURCES = 1_000_000


def token_count(text: Column) -> Column:
    """Words at white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def source_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                   max_repeats: float = 4.0, target_entropy: float | None = None,
                   budget_tokens: int | None = None) -> DataFrame:
    """(source, tokens, weight, passes) for every source, null included.

    `passes` is how often the source's documents are used. Without a budget the smallest one is
    taken that uses every document at least once; a source without tokens is used once. With
    target_entropy (in nats) the exponent follows it instead of max_repeats.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = (docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(token_count(F.col(text_col))).alias("tokens"))
             .checkpoint())
    filled = sizes.where("tokens > 0")
    total = filled.agg(F.sum("tokens")).first()[0] or 0
    share = F.log(F.col("tokens") / F.lit(float(max(total, 1))))
    low, high = 0.0, 1.0
    for _ in range(ROUNDS if total else 0):  # each round halves the range SLICES.bit_length() - 1 times at once
        tried = [low + (high - low) * k / SLICES for k in range(SLICES + 1)]
        power = F.exp(F.col("exponent") * F.col("share"))
        rows = (filled.select(share.alias("share"), F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
                .groupBy("exponent").agg(F.sum(power).alias("whole"), F.sum(power * F.col("exponent") * F.col("share")).alias("mean"),
                                         F.max(power / F.exp("share")).alias("most"), F.min(power / F.exp("share")).alias("least"))
                .orderBy("exponent").collect())
        if target_entropy is not None:
            fits = [r["exponent"] for r in rows if _log(r["whole"]) - r["mean"] / r["whole"] <= target_entropy]
        else:
            fits = [r["exponent"] for r in rows if max_repeats + 1e-9 >= (
                r["most"] / r["least"] if budget_tokens is None else r["most"] / r["whole"] * budget_tokens / total)]
        high = fits[0] if fits else 1.0
        low = max([t for t in tried if t < high], default=high)
    power = F.exp(F.lit(high) * share)
    sums = filled.agg(F.sum(power), F.min(power / F.col("tokens"))).first() if total else (1.0, 1.0)
    budget = float(budget_tokens) if budget_tokens is not None else sums[0] / sums[1] if total else 0.0
    weight = F.when(F.col("tokens") > 0, power / F.lit(sums[0])).otherwise(0.0)
    return sizes.select("source", "tokens", weight.alias("weight"),
                        F.when(F.col("tokens") > 0, F.round(weight * F.lit(budget) / F.col("tokens"), 9))
                        .otherwise(1.0).alias("passes"))


def _log(x: float) -> float:
    from math import log

    return log(x)


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                seed: int = 0, **target) -> DataFrame:
    """Every column of docs, each row once per use, with struct `mix`: pass, block, position, weight.

    The struct's name gets underscores in front if docs has such a column. `target` is passed to
    source_weights. Rows with equal ids fall into the same blocks; an empty table stays empty.
    """
    weights = source_weights(docs, source_col, text_col, **target).checkpoint()
    block = lambda at: F.pmod(F.xxhash64(F.col(id_col), at, F.lit(seed)), F.lit(BLOCKS)).cast("int")
    plan = weights.withColumn("whole", F.floor("passes"))
    small = weights.count() <= MAX_BROADCAST_SOURCES
    plan = F.broadcast(plan) if small else plan

    keyed = docs.select(F.col(source_col).alias("source"), F.col(id_col), token_count(F.col(text_col)).alias("words"))
    last = (join_null_safe(keyed, plan, ["source"]).where(F.col("passes") > F.col("whole"))
            .groupBy("source", "tokens", "passes", "whole", block(F.col("whole")).alias("block"))
            .agg(F.sum("words").alias("words")))
    before = Window.partitionBy("source").orderBy("block")  # BLOCKS rows at most for each source
    cuts = (last.withColumn("used", F.sum("words").over(before) - F.col("words") / 2)
            .where(F.col("used") <= (F.col("passes") - F.col("whole")) * F.col("tokens"))
            .groupBy("source").agg((F.max("block") + 1).alias("cut")))
    plan = join_null_safe(weights.withColumn("whole", F.floor("passes")), cuts, ["source"], "left")
    plan = plan.select(F.struct("source", "weight", "passes", "whole", F.coalesce("cut", F.lit(0)).alias("cut"))
                       .alias("plan"))
    name = free_name(docs, "mix")
    names = [free_name(docs, n) for n in ("plan", "pass")]
    plan = plan.withColumnRenamed("plan", names[0])
    plan_of = lambda field: F.col(f"`{names[0]}`.{field}")
    used = (docs.join(F.broadcast(plan) if small else plan, docs[source_col].eqNullSafe(plan_of("source")))
            .withColumn(names[1], F.explode(F.sequence(F.lit(0).cast("long"), plan_of("whole"))))
            .where((F.col(names[1]) < plan_of("whole")) | (block(F.col(names[1])) < plan_of("cut"))))
    at = block(F.col(names[1]))
    return used.select(*[docs[c] for c in docs.columns], F.struct(
        F.col(names[1]).alias("pass"), at.alias("block"),
        ((F.col(names[1]) + at / BLOCKS) / plan_of("passes")).alias("position"), plan_of("weight").alias("weight")).alias(name))
