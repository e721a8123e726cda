"""Distributed row numbering and dense ranking without an unpartitioned window.

Numbering a whole table in a sort order (surrogate keys, ranks over all products) would put
every row into one task with `row_number().over(Window.orderBy(...))`. Instead the rows are
range-partitioned on the sort order, each partition is sorted locally, and a row's number
is its position in its partition plus the row counts of the partitions before it. Only the
per-partition counts (one row per partition and group) meet in a window.

The range boundaries come from sampling, so the partitioned rows are stored in a scratch folder
before their counts and positions are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.schemas import ROW_UID
from ordermill.sinks.warehouse_store import stored

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def ensure_checkpoint_dir(spark) -> None:
    """Use the cluster's spark.checkpoint.dir; fail clearly when none is configured."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(configured)


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on equally named columns with NULL equal to NULL; keeps the left copies."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c)
                             for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_r_{c}" for c in cols])


# Key hashes, of 8 bytes each, that are sent to every task, at most.
MAX_SENT_HASHES = 8_000_000


def split_by_keys(rows: DataFrame, keys: Sequence[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is surely not among those whose `key_hash` is in `hashes`, which should be
    stored, and all others. No row is shuffled.

    The others need an exact comparison, as keys may share a hash. With more than MAX_SENT_HASHES
    hashes they are all the rows.
    """
    if hashes.limit(MAX_SENT_HASHES + 1).count() > MAX_SENT_HASHES:
        return rows.where(F.lit(False)), rows
    listed = F.broadcast(hashes.select("key_hash").distinct())
    return tuple(rows.join(listed, key_hash(keys) == F.col("key_hash"), how) for how in ("left_anti", "left_semi"))


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


def with_tags(rows: DataFrame, tags: DataFrame) -> DataFrame:
    """The rows whose stored tag is among `tags`.

    The tags are packed into one bit each, 64 to a number. Only these numbers are sent to the tasks; no
    row is shuffled, however many there are.
    """
    word, bit = F.shiftright(ROW_UID, 6), F.col(ROW_UID).bitwiseAND(F.lit(63)).cast("int")
    packed = tags.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"))
    packed = stored(packed.groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    return (rows.withColumn("_word", word).join(F.broadcast(packed), "_word")
                .where(F.getbit("_bits", bit) == 1).select(*rows.columns))


def _positions(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    return stored(placed).withColumns({
        "_pid": F.shiftright(F.col("_mid"), _POSITION_BITS),
        "_pos": F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK)),
    }).drop("_mid")


def number_rows(df: DataFrame, order: Sequence[Column], out: str,
                start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add `out` = start, start+1, ... following `order` (which should be unique per row)."""
    placed = _positions(df, order, partitions)
    stats = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = placed.join(F.broadcast(stats), "_pid")
    number = (F.col("_off") + F.col("_pos") - F.col("_p0")).cast("bigint") + start_col
    return numbered.withColumn(out, number.cast("bigint")).drop("_pid", "_pos", "_n", "_p0", "_off")


def dense_rank_within(df: DataFrame, groups: Sequence[str], value: str, value_order: Column,
                      out: str, partitions: int | None = None) -> DataFrame:
    """Add `out`, the dense rank of `value` within each group, in `value_order`.

    NULL group values form a group of their own. The distinct (group, value) pairs are
    numbered by `number_rows`-style positions with offsets per group.
    """
    vals = df.select(*groups, value).distinct()
    order = [F.col(g).asc_nulls_first() for g in groups] + [value_order]
    placed = _positions(vals, order, partitions)
    stats = placed.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_pos").alias("_p0"))
    before = (Window.partitionBy(*groups).orderBy("_pid")
                    .rowsBetween(Window.unboundedPreceding, -1))
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = join_null_safe(placed, stats, ["_pid", *groups])
    ranked = ranked.select(*groups, value,
                           (F.col("_off") + F.col("_pos") - F.col("_p0") + 1)
                           .cast("bigint").alias(out))
    return join_null_safe(df, ranked, [*groups, value])


def median_within(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """The exact median of `value` per non-null group; the mean of the middle two for an even count.

    Equal values are counted first. The counted values are sorted over all tasks, so a group with
    very many different values is spread over several of them.
    """
    counted = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = _positions(counted, [F.col(group), F.col(value)], None)
    parts = placed.groupBy("_pid", group).agg(F.sum("_n").alias("_part"))
    parts = parts.withColumns({
        "_before": F.sum("_part").over(Window.partitionBy(group).orderBy("_pid")) - F.col("_part"),
        "_all": F.sum("_part").over(Window.partitionBy(group))}).drop("_part")
    up_to = F.sum("_n").over(Window.partitionBy("_pid", group).orderBy("_pos")) + F.col("_before")
    ranked = placed.join(parts, ["_pid", group]).withColumn("_up_to", up_to)

    def covers(rank: Column) -> Column:
        return (F.col("_up_to") >= rank) & (F.col("_up_to") - F.col("_n") < rank)

    middle = ranked.where(covers(F.floor((F.col("_all") + 1) / 2)) | covers(F.floor(F.col("_all") / 2) + 1))
    return middle.groupBy(group).agg(((F.min(value) + F.max(value)) / 2).alias(out))
