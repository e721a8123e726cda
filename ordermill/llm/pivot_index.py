"""Near-duplicate vectors through a pivot-permutation index.

Reference vectors (pivots) are picked far apart from a bounded sample. Every vector is described
by its nearest pivots in order; an inverted list per pivot holds the vectors that name it. Two
vectors are compared if they share at least `min_shared` of their nearest pivots, at the list of
the smallest pivot they share, and their cosine is verified in double precision. Vectors of different
lengths are never compared: each length has pivots of its own, or one list if it is rare.

The list of a pivot that very many vectors name is split by their further pivots: two vectors that
are to be compared there share one of these as well. Long lists are cut into blocks that are compared
two by two, so no task holds more than two blocks. A task returns how many copies each vector links to and a spanning forest, never the
pairs. Equal vectors are merged first and counted as copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.components import smallest_reachable
from ordermill.operators.ranking import ensure_checkpoint_dir

MAX_PIVOTS, SAMPLE_PER_PIVOT = 4096, 4
BLOCK_ROWS = 2048
#: Lists of more blocks are split by a second pivot. This changes the work, never the links.
SPLIT_BLOCKS = 4
NO_PIVOT = -1


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, by their largest component first so that squares stay finite."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(1, keepdims=True))


def pick_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Farthest-first choice: each pivot is the sampled vector least like those before it."""
    chosen, likeness = [0], sample @ sample[0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(likeness.argmin()))
        likeness = np.maximum(likeness, sample @ sample[chosen[-1]])
    return sample[chosen]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, nearest: int = 8,
                           min_shared: int = 2, pivots: int | None = None,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per input row: id, n_links (other vectors linked directly) and component_id.

    Vectors link at a cosine of at least `threshold`. Null or zero vectors and those with null or
    non-finite components link with nothing, and so do vectors of different lengths. component_id is the
    smallest id reachable over links, the row's own included. `pivots`, for each length, defaults to
    four times the root of the number of distinct vectors, up to MAX_PIVOTS, fitted on SAMPLE_PER_PIVOT
    sampled vectors for each. Up to BLOCK_ROWS vectors of a length are all compared. Ids must be unique
    and not null. Other columns are not carried.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where(finite & F.exists("vector", lambda x: x != 0))
    classes = sound.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()

    sizes = classes.groupBy(F.size("vector").alias("size")).count().collect()  # one row for each length
    chosen, first_list = {}, 0  # from a length to the number of its first list and its pivots
    for size, n in sorted(sizes):
        if n <= BLOCK_ROWS:
            chosen[size] = first_list, None
            first_list += nearest
            continue
        wanted = pivots or min(MAX_PIVOTS, max(16, math.ceil(4 * math.sqrt(n))))
        sample = (classes.where(F.size("vector") == size).orderBy(F.xxhash64("id")).limit(wanted * SAMPLE_PER_PIVOT)
                  .select("vector").collect())
        chosen[size] = first_list, pick_pivots(unit(np.array([r[0] for r in sample])), wanted).T.copy()
        first_list += wanted
    shared = spark.sparkContext.broadcast(chosen)

    def describe(batches):
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].map(len)):
                first_list, found = shared.value[size]
                for at in range(0, len(same), 1024):
                    part = same.iloc[at:at + 1024]
                    if found is None:
                        near = np.tile(np.arange(nearest), (len(part), 1))
                    else:
                        likeness = unit(np.stack(part["vector"].to_numpy())) @ found
                        near = np.argsort(-likeness, axis=1, kind="stable")[:, :nearest]
                    yield part.assign(pivots=list((first_list + near).astype(np.int32)))

    described = classes.mapInPandas(describe, f"{_schema(classes)}, pivots array<int>").checkpoint()
    needed = min(min_shared, nearest)
    postings = described.withColumn("pivot", F.explode("pivots"))
    lists = postings.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    further = F.filter("pivots", lambda p: p > F.col("pivot"))
    whole = F.lit(needed < 2) | (F.col("blocks") <= SPLIT_BLOCKS)
    postings = (postings.join(F.broadcast(lists), "pivot")  # one row per pivot
                .withColumn("second", F.explode(F.when(whole, F.array(F.lit(NO_PIVOT))).otherwise(further))).drop("blocks"))
    lists = postings.groupBy("pivot", "second").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    blocks = (postings.join(lists, ["pivot", "second"])
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("pivot", "second", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "id", "copies", "vector", "pivots"))

    def compare(key, group):
        return _linked_in_blocks(group, key[0], key[1], key[2] == key[3], threshold, needed)

    found = (blocks.groupBy("pivot", "second", "low", "high")
             .applyInPandas(compare, "id long, links long, root long").checkpoint())
    components = smallest_reachable(found, "id", "root")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (classes.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left")
               .select(F.col("vector").alias("same"), F.coalesce("component", "id").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return rows.join(classes, F.col("vector") == F.col("same"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _linked_in_blocks(group: pd.DataFrame, pivot: int, second: int, one_block: bool, threshold: float,
                      min_shared: int) -> pd.DataFrame:
    """Links between two blocks of a pivot's list: id, copies linked, smallest id joined here.

    In a list split by a second pivot, these are the links of vectors that share no pivot between the two.
    """
    group = group.sort_values("id", ignore_index=True)
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    vectors, near = unit(np.stack(group["vector"].to_numpy())), np.stack(group["pivots"].to_numpy())
    side = group["block"].to_numpy()
    left = np.arange(len(ids)) if one_block else np.flatnonzero(side == side.min())
    right = left if one_block else np.flatnonzero(side != side.min())
    close = vectors[left] @ vectors[right].T >= threshold
    if one_block:
        np.fill_diagonal(close, False)
    rows, columns = close.any(1), close.any(0)
    left, right, close = left[rows], right[columns], close[rows][:, columns]
    common = np.zeros(close.shape, np.int8)
    earlier = lambda p: (p < max(pivot, second)) & (p != pivot)
    for p in near[left].T:
        for q in near[right].T:
            same = p[:, None] == q[None, :]
            common += same
            close &= ~(same & earlier(p)[:, None])  # found in the list of that smaller pivot
    close &= common >= min_shared
    links = np.zeros(len(ids), np.int64)
    links[left] += close @ copies[right]
    if not one_block:
        links[right] += copies[left] @ close

    root = np.arange(len(ids))
    while close.size:
        before = root.copy()
        low = np.where(close, root[right][None, :], len(ids)).min(1)
        root[left] = np.minimum(root[left], low)
        low = np.where(close, root[left][:, None], len(ids)).min(0)
        root[right] = np.minimum(root[right], low)
        if (root == before).all():
            break
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})
