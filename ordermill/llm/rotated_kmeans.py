"""Exact centroid clustering of vectors, with most distances ruled out by a rotated summary.

Components are turned into whole numbers, so assignments and centroids come out the same on every
run and every cluster. The vectors are rotated onto their principal axes once; each keeps its
leading coordinates and the length of the rest. For a vector and a centroid, the squared distance
of the leading coordinates plus the squared difference of the two rest lengths is never more than
their true squared distance. A centroid whose bound exceeds the distance to another one can't be the
nearest. The exact distance in whole numbers is worked out only for those left.

Every round is one pass over the stored vectors. It sends back sums for each centroid, added up
within every task first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.columns import free_name
from ordermill.session import ship_code
from ordermill.sinks.warehouse_store import scratch_root

#: Whole components beyond this size could make a squared distance too large for a long.
LARGEST_COMPONENT = 1 << 27
#: Share of the squared lengths by which rounding can lift a bound above the true distance, at most.
SLACK = 1e-6
LEADING = 8
MAX_CENTROIDS = 4096
VECTORS_AT_ONCE = 8192


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """The rows of a binary column as a matrix."""
    rows = b"".join(column.to_pylist())
    return np.frombuffer(rows, kind).reshape(-1, width) if rows else np.empty((0, width), kind)


def whole_vectors(df: DataFrame, vector_col: str, dims: int, scale: int) -> DataFrame:
    """The rows whose vector has `dims` components, none null, NaN or infinite, with column `units`:
    floor(scale * component) for each, as little-endian 32-bit integers."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = df.where(F.coalesce((F.size(x) == dims) & finite, F.lit(False)))
    fits = F.forall(x, lambda v: F.abs(v.cast("double") * scale) < LARGEST_COMPONENT)

    @F.pandas_udf("binary")
    def units(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            whole = np.floor(np.array(vectors.tolist(), np.float64).reshape(-1, dims) * scale).astype("<i4")
            yield pd.Series([row.tobytes() for row in whole])

    checked = F.when(fits, x).otherwise(F.raise_error(F.lit(f"{vector_col} has components too large to compare")))
    return kept.select("*", units(checked.cast("array<double>")).alias("units"))


def principal_axes(stored: DataFrame, dims: int, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all vectors and their `leading` principal axes, as columns.

    Every task adds up its vectors and their products; one row of sums for each component is
    collected.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            x = _matrix(batch.column(0), "<i4", dims).astype(np.float64)
            x = np.hstack([x, np.ones((len(x), 1))])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(dims + 1), pa.int32()), *map(pa.array, total)],
                                         ["at", *names])

    names = [f"s{i}" for i in range(dims + 1)]
    schema = "at int, " + ", ".join(f"{n} double" for n in names)
    sums = stored.select("units").mapInArrow(moments, schema).groupBy("at").agg(*[F.sum(n).alias(n) for n in names])
    total = np.array([row[1:] for row in sums.orderBy("at").collect()])
    if not len(total) or not total[-1, -1]:
        return np.zeros(dims), np.eye(dims)[:, :leading]
    mean = total[-1, :-1] / total[-1, -1]
    _, axes = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :leading]


def rotate(units: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Leading coordinates on the axes and, last, the length of the part outside them."""
    centred = units - mean
    lead = centred @ axes
    rest = np.sqrt(np.maximum((centred ** 2).sum(1) - (lead ** 2).sum(1), 0))
    return np.column_stack([lead, rest])


def nearest(units: np.ndarray, rotated: np.ndarray, centroids: np.ndarray,
            turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of every vector's nearest centroid, the smaller one on ties, and the squared
    distance. `rotated` and `turned` are the summaries of the vectors and of the centroids."""
    size = (rotated ** 2).sum(1)[:, None] + (turned ** 2).sum(1)
    bound = np.maximum(size - 2 * rotated @ turned.T, 0) - SLACK * (size + 1)
    rows = np.arange(len(units))

    def distance(at: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        gap = units[at].astype(np.int64) - centroids[centroid]
        return np.einsum("ij,ij->i", gap, gap)

    best = bound.argmin(1)
    least = distance(rows, best)
    bound[rows, best] = np.inf
    for c in range(len(centroids)):
        at = np.flatnonzero(bound[:, c] <= least)
        if len(at):
            found = distance(at, np.full(len(at), c))
            closer = (found < least[at]) | ((found == least[at]) & (c < best[at]))
            best[at[closer]], least[at[closer]] = c, found[closer]
    return best, least


def cluster_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dims: int = 64,
                    centroids: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3,
                    leading: int = LEADING) -> DataFrame:
    """Cluster vectors around centroids: id, cluster, distance (squared), centroid (array of long).

    Vectors that are null, have another number of components, or hold null or non-finite ones are left
    out. Each component becomes floor(scale * component); beyond 2^27 an error is raised. The first
    centroids are the vectors with the smallest SHA-256 of "seed:id"; with fewer vectors there are fewer
    centroids. Every round assigns the vectors to their nearest centroid, the smaller number on ties,
    and moves each centroid to the floored mean of its vectors; one without vectors stays. A last
    assignment follows. Repeated rows count each on its own; an empty table stays empty.
    """
    if centroids > MAX_CENTROIDS:
        raise ValueError(f"at most {MAX_CENTROIDS} centroids")
    spark = df.sparkSession
    ship_code(spark, "ordermill")
    folder = scratch_root(spark, "clusters")
    key, leading = "vector_id", min(leading, dims)
    vectors = whole_vectors(df.select(F.col(id_col).alias(key), F.col(vector_col).alias("vector")), "vector", dims, scale)
    vectors.select(key, "units").write.parquet(f"{folder}/units")
    stored = spark.read.parquet(f"{folder}/units")
    mean, axes = principal_axes(stored, dims, leading)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = rotate(_matrix(batch.column(1), "<i4", dims), mean, axes).astype("<f4")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r.tobytes() for r in rotated], pa.binary())],
                                             [key, "units", "rotated"])

    id_type = stored.schema[key].dataType.simpleString()
    stored.mapInArrow(summarise, f"{key} {id_type}, units binary, rotated binary").write.parquet(f"{folder}/rotated")
    stored = spark.read.parquet(f"{folder}/rotated")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = stored.select("units", order.alias("order")).orderBy("order", "units").limit(centroids).collect()
    centres = np.array([np.frombuffer(row["units"], "<i4") for row in first], np.int64).reshape(-1, dims)

    def assigned(batch: pa.RecordBatch, units: int) -> Iterator[tuple]:
        turned = rotate(centres, mean, axes)
        for at in range(0, batch.num_rows, VECTORS_AT_ONCE):
            part = batch.slice(at, VECTORS_AT_ONCE)
            x = _matrix(part.column(units), "<i4", dims)
            yield part, x, *nearest(x, _matrix(part.column(units + 1), "<f4", leading + 1).astype(np.float64), centres, turned)

    names = ["n", *[f"s{i}" for i in range(dims)]]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), dims + 1), np.int64)
        for batch in batches:
            for _, x, best, _ in assigned(batch, 0):
                for c in np.unique(best):
                    mine = x[best == c]
                    sums[c] += [len(mine), *mine.sum(0, dtype=np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centres)), pa.int32()), *map(pa.array, sums.T)],
                                         ["cluster", *names])

    for _ in range(rounds if len(centres) else 0):
        sums = stored.select("units", "rotated").mapInArrow(
            add_up, "cluster int, " + ", ".join(f"{n} long" for n in names))
        moved = centres.copy()
        for row in sums.groupBy("cluster").agg(*[F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names]).collect():
            if row["n"]:
                moved[row["cluster"]] = [int(s) // int(row["n"]) for s in row[2:]]
        if (moved == centres).all():
            break  # further rounds would change nothing
        centres = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, best, least in assigned(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(best.astype(np.int32)), pa.array(least)],
                                                 [key, "cluster", "distance"])

    found = stored.mapInArrow(assign, f"{key} {id_type}, cluster int, distance long")
    table = spark.createDataFrame([(c, centre.tolist()) for c, centre in enumerate(centres)],
                                  "cluster int, centroid array<long>")
    return found.join(F.broadcast(table), "cluster").select(F.col(key).alias(id_col), "cluster", "distance", "centroid")


def with_inertia(clustered: DataFrame) -> DataFrame:
    """Add cluster_inertia and inertia: the squared distances summed over the cluster and over all."""
    by_cluster, whole = (free_name(clustered, n) for n in ("cluster_inertia", "inertia"))
    sums = clustered.groupBy("cluster").agg(F.sum("distance").alias(by_cluster)).collect()  # a row for each centroid
    rows = [(row[0], row[1], sum(r[1] for r in sums)) for row in sums]
    table = clustered.sparkSession.createDataFrame(rows, f"cluster int, {by_cluster} long, {whole} long")
    return clustered.join(F.broadcast(table), "cluster")
