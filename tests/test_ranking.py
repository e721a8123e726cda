"""Distributed numbering and dense ranks against a brute-force computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ordermill.operators.clean import next_present
from ordermill.operators.ranking import dense_rank_within, number_rows


def _values(seed, n):
    rnd = random.Random(seed)
    groups = ["g1", "g2", None, "g3"]
    return [(rnd.choice(groups), None if rnd.random() < 0.1 else rnd.randint(-5, 30), i)
            for i in range(n)]


def test_number_rows_matches_sorted_order(spark):
    rows = [(f"k{random.Random(1).randint(0, 10**6) + i:08d}",) for i in range(500)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r["k"]: r["n"] for r in number_rows(df, [F.col("k").asc()], "n", start=11,
                                               partitions=5).collect()}
    expected = {k: i + 11 for i, (k,) in enumerate(sorted(rows))}
    assert got == expected


def _brute_dense(rows, descending, nulls_first):
    out = {}
    by_group = {}
    for g, v, i in rows:
        by_group.setdefault(g, set()).add(v)
    for g, vals in by_group.items():
        nums = sorted((v for v in vals if v is not None), reverse=descending)
        order = ([None] if None in vals and nulls_first else []) + nums + \
                ([None] if None in vals and not nulls_first else [])
        for rank, v in enumerate(order, start=1):
            out[(g, v)] = rank
    return {i: out[(g, v)] for g, v, i in rows}


def test_dense_rank_within_groups(spark):
    rows = _values(7, 400)
    df = spark.createDataFrame(rows, "g string, v int, i int").repartition(6)
    top = dense_rank_within(df, ["g"], "v", F.col("v").desc_nulls_first(), "r", partitions=4)
    got = {r["i"]: r["r"] for r in top.collect()}
    assert got == _brute_dense(rows, descending=True, nulls_first=True)
    bottom = dense_rank_within(df, ["g"], "v", F.col("v").asc_nulls_last(), "r", partitions=3)
    got = {r["i"]: r["r"] for r in bottom.collect()}
    assert got == _brute_dense(rows, descending=False, nulls_first=False)


def test_dense_rank_over_everything(spark):
    rows = [(None, v, i) for (_, v, i) in _values(3, 200)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    got = {r["i"]: r["r"] for r in dense_rank_within(
        df, [], "v", F.col("v").desc_nulls_first(), "r").collect()}
    assert got == _brute_dense(rows, descending=True, nulls_first=True)


def test_next_present_across_buckets(spark):
    ids = [1, 2, 3, 70000, 70001, 200000, 5_000_000_000, 5_000_000_001, -3, -1]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r["id"]: r["next_id"] for r in next_present(df).collect()}
    s = sorted(ids)
    assert got == {a: (s[i + 1] if i + 1 < len(s) else None) for i, a in enumerate(s)}
