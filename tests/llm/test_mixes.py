"""Source mixing, chat perspectives and the corpus pipeline over small rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ordermill.llm.mixing import mix_sources, source_weights


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "a b c d", "big", 1) for i in range(8000)] + [(10_000 + i, "a b", "small", 1) for i in range(2000)]
    rows += [(20_000 + i, "a b c d", None, 1) for i in range(2000)] + [(30_000, None, "mute", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mix int")


def test_weights_reach_the_repeat_limit_and_the_entropy(docs):
    rows = {r["source"]: r for r in source_weights(docs, max_repeats=2.0).collect()}
    assert abs(rows["small"]["passes"] - 2) < 1e-3 and abs(rows["big"]["passes"] - 1) < 1e-6
    assert abs(sum(r["weight"] for r in rows.values()) - 1) < 1e-9 and rows["mute"]["passes"] == 1
    weights = [r["weight"] for r in source_weights(docs, target_entropy=1.0).collect() if r["weight"]]
    assert abs(-sum(w * math.log(w) for w in weights) - 1.0) < 1e-3


def test_every_document_is_used_and_budgets_are_kept(docs):
    used = mix_sources(docs, max_repeats=1.5)
    assert used.columns == [*docs.columns, "_mix"]
    rows = {r["source"]: r for r in used.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids"),
                                                              F.max("_mix.position").alias("end")).collect()}
    assert {s: r["ids"] for s, r in rows.items()} == {"big": 8000, "small": 2000, None: 2000, "mute": 1}
    assert abs(rows["small"]["n"] - 3000) < 20 and rows["small"]["end"] <= 1.01
    half = mix_sources(docs, budget_tokens=22_000, max_repeats=4.0).select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert abs(half - 22_000) < 500
    assert mix_sources(docs.limit(0)).count() == 0


def test_pipeline(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    whole = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert 0 < out.select("doc_id").distinct().count() < whole.count()
    same = out.join(whole.select("doc_id", F.col("text").alias("raw")), "doc_id")
    assert same.where(~F.col("text").eqNullSafe(F.coalesce("raw", F.lit("")))).count() == 0
