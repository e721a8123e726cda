"""Every stage of the corpus pipeline on its own, over texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

COLUMNS = "doc_id long, text string, source string, extra int"
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "l")]


def _text(random_, low=20, high=80):
    return [random_.choice(WORDS) for _ in range(random_.randint(low, high))]


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Texts of which every third is noise and every fifth holds insults, and the folder of their labels."""
    random_, rows, labels = random.Random(11), [], []
    for i in range(600):
        words = _text(random_)
        if i % 5 == 0:
            for _ in range(3):
                words.insert(random_.randrange(len(words)), random_.choice(["fool", "nitwit", "dimwit"]))
        rows.append((i, " ".join(w + "&&&" * (i % 3 == 0) for w in words), "web", i))
        labels.append((i, int(i % 3 != 0), int(i % 5 == 0)))
    folder = str(tmp_path_factory.mktemp("labelled"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.createDataFrame(rows, COLUMNS).checkpoint(), folder


def _ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_classifiers_drop_what_they_reject_and_nothing_else(spark, labelled):
    docs, folder = labelled
    good = cp.keep_good_texts(spark, docs, folder)
    clean = cp.drop_toxic_texts(spark, docs, folder)
    assert good.columns == clean.columns == docs.columns
    assert len(_ids(good) ^ {i for i in range(600) if i % 3}) <= 6
    assert len(_ids(clean) ^ {i for i in range(600) if i % 5}) <= 6


def test_one_text_of_each_group_of_copies_stays(spark):
    random_ = random.Random(12)
    texts = [_text(random_, 300, 400) for _ in range(30)]
    rows = [(i, " ".join(t), "web", i) for i, t in enumerate(texts)]
    rows += [(100 + i, " ".join(t), "web", i) for i, t in enumerate(texts[:10])]
    rows += [(200 + i, " ".join(t).upper(), "books", i) for i, t in enumerate(texts[:5])]
    rows += [(300, None, "web", 0), (301, "", "web", 0)]
    kept = cp.drop_copies(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(30), 300]


def test_mixing_repeats_small_sources_and_loses_no_document(spark):
    rows = [(i, "a b c d", "big", i) for i in range(4000)] + [(10_000 + i, "a b c d", "small", i) for i in range(400)]
    docs = spark.createDataFrame(rows, COLUMNS)
    mixed = cp.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    counts = {r["source"]: (r["n"], r["ids"]) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert counts["big"] == (4000, 4000) and counts["small"][1] == 400 and 780 <= counts["small"][0] <= 800


def test_tokens_decode_to_the_text(spark):
    rows = [(0, "Hello  world\n", "web", 0), (1, None, "web", 0), (2, "", None, 0), (3, "été 東京 🙂", "web", 0)]
    got = {r["doc_id"]: r for r in cp.tokenize(spark, spark.createDataFrame(rows, COLUMNS), "").collect()}
    assert {i: r["text"] for i, r in got.items()} == {i: text or "" for i, text, _, _ in rows}
    assert all(r["n_tokens"] == len(r["ids"]) for r in got.values()) and got[1]["ids"] == []
