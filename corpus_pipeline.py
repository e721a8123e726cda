"""From raw documents to a deduplicated, mixed and tokenized training corpus.

STAGES are applied in order; each takes (spark, docs, folder), where docs is what the stage
before has stored, and folder holds the labels that the classifiers learn from. All stages but
the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.byte_pairs import encode_decode, read_tokenizer
from ordermill.llm.mixing import mix_sources
from ordermill.llm.quality_svm import fit_quality, quality_score
from ordermill.llm.queries import SAMPLE_PER_CLASS
from ordermill.llm.samples import labelled_sample
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.llm.toxic_spans import fit_spans, toxicity
from ordermill.sinks.warehouse_store import scratch_root
from ordermill.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), "quality", SAMPLE_PER_CLASS)
    return docs.where(quality_score(F.col("text"), fit_quality(sample)) >= 0.5)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity tagger rejects."""
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", SAMPLE_PER_CLASS)
    return docs.where(toxicity(F.col("text"), fit_spans(sample))["score"] < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat the documents of small sources, twice at most, towards even source weights."""
    return mix_sources(docs, max_repeats=2.0).select(*[F.col(f"`{c}`") for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document; its ids are stored beside the text decoded from them."""
    coded = docs.select("doc_id", "source", encode_decode(F.col("text"), read_tokenizer()).alias("coded"))
    ids = F.when(F.col("coded.n_tokens") > 0, F.split("coded.ids", ",").cast("array<int>"))
    return coded.select("doc_id", "source", "coded.n_tokens", F.coalesce(ids, F.array().cast("array<int>")).alias("ids"),
                        F.col("coded.decoded").alias("text"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near-duplicates", drop_copies),
    ("source mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents table; every result is stored and read again."""
    docs, root = read_table(spark, folder, "documents"), scratch_root(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{at}")
        docs = spark.read.parquet(f"{root}/{at}")
    return docs
