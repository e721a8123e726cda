"""The training-data operators over the corpus tables of a folder.

Every function takes (spark, folder) and reads whole tables: documents, labels, embeddings,
pages or conversations. The ids, scores and digests they return stand for the operators' own
outputs, which are texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.adaptive_rules import apply_rules
from ordermill.llm.byte_pairs import encode_decode, read_tokenizer
from ordermill.llm.html_text import main_text_column
from ordermill.llm.mixing import mix_sources
from ordermill.llm.packing import pack_documents
from ordermill.llm.pivot_index import near_duplicate_vectors
from ordermill.llm.quality_svm import fit_quality, quality_score
from ordermill.llm.rotated_kmeans import cluster_vectors, with_inertia
from ordermill.llm.samples import labelled_sample
from ordermill.llm.simhash import near_duplicates
from ordermill.llm.toxic_spans import fit_spans, toxicity
from ordermill.llm.url_rules import judge_urls
from ordermill.llm.word_runs import word_runs
from ordermill.sources.tables import read_table

#: Labelled documents of each class that a classifier is fitted on, at most.
SAMPLE_PER_CLASS = 3000
#: (host, path prefix, verdict) of the site rules.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _scored(score: Column) -> list[Column]:
    return [score.alias("score"), (score >= 0.5).cast("int").alias("predicted")]


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-equal embeddings; the smallest id of a component is kept."""
    found = near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with its toxic passages; one fold in five is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_spans(labelled_sample(docs, labels, "toxic", SAMPLE_PER_CLASS, _fold(5) != 0))
    found = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", *_scored(F.col("found.score")), F.col("found.spans").alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    docs = read_table(spark, folder, "documents")
    coded = docs.select("doc_id", encode_decode(F.col("text"), read_tokenizer()).alias("coded"))
    return coded.select("doc_id", "coded.n_tokens", F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by the site rules."""
    return judge_urls(read_table(spark, folder, "pages"), SITE_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold in three is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(labelled_sample(docs, labels, "quality", SAMPLE_PER_CLASS, _fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), quality_score(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", *_scored(F.col("found")))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the fixed and adaptive quality rules keep it."""
    return apply_rules(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run uses, in which pass and position, at flattened source weights."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs).select("doc_id", "source", "mix.*")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which training sequence every document, or piece of a long one, goes to, and where in it."""
    return pack_documents(read_table(spark, folder, "documents"), read_tokenizer(), with_ids=False)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight centroids for every embedding, with distances and the centroid's digest."""
    found = with_inertia(cluster_vectors(read_table(spark, folder, "embeddings")))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of every document that repeat with a fixed period: their number, the one with the most
    repeats, and digests of the whole list and of the text without the repeats."""
    found = docs.select("doc_id", word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"], r["period"], r["length"]))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("most", F.array_min(ranked))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
