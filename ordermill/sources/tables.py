"""Reading the feed and warehouse tables stored as Parquet under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.feed import normalize_null_tokens, tag_rows


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_merged_feed(spark: SparkSession, folder: str, name: str = "order_lines") -> DataFrame:
    """The merged order feed as the audit sees it: missing-value spellings are NULL, each
    physical row carries a unique tag, and landed_at is a timestamp without zone."""
    raw = tag_rows(read_table(spark, folder, name))
    feed = normalize_null_tokens(raw)
    return feed.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def read_staging(spark: SparkSession, folder: str, name: str = "staged_orders") -> DataFrame:
    df = read_table(spark, folder, name)
    return df.withColumn("batch_loaded_at", F.col("batch_loaded_at").cast("timestamp_ntz"))
