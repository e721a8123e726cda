"""Landing catalogue jobs over the listing table `landed_files`, and the publishing jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordermill.plans import etl
from ordermill.plans.mart_queries import all_marts, staged_star
from ordermill.plans.warehouse_queries import load_dimensions_and_facts
from ordermill.operators.marts import mart_manifest
from ordermill.sinks.warehouse_store import Warehouse, scratch_root
from ordermill.sources import landing
from ordermill.sources.tables import read_merged_feed, read_staging, read_table


def discover_landed_files(spark: SparkSession, tables_dir: str):
    return landing.discover_landed_files(read_table(spark, tables_dir, "landed_files"))


def archive_members(spark: SparkSession, tables_dir: str):
    return landing.archive_members(read_table(spark, tables_dir, "landed_files"))


def normalize_headers(spark: SparkSession, tables_dir: str):
    return landing.normalize_headers(read_table(spark, tables_dir, "landed_files"))


def clean_and_quarantine(spark: SparkSession, tables_dir: str, run_root: str | None = None):
    """Clean order_lines, writing the cleaned snapshot, the quarantine and the id gaps."""
    root = run_root or scratch_root(spark, "clean")
    result = etl.clean_and_quarantine(spark, read_merged_feed(spark, tables_dir), root,
                                      etl.run_id_of(etl.wh.DEFAULT_RUN_TIME))
    return result.clean


def export_marts_csv(spark: SparkSession, tables_dir: str, export_root: str | None = None):
    """Export the marts over staged_orders and their manifest as CSV and gzip CSV."""
    marts = all_marts(staged_star(spark, tables_dir))
    marts["mart_manifest"] = mart_manifest(marts)
    return etl.export_marts(spark, marts, export_root or scratch_root(spark, "exports"))


def publish_marts(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None):
    """Build the star from staged_orders in a warehouse, then replace and export the marts."""
    store = Warehouse(spark, warehouse_root or scratch_root(spark, "publish"))
    store.adopt_staging(read_staging(spark, tables_dir))
    load_dimensions_and_facts(store)
    return etl.publish_marts(spark, store, f"{store.root}/exports")

