"""The end-to-end order run: landed files -> audit -> clean -> warehouse -> marts.

`run_order_etl` is the one entry point. Each stage also runs on its own:
`audit_landed_files`, `clean_and_quarantine`, `load_warehouse_from` and `publish_marts`.
A failed step is logged and re-raised. A journal holds the steps that a run has finished, so the same
run started again goes on after them. What a step wrote before it failed does no harm: every load
anti-joins what is already stored, and tables are replaced in one step.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.operators import audit, clean, marts, reports
from ordermill.operators import warehouse as wh
from ordermill.operators.feed import ARRIVAL_CODE, tag_rows
from ordermill.plans.ingest import ingest_landing
from ordermill.plans.warehouse_queries import load_into
from ordermill.schemas import ARRIVAL_COLUMNS, FEED_COLUMNS, ROW_UID
from ordermill.sinks import reports as out
from ordermill.sinks.table_parts import current_parts, switch_parts
from ordermill.sinks.warehouse_store import (
    CUSTOMER_MART, CUSTOMER_TABLE, FACT_TABLE, GEOGRAPHY_TABLE, PRODUCT_MART, PRODUCT_TABLE,
    SALES_MART, Warehouse,
)

log = logging.getLogger("ordermill")

# Journal entry of a run whose landing held no readable order file.
NOTHING_READ = "nothing_read"

MART_NAMES = {SALES_MART: "dm_sales_by_state_month", CUSTOMER_MART: "dm_best_customers",
              PRODUCT_MART: "dm_products_by_state"}
MART_SCHEMAS = {"dm_sales_by_state_month": schemas.MART_SALES_BY_STATE_MONTH,
                "dm_best_customers": schemas.MART_BEST_CUSTOMERS,
                "dm_products_by_state": schemas.MART_PRODUCTS_BY_STATE,
                "mart_manifest": schemas.MART_MANIFEST}


def run_id_of(run_time: dt.datetime) -> str:
    return run_time.strftime("%Y%m%d_%H%M%S")


@dataclass
class AuditResult:
    quality: DataFrame
    audited: DataFrame | None
    unreadable: DataFrame


def audit_landed_files(spark: SparkSession, landing_root: str, run_root: str, run_id: str,
                       landing_log: DataFrame | None = None) -> AuditResult:
    """Read, merge and audit every landed order file; write the reports under the run id."""
    landing = ingest_landing(spark, landing_root, run_root, landing_log, run_id)
    out.write_report(landing.unreadable, run_root, "unreadable_files", run_id)
    if landing.feed is None:
        empty = spark.createDataFrame([], schemas.QUALITY_BY_FILE)
        return AuditResult(empty, None, landing.unreadable)
    audited_path = out.write_snapshot(audit.audit_feed(landing.feed).drop(ARRIVAL_CODE), run_root, "audited", run_id)
    audited = spark.read.parquet(audited_path)
    out.write_snapshot(audit.audit_detail(audited), run_root, "audit_detail", run_id)
    summary = reports.issue_summary(audited)
    out.write_report(summary, run_root, "issue_summary", run_id)
    out.write_report(reports.issue_examples(audited), run_root, "issue_examples", run_id)
    quality_path = out.write_report(reports.quality_by_file(audited), run_root,
                                    "quality_by_file", run_id)
    quality = (spark.read.parquet(quality_path).where(F.col("run_id") == run_id)
               .drop("run_id"))
    return AuditResult(quality, audited, landing.unreadable)


@dataclass
class CleanResult:
    clean: DataFrame
    dropped: DataFrame
    gaps: DataFrame
    id_range: DataFrame


def clean_and_quarantine(spark: SparkSession, feed: DataFrame, run_root: str,
                         run_id: str) -> CleanResult:
    """Clean the audited feed; quarantine dropped rows (only when there are any); id gaps.

    The cleaned rows are stored with tags, so that a load needs no copy of them.
    """
    outcome = clean.cleaning_outcome(feed.select("row_id", *FEED_COLUMNS, *ARRIVAL_COLUMNS, ROW_UID))
    clean_path = out.write_snapshot(tag_rows(clean.clean_rows(outcome)), run_root, "cleaned", run_id)
    cleaned = spark.read.parquet(clean_path).drop(ROW_UID)
    dropped = clean.dropped_rows(outcome)
    if dropped.limit(1).count() > 0:
        dropped = spark.read.parquet(out.write_snapshot(dropped, run_root, "dropped", run_id))
    gaps = clean.row_id_gaps(cleaned)
    out.write_report(gaps, run_root, "row_id_gaps", run_id)
    id_range = cleaned.agg(F.min("row_id").alias("min_row_id"), F.max("row_id").alias("max_row_id"))
    out.write_report(id_range, run_root, "row_id_range", run_id)
    return CleanResult(cleaned, dropped, gaps, id_range)


def build_marts(store: Warehouse) -> dict[str, DataFrame]:
    fact = store.read(FACT_TABLE)
    return {
        "dm_sales_by_state_month": marts.sales_by_state_month(fact, store.read(GEOGRAPHY_TABLE)),
        "dm_best_customers": marts.best_customers(fact, store.read(CUSTOMER_TABLE)),
        "dm_products_by_state": marts.products_by_state(fact, store.read(PRODUCT_TABLE),
                                                        store.read(GEOGRAPHY_TABLE)),
    }


def publish_marts(spark: SparkSession, store: Warehouse, export_root: str) -> DataFrame:
    """Replace the three marts from the star, export them with their manifest; returns it."""
    built = build_marts(store)
    for table, name in MART_NAMES.items():
        store.replace(table, built[name])
    stored = {name: store.read(table) for table, name in MART_NAMES.items()}
    manifest = marts.mart_manifest(stored)
    export_marts(spark, {**stored, "mart_manifest": manifest}, export_root)
    return out.read_csv_export(spark, f"{export_root}/mart_manifest/csv", schemas.MART_MANIFEST)


def export_marts(spark: SparkSession, tables: dict[str, DataFrame], export_root: str) -> DataFrame:
    """Write each table as CSV with a header and as a gzip copy; count the lines read back."""
    checks = []
    for name, df in tables.items():
        out.export_csv(df, f"{export_root}/{name}/csv")
        out.export_csv(df, f"{export_root}/{name}/gzip", compression="gzip")
        schema = MART_SCHEMAS.get(name, df.schema)
        plain = out.read_csv_export(spark, f"{export_root}/{name}/csv", schema)
        packed = out.read_csv_export(spark, f"{export_root}/{name}/gzip", schema)
        counts = wh.side_by_side(plain.agg(F.count(F.lit(1)).alias("csv_rows")),
                                 packed.agg(F.count(F.lit(1)).alias("gzip_rows")))
        checks.append(counts.select(F.lit(name).alias("mart_name"), "csv_rows", "gzip_rows"))
    result = checks[0]
    for c in checks[1:]:
        result = result.unionByName(c)
    return result


def run_order_etl(spark: SparkSession, landing_root: str, warehouse_root: str,
                  run_time: dt.datetime = wh.DEFAULT_RUN_TIME, run_root: str | None = None,
                  landing_log: DataFrame | None = None, violations: str = "append") -> DataFrame:
    """One run from landed files to published marts; returns the monthly state sales mart.

    A run that stopped is continued by a call with the same run_time, on the files it had read by
    then; after a run that ended, such a call starts a new one. `violations` says what the load does
    with rows that break a constraint, see `load_into`.
    """
    run_id = run_id_of(run_time)
    run_root = run_root or f"{warehouse_root}/runs"
    store = Warehouse(spark, warehouse_root).ensure()
    journal, snapshots = f"{run_root}/journal/{run_id}", f"{run_root}/snapshots/{run_id}"
    done = [path.rsplit("/", 1)[1] for path in current_parts(spark, journal)]

    def finish(step: str, work: Callable[[], object]) -> None:
        if step in done:
            return
        try:
            work()
        except Exception:
            log.exception("order run %s failed during %s", run_id, step)
            raise
        done.append(step)
        switch_parts(spark, journal, [f"{journal}/{name}" for name in done])

    def read_landing() -> None:
        if audit_landed_files(spark, landing_root, run_root, run_id, landing_log).audited is None:
            done.append(NOTHING_READ)

    finish("audit", read_landing)
    if NOTHING_READ not in done:
        finish("clean", lambda: clean_and_quarantine(spark, spark.read.parquet(f"{snapshots}/audited"), run_root, run_id))
        finish("load", lambda: load_into(store, spark.read.parquet(f"{snapshots}/cleaned"), run_time, violations))
    finish("publish", lambda: publish_marts(spark, store, f"{warehouse_root}/exports/{run_id}"))
    switch_parts(spark, journal, [])
    return store.read(SALES_MART)
