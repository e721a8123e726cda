"""Warehouse load jobs: staging, dimensions, facts, constraints and incremental runs.

Jobs that write do so into a warehouse folder passed in, or a fresh folder under the
cluster's shared checkpoint folder; the staging of earlier runs is adopted first.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.operators import clean, marts, places, warehouse as wh
from ordermill.operators.ranking import ensure_checkpoint_dir, join_null_safe
from ordermill.plans.star import star_from_staging
from ordermill.schemas import (
    APPEND_CONSTRAINTS, BUSINESS_KEY, GEOGRAPHY_COLUMNS, MAX_LENGTHS, ROW_UID, SOURCE_MONTH_LENGTH, STAGING_NOT_NULL,
)
from ordermill.sinks.table_parts import current_parts, switch_parts
from ordermill.sinks.warehouse_store import (
    CUSTOMER_MART, CUSTOMER_TABLE, FACT_TABLE, GEOGRAPHY_TABLE, LOAD_TABLES, PRODUCT_MART, PRODUCT_TABLE,
    REJECT_TABLE, SALES_MART, STAGING_TABLE, Warehouse, scratch_root,
)
from ordermill.sources.tables import read_merged_feed, read_staging

RUN_TIME = wh.DEFAULT_RUN_TIME


def _clean(spark, tables_dir) -> DataFrame:
    return clean.clean_feed(read_merged_feed(spark, tables_dir))


def load_dim_customer(spark, tables_dir):
    return wh.new_customers(read_staging(spark, tables_dir), None, RUN_TIME)


def load_dim_product(spark, tables_dir):
    return wh.new_products(read_staging(spark, tables_dir), None, RUN_TIME)


def load_dim_geography(spark, tables_dir):
    return wh.new_places(read_staging(spark, tables_dir), None)


def load_fact(spark, tables_dir):
    return star_from_staging(read_staging(spark, tables_dir), RUN_TIME).fact


def constraint_violations(spark, tables_dir):
    return wh.constraint_violations(read_staging(spark, tables_dir))


def geography_conflicts(spark, tables_dir):
    return wh.geography_conflicts(read_staging(spark, tables_dir))


def resent_staged_keys(spark, tables_dir):
    return wh.resent_staged_keys(_clean(spark, tables_dir), read_staging(spark, tables_dir))


def load_counts(spark, tables_dir):
    return wh.load_counts(_clean(spark, tables_dir), read_staging(spark, tables_dir))


class ConstraintViolation(RuntimeError):
    """Rows about to be appended break a warehouse constraint and failing was requested."""


# What a load does with rows that break a constraint: append them and record the counts, set staging
# rows aside in the reject table, or stop before the table is changed.
VIOLATION_CHOICES = ("append", "reject", "fail")


def stage_batch(warehouse: Warehouse, clean_rows: DataFrame, run_time: dt.datetime = RUN_TIME,
                violations: str = "append", seq: int | None = None) -> int:
    """Append a cleaned batch's unseen keys to staging; returns the batch number used: `seq`, or
    the one after the last batch that staged a row.

    The cleaned rows, one per key, are stored once, unless they come from `stored_with_tags`. The rows
    to append are written beside the table, and checked and counted on the way; the counts are recorded
    in the warehouse's audit folder under a number of its own, so that no load overwrites another's
    record. `violations` is one of VIOLATION_CHOICES; a rejected key is not staged, so a later load can
    bring the mended row.
    """
    if violations not in VIOLATION_CHOICES:
        raise ValueError(f"violations must be one of {VIOLATION_CHOICES}")
    ensure_checkpoint_dir(warehouse.spark)
    staging = warehouse.read(STAGING_TABLE)
    seq = wh.next_batch_seq(staging) if seq is None else seq
    if ROW_UID not in clean_rows.columns:
        clean_rows = wh.stored_with_tags(clean_rows)
    incoming, added = clean_rows.count(), Observation()
    checks = [("not_null", c, None, F.col(c).isNull()) for c in STAGING_NOT_NULL]
    checks += [("max_length", c, limit, F.length(c) > limit) for c, limit in MAX_LENGTHS]
    new = wh.load_staging(clean_rows, staging, seq, run_time).withColumn("broken", wh.broken_constraints())
    part = warehouse.write(STAGING_TABLE, new.observe(
        added, F.count(F.lit(1)).alias("rows"), F.count_if(F.size("broken") > 0).alias("broken"),
        *[F.count_if(broken).alias(f"check_{i}") for i, (*_, broken) in enumerate(checks)]))
    found = added.get
    _record_load(warehouse, "constraint_violations", "batch_seq long, check_type string, column_name string, "
                 "limit_value int, violating_rows long",
                 [(seq, kind, column, limit, found[f"check_{i}"]) for i, (kind, column, limit, _) in enumerate(checks)])
    inserted = found["rows"] - (found["broken"] if violations == "reject" else 0)
    _record_load(warehouse, "load_counts", "batch_seq long, incoming_rows long, skipped_rows long, "
                 "rejected_rows long, inserted_rows long",
                 [(seq, incoming, incoming - found["rows"], found["rows"] - inserted, inserted)])
    if found["broken"] and violations == "fail":
        raise ConstraintViolation(f"{found['broken']} rows of staging batch {seq} break its constraints")
    if found["broken"] and violations == "reject":
        new = warehouse.read_part(STAGING_TABLE, part).withColumn("broken", wh.broken_constraints())
        warehouse.append(REJECT_TABLE, new.where(F.size("broken") > 0))
        part = warehouse.write(STAGING_TABLE, new.where(F.size("broken") == 0))
    if inserted:
        warehouse.add(STAGING_TABLE, part)
    return seq


def _record_load(warehouse: Warehouse, report: str, schema: str, rows: list[tuple]) -> None:
    path = f"{warehouse.root}/audit/{report}/load={uuid.uuid4().hex}"
    warehouse.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def load_staging(spark, tables_dir, warehouse_root: str | None = None):
    """Stage this run's cleaned feed on top of earlier staging; returns the appended rows."""
    store = Warehouse(spark, warehouse_root or scratch_root(spark, "load-staging"))
    store.adopt_staging(read_staging(spark, tables_dir))
    seq = stage_batch(store, _clean(spark, tables_dir))
    return store.read(STAGING_TABLE).where(F.col("batch_seq") == seq)


def append_checked(store: Warehouse, table: str, rows: DataFrame, report: str,
                   fail_on_violation: bool = False) -> DataFrame:
    """Check rows against a table's constraints, record the counts, then append the rows.

    The rows are written once, beside the table. Violating rows are appended too, unless the caller asks
    to fail. Returns the rows.
    """
    not_null, key = APPEND_CONSTRAINTS[table]
    lengths = tuple((c, n) for c, n in (*MAX_LENGTHS, SOURCE_MONTH_LENGTH) if c in rows.columns)
    part = store.write(table, rows)
    rows = store.read_part(table, part)
    path = f"{store.root}/audit/append_violations/{report}/table_name={table}"
    wh.check_constraints(rows, not_null, lengths, key).write.mode("overwrite").parquet(path)
    broken = store.spark.read.parquet(path).where(F.col("violating_rows") > 0)
    if fail_on_violation and broken.limit(1).count():
        raise ConstraintViolation(f"rows for {table} break its constraints, see {path}")
    store.add(table, part)
    return rows


def load_dimensions_and_facts(store: Warehouse, run_time: dt.datetime = RUN_TIME, report: str = "latest",
                              fail_on_violation: bool = False) -> DataFrame:
    """Append the members and facts of the staged batches that earlier loads did not finish.

    The last batch carried over is noted once all tables have its rows. A load that stopped partway
    is so caught up on by the next, in which members already written keep their keys and facts
    already written are skipped. Every append is checked first; the counts go to the warehouse's
    audit folder under `report`. Returns the appended fact rows.
    """
    done = loaded_through(store)
    staging = store.read(STAGING_TABLE).where(F.col("batch_seq") > done)
    last = staging.agg(F.max("batch_seq")).first()[0]

    def append(table: str, rows: DataFrame) -> DataFrame:
        return append_checked(store, table, rows, report, fail_on_violation)

    append(CUSTOMER_TABLE, wh.new_customers(staging, store.read(CUSTOMER_TABLE), run_time))
    append(PRODUCT_TABLE, wh.new_products(staging, store.read(PRODUCT_TABLE), run_time))
    append(GEOGRAPHY_TABLE, wh.new_places(staging, store.read(GEOGRAPHY_TABLE)))
    rows = wh.fact_rows(staging, store.read(CUSTOMER_TABLE), store.read(PRODUCT_TABLE), store.read(GEOGRAPHY_TABLE))
    known = store.read(FACT_TABLE)
    if not known.isEmpty():
        rows = wh.unseen_rows(wh.stored_with_tags(rows), known, FACT_KEY)
    facts = append(FACT_TABLE, rows)
    if last is not None:
        note_loaded(store, last)
    return facts


FACT_KEY = ("order_id", "product_sk")


def loaded_through(store: Warehouse) -> int:
    """The last staged batch whose members and facts are all in the warehouse; -1 for none."""
    notes = [p.rsplit("-", 1)[1] for p in current_parts(store.spark, f"{store.root}/progress")]
    return int(notes[0]) if notes else -1


def note_loaded(store: Warehouse, batch_seq: int) -> None:
    switch_parts(store.spark, f"{store.root}/progress", [f"{store.root}/progress/batch-{batch_seq}"])


def check_warehouse_constraints(spark, tables_dir):
    """Constraint counts of the dimension and fact rows that a load of order_lines appends."""
    store = Warehouse(spark, scratch_root(spark, "append-checks"))
    store.adopt_staging(read_staging(spark, tables_dir))
    load_into(store, _clean(spark, tables_dir))
    return spark.read.parquet(f"{store.root}/audit/append_violations/latest").select(
        "table_name", "check_type", "column_name", "limit_value", "violating_rows")


def load_into(store: Warehouse, clean_rows: DataFrame, run_time: dt.datetime = RUN_TIME,
              violations: str = "append") -> int:
    """Stage a cleaned batch, then append its members and facts; returns the batch number.

    With violations="fail" the load stops before it changes a table whose constraints the rows break.
    With "reject" staging rows that break one are set aside.
    """
    store.ensure()
    seq = stage_batch(store, clean_rows, run_time, violations)
    load_dimensions_and_facts(store, run_time, fail_on_violation=violations == "fail")
    return seq


def load_warehouse(spark, tables_dir, warehouse_root: str | None = None,
                   run_time: dt.datetime = RUN_TIME, violations: str = "append"):
    """Load order_lines on top of the staged orders; returns the fact table after the run."""
    store = Warehouse(spark, warehouse_root or scratch_root(spark, "load-warehouse"))
    store.adopt_staging(read_staging(spark, tables_dir))
    load_into(store, _clean(spark, tables_dir), run_time, violations)
    return store.read(FACT_TABLE)


def load_with_rejects(spark, tables_dir):
    """Load order_lines with the staging constraints enforced; returns the rows set aside."""
    store = Warehouse(spark, scratch_root(spark, "load-rejects"))
    store.adopt_staging(read_staging(spark, tables_dir))
    load_into(store, _clean(spark, tables_dir), violations="reject")
    return store.read(REJECT_TABLE).select(*BUSINESS_KEY, "row_id", "source_file_name", "sales", "broken")


def reload_staging(store: Warehouse, clean_rows: DataFrame, first_batch: int,
                   run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Replace the staged batches from `first_batch` on by what the delivered files hold now, and
    bring dimensions, facts and marts in line. Returns the lines that were changed or removed.

    Every table shows its old rows until all new ones are written. A stop on the way loses nothing: a
    reload with the same inputs ends as an unbroken one does. Members that stay keep their surrogate
    keys. After a restart only the lines that it changed itself are returned.
    """
    ensure_checkpoint_dir(store.spark)
    before = store.read(STAGING_TABLE)
    left = before.where(F.col("batch_seq") < first_batch)
    new = wh.load_staging(clean_rows, left, wh.next_batch_seq(left), run_time)
    note_loaded(store, min(loaded_through(store), first_batch - 1))  # later loads carry over what a stop leaves undone
    store.replace(STAGING_TABLE, left.unionByName(new))
    staging = store.read(STAGING_TABLE)

    realign_star(store, run_time)
    return wh.reloaded_lines(before, staging)


def realign_star(store: Warehouse, run_time: dt.datetime = RUN_TIME) -> None:
    """Bring dimensions, facts and marts in line with a staging table that was changed, not only
    extended. Members that stay keep their surrogate keys."""
    staging = store.read(STAGING_TABLE)
    old = {t: store.read(t) for t in (CUSTOMER_TABLE, PRODUCT_TABLE, GEOGRAPHY_TABLE)}
    customers = wh.realigned_members(old[CUSTOMER_TABLE], staging, "customer_id", ("customer_name", "segment"))
    products = wh.realigned_members(old[PRODUCT_TABLE], staging, "product_id",
                                    ("product_name", "sub_category", "category"))
    stayed = join_null_safe(old[GEOGRAPHY_TABLE], staging, GEOGRAPHY_COLUMNS, "left_semi")
    store.replace(CUSTOMER_TABLE, customers.unionByName(wh.new_customers(staging, old[CUSTOMER_TABLE], run_time)))
    store.replace(PRODUCT_TABLE, products.unionByName(wh.new_products(staging, old[PRODUCT_TABLE], run_time)))
    store.replace(GEOGRAPHY_TABLE, stayed.unionByName(wh.new_places(staging, old[GEOGRAPHY_TABLE])))
    customers, products, geography = (store.read(t) for t in old)
    store.replace(FACT_TABLE, wh.fact_rows(staging, customers, products, geography))
    facts = store.read(FACT_TABLE)
    store.replace(SALES_MART, marts.sales_by_state_month(facts, geography))
    store.replace(CUSTOMER_MART, marts.best_customers(facts, customers))
    store.replace(PRODUCT_MART, marts.products_by_state(facts, products, geography))
    note_loaded(store, wh.next_batch_seq(staging) - 1)


def conform_staged_places(store: Warehouse, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Correct staged lines whose country, state or region differs from what their place has on
    others, and rebuild the star and marts from them. Returns one row per place."""
    ensure_checkpoint_dir(store.spark)
    staging = store.read(STAGING_TABLE)
    agreed = places.agreed_places(staging).checkpoint()
    note_loaded(store, -1)  # if this stops, the next load goes through all of staging
    store.replace(STAGING_TABLE, places.corrected_rows(staging, agreed))
    realign_star(store, run_time)
    return agreed.select("city", "postal_code", "country", "state", "region", "row_count", "corrected_rows")


def conform_places(spark, tables_dir, warehouse_root: str | None = None):
    """Load order_lines, then give every ship-to place one country, state and region."""
    store = Warehouse(spark, warehouse_root or scratch_root(spark, "places"))
    store.adopt_staging(read_staging(spark, tables_dir))
    stage_batch(store, _clean(spark, tables_dir))
    return conform_staged_places(store)


def reload_batches(spark, tables_dir, first_batch: int = 22):
    """Load order_lines, then reload the batches from `first_batch` on from the same files."""
    store = Warehouse(spark, scratch_root(spark, "reload"))
    store.adopt_staging(read_staging(spark, tables_dir))
    ensure_checkpoint_dir(spark)
    clean_rows = wh.stored_with_tags(_clean(spark, tables_dir))
    load_into(store, clean_rows)
    return reload_staging(store, clean_rows, first_batch)


def rerun_same_landing(spark, tables_dir):
    """Load twice on the same inputs; the second run must add no row to any table."""
    store = Warehouse(spark, scratch_root(spark, "rerun"))
    store.adopt_staging(read_staging(spark, tables_dir))
    load_into(store, _clean(spark, tables_dir), RUN_TIME)
    first = store.row_counts()
    load_into(store, _clean(spark, tables_dir), RUN_TIME + dt.timedelta(days=1))
    second = store.row_counts()
    rows = [(t, first[t], second[t] - first[t]) for t in LOAD_TABLES]
    return spark.createDataFrame(
        rows, "table_name string, rows_after_first bigint, rows_added_by_second bigint")


def resume_after_stop(spark, tables_dir):
    """A load that stopped after staging is started again and catches up without repeats."""
    store = Warehouse(spark, scratch_root(spark, "resume"))
    store.adopt_staging(read_staging(spark, tables_dir))
    store.ensure()
    stage_batch(store, _clean(spark, tables_dir), RUN_TIME)
    staging = store.read(STAGING_TABLE)
    store.append(CUSTOMER_TABLE, wh.new_customers(staging, store.read(CUSTOMER_TABLE), RUN_TIME))
    # the run stops here; the restart repeats the whole load with the same inputs
    load_into(store, _clean(spark, tables_dir), RUN_TIME)
    return store.read(FACT_TABLE)


def assign_surrogate_keys(spark, tables_dir):
    """Customers this run adds to the dimension built from earlier staging, keys continuing."""
    staged = read_staging(spark, tables_dir)
    existing = wh.new_customers(staged, None, RUN_TIME)
    new_rows = wh.load_staging(wh.stored_with_tags(_clean(spark, tables_dir)), staged, wh.next_batch_seq(staged),
                               RUN_TIME)
    return wh.new_customers(new_rows, existing, RUN_TIME)


# Landing time that splits the feed into two overlapping load batches.
BATCH_SPLIT = dt.datetime(2017, 7, 1)


def incremental_landing_batches(spark, tables_dir):
    """Stage the feed in two batches by landing time; the first staged row of a key wins."""
    store = Warehouse(spark, scratch_root(spark, "incremental"))
    staged = read_staging(spark, tables_dir)
    store.adopt_staging(staged)
    feed = read_merged_feed(spark, tables_dir)
    split = F.lit(BATCH_SPLIT).cast("timestamp_ntz")
    first_seq = wh.next_batch_seq(staged)
    stage_batch(store, clean.clean_feed(feed.where(F.col("landed_at") < split)), RUN_TIME, seq=first_seq)
    stage_batch(store, clean.clean_feed(feed.where(F.col("landed_at") >= split)), RUN_TIME,
                seq=first_seq + 1)
    return store.read(STAGING_TABLE).where(F.col("batch_seq") >= first_seq)
