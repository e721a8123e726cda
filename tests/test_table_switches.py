"""Loads, reloads and publishing that stop halfway, and rows that break constraints.

The order lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feed_builders import feed_rows
from ordermill.operators import clean, feed as feed_ops, warehouse as wh
from ordermill.plans import etl
from ordermill.plans import warehouse_queries as wq
from ordermill.schemas import RAW_FEED
from ordermill.sinks.table_parts import current_parts, write_part
from ordermill.sinks.warehouse_store import (
    ALL_TABLES, CUSTOMER_TABLE, FACT_TABLE, GEOGRAPHY_TABLE, LOAD_TABLES, REJECT_TABLE, SALES_MART, STAGING_TABLE,
    Warehouse, scratch_root,
)

LANDED = {"a.csv": dt.datetime(2017, 1, 3), "b.csv": dt.datetime(2017, 2, 3)}


def line(n, file, **other):
    return dict(dict(row_id=n, file=file, order_id=f"O{n}", product_id=f"P{n % 3}", customer_id=f"C{n % 4}",
                     order_date="05-01-2017", ship_date="07-01-2017", sales=str(n), quantity="1", profit="1",
                     city=f"Town{n % 2}", postal_code="00001", state=f"S{n % 2}"), **other)


def cleaned(spark, lines):
    rows = feed_ops.normalize_null_tokens(spark.createDataFrame(feed_rows(lines, LANDED), RAW_FEED))
    return clean.clean_feed(feed_ops.tag_rows(rows)).checkpoint()


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture(scope="module")
def batches(spark, few_partitions):
    first = cleaned(spark, [line(n, "a.csv") for n in range(1, 9)])
    second = cleaned(spark, [line(n, "b.csv") for n in range(9, 13)])
    # the second file is delivered again with another amount and without its last line
    again = cleaned(spark, [line(n, "a.csv") for n in range(1, 9)] + [line(n, "b.csv", sales="99") for n in range(9, 12)])
    return first, second, again


def loaded(spark, batches, purpose):
    store = Warehouse(spark, scratch_root(spark, purpose))
    wq.load_into(store, batches[0])
    wq.load_into(store, batches[1])
    return store


def content(store):
    keys = ("customer_sk", "product_sk", "geography_sk")
    return {t: sorted(str(r) for r in store.read(t).drop(*keys).collect()) for t in ALL_TABLES}


class Stopped(RuntimeError):
    """Stands for a lost process."""


class Stopping(Warehouse):
    """Stops when new rows of one table are written but not yet part of it."""

    at: str | None = None

    def switch(self, table, parts):
        if table == self.at:
            raise Stopped(table)
        super().switch(table, parts)


def test_reload_stopped_at_any_table_ends_as_an_unbroken_one(spark, batches):
    whole = loaded(spark, batches, "test-reload")
    before = content(whole)
    changes = {(r["order_id"], r["change"]) for r in wq.reload_staging(whole, batches[2], 2).collect()}
    assert changes == {("O9", "changed"), ("O10", "changed"), ("O11", "changed"), ("O12", "removed")}
    after = content(whole)
    broken = loaded(spark, batches, "test-reload-stop")
    stopping = Stopping(spark, broken.root)
    for table in (STAGING_TABLE, CUSTOMER_TABLE, FACT_TABLE, SALES_MART):  # every restart gets further
        stopping.at = table
        with pytest.raises(Stopped):
            wq.reload_staging(stopping, batches[2], 2)
        for name, rows in content(broken).items():
            assert rows in (before[name], after[name]), (table, name)
    wq.reload_staging(broken, batches[2], 2)
    assert content(broken) == after


def test_a_load_after_a_stopped_reload_brings_all_facts(spark, batches):
    store = loaded(spark, batches, "test-load-after-stop")
    stopping = Stopping(spark, store.root)
    stopping.at = CUSTOMER_TABLE
    with pytest.raises(Stopped):
        wq.reload_staging(stopping, batches[2], 2)
    wq.load_into(store, cleaned(spark, [line(20, "b.csv")]))
    staged = {r[0] for r in store.read(STAGING_TABLE).select("order_id").collect()}
    assert "O20" in staged and staged <= {r[0] for r in store.read(FACT_TABLE).select("order_id").collect()}


def test_publishing_stopped_at_a_mart_leaves_whole_marts(spark, batches):
    store = loaded(spark, batches, "test-publish")
    etl.publish_marts(spark, store, f"{store.root}/exports1")
    before = content(store)
    wq.load_into(store, cleaned(spark, [line(30, "b.csv")]))
    stopping = Stopping(spark, store.root)
    stopping.at = SALES_MART
    with pytest.raises(Stopped):
        etl.publish_marts(spark, stopping, f"{store.root}/exports2")
    assert content(store)[SALES_MART] == before[SALES_MART]
    etl.publish_marts(spark, store, f"{store.root}/exports3")
    assert content(store)[SALES_MART] != before[SALES_MART]


def test_a_load_reads_new_batches_only_and_keeps_its_record(spark, batches):
    store = loaded(spark, batches, "test-new-only")
    assert wq.loaded_through(store) == 2
    assert wq.load_dimensions_and_facts(store).count() == 0
    present = wh.keys_present(store.read(STAGING_TABLE), batches[1], wh.BUSINESS_KEY)
    physical = present._jdf.queryExecution().executedPlan().toString()
    # reading downwards: no exchange lies between the join and the scan of the staged rows
    joined = physical[physical.index("BroadcastHashJoin"):physical.index("FileScan parquet")]
    assert "hashpartitioning" not in joined
    wq.load_into(store, batches[1])  # nothing new
    counts = spark.read.parquet(f"{store.root}/audit/load_counts").select("batch_seq", "incoming_rows", "inserted_rows")
    assert sorted(map(tuple, counts.collect())) == [(1, 8, 8), (2, 4, 4), (3, 4, 0)]

    old = store.read(STAGING_TABLE)
    store.replace(STAGING_TABLE, old.where("batch_seq = 1"))
    assert (old.count(), store.read(STAGING_TABLE).count()) == (12, 8)  # readers keep the rows they started with
    write_part(store.path(STAGING_TABLE), old)
    assert len(current_parts(spark, store.path(STAGING_TABLE))) == 1 and store.read(STAGING_TABLE).count() == 8


def test_rejected_rows_wait_for_their_repair(spark):
    lines = [line(1, "a.csv"), line(2, "a.csv", city=None, customer_id=None), line(3, "a.csv", region="x" * 65)]
    store = Warehouse(spark, scratch_root(spark, "test-rejects"))
    wq.load_into(store, cleaned(spark, lines), violations="reject")
    rejects = {r["order_id"]: r["broken"] for r in store.read(REJECT_TABLE).collect()}
    assert rejects == {"O2": ["not_null customer_id", "not_null city"], "O3": ["max_length region"]}
    assert [r["order_id"] for r in store.read(FACT_TABLE).collect()] == ["O1"]
    assert wh.constraint_violations(store.read(STAGING_TABLE)).where("violating_rows > 0").count() == 0
    wq.load_into(store, cleaned(spark, [line(2, "b.csv")]), violations="reject")
    assert store.read(FACT_TABLE).count() == 2


def test_a_load_asked_to_fail_changes_no_table(spark):
    store = Warehouse(spark, scratch_root(spark, "test-fail"))
    with pytest.raises(wq.ConstraintViolation):
        wq.load_into(store, cleaned(spark, [line(1, "a.csv"), line(2, "a.csv", city=None)]), violations="fail")
    assert set(store.row_counts().values()) == {0}
    # one city and postal code in two states breaks the key of the places
    with pytest.raises(wq.ConstraintViolation):
        wq.load_into(store, cleaned(spark, [line(1, "a.csv"), line(3, "a.csv", state="other")]), violations="fail")
    assert store.read(GEOGRAPHY_TABLE).count() == store.read(FACT_TABLE).count() == 0
    assert set(LOAD_TABLES) <= set(ALL_TABLES)


def test_places_are_agreed_once(spark):
    lines = [line(1, "a.csv", city="X", state="A", region="R"), line(2, "a.csv", city="X", state="A", region="R"),
             line(3, "a.csv", city="X", state="B", region="R"), line(4, "a.csv", city="X", state="B", region=None),
             line(5, "a.csv", city="Y", state=None), line(6, "a.csv", city=None, state="C")]
    store = Warehouse(spark, scratch_root(spark, "test-places"))
    wq.load_into(store, cleaned(spark, lines))
    total = store.read(FACT_TABLE).agg(F.sum("sales")).first()[0]
    found = {r["city"]: (r["state"], r["row_count"], r["corrected_rows"]) for r in wq.conform_staged_places(store).collect()}
    assert found == {"X": ("A", 4, 2), "Y": (None, 1, 0)}
    assert store.read(GEOGRAPHY_TABLE).count() == 2 and store.read(FACT_TABLE).agg(F.sum("sales")).first()[0] == total
    assert {r["corrected_rows"] for r in wq.conform_staged_places(store).collect()} == {0}
