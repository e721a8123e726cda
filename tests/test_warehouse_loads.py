"""Incremental warehouse loads: conservation, idempotence, stable keys, constraints."""

from __future__ import annotations

import pytest

from ordermill.operators import clean
from ordermill.operators import warehouse as wh
from ordermill.plans import warehouse_queries as wq
from ordermill.sinks.warehouse_store import (
    CUSTOMER_TABLE, FACT_TABLE, PRODUCT_TABLE, Warehouse, scratch_root,
)
from ordermill.sources.tables import read_merged_feed, read_staging


def test_clean_plus_dropped_equals_input(spark, sf0001):
    feed = read_merged_feed(spark, sf0001)
    outcome = clean.cleaning_outcome(feed)
    assert clean.clean_rows(outcome).count() + clean.dropped_rows(outcome).count() == feed.count()


def test_load_counts_laws(spark, sf0001):
    c = wq.load_counts(spark, sf0001).collect()[0]
    assert c["after_dedup_rows"] == c["skipped_rows"] + c["inserted_rows"]
    assert c["incoming_rows"] == c["after_dedup_rows"]
    assert c["final_rows"] == c["existing_rows"] + c["inserted_rows"]
    assert wq.resent_staged_keys(spark, sf0001).count() == c["skipped_rows"]
    assert wq.load_staging(spark, sf0001).count() == c["inserted_rows"]


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    store = Warehouse(spark, scratch_root(spark, "test-load"))
    store.adopt_staging(read_staging(spark, sf0001))
    cleaned = clean.clean_feed(read_merged_feed(spark, sf0001))
    wq.load_into(store, cleaned)
    return store, cleaned


def test_second_load_adds_nothing(spark, loaded):
    store, cleaned = loaded
    before = store.row_counts()
    wq.load_into(store, cleaned)
    assert store.row_counts() == before


def test_keys_unique_and_stable(spark, loaded, sf0001):
    store, _ = loaded
    for table, key in ((CUSTOMER_TABLE, "customer_id"), (PRODUCT_TABLE, "product_id")):
        dim = store.read(table)
        assert dim.select(key).distinct().count() == dim.count()
    fact = store.read(FACT_TABLE)
    assert fact.select("order_id", "product_sk").distinct().count() == fact.count()


def test_existing_members_keep_their_keys(spark, sf0001):
    store = Warehouse(spark, scratch_root(spark, "test-keys"))
    store.adopt_staging(read_staging(spark, sf0001))
    wq.load_dimensions_and_facts(store)
    before = store.read(CUSTOMER_TABLE).collect()
    wq.load_into(store, clean.clean_feed(read_merged_feed(spark, sf0001)))
    after = {r["customer_id"]: r["customer_sk"] for r in store.read(CUSTOMER_TABLE).collect()}
    assert all(after[r["customer_id"]] == r["customer_sk"] for r in before)
    top = max(r["customer_sk"] for r in before)
    added = sorted((k, v) for k, v in after.items() if v > top)
    assert [v for _, v in added] == list(range(top + 1, top + 1 + len(added)))


def test_rerun_and_resume_match_single_load(spark, sf0001, loaded):
    store, _ = loaded
    resumed = wq.resume_after_stop(spark, sf0001)
    single = store.read(FACT_TABLE)
    cols = [c for c in single.columns if c != "batch_loaded_at"]
    assert resumed.select(cols).exceptAll(single.select(cols)).count() == 0
    assert single.select(cols).exceptAll(resumed.select(cols)).count() == 0
    added = {r["table_name"]: r["rows_added_by_second"]
             for r in wq.rerun_same_landing(spark, sf0001).collect()}
    assert set(added.values()) == {0}


def test_incremental_batches_first_staged_wins(spark, sf0001):
    rows = wq.incremental_landing_batches(spark, sf0001)
    assert rows.groupBy("order_id", "product_id").count().where("count > 1").count() == 0
    assert rows.select("batch_seq").distinct().count() == 2


def test_geography_keeps_null_region_once(spark):
    # made-up staging rows: the same place with a NULL region, loaded twice
    base = dict(row_id=1, order_id="O1", order_date=None, ship_date=None, ship_mode=None,
                customer_id="C1", customer_name="N", segment="S", country="US", city="X",
                state="ST", postal_code="00001", region=None, product_id="P1", category=None,
                sub_category=None, product_name=None, sales=None, quantity=None, discount=None,
                profit=None, source_file_name="f", source_month=None, batch_loaded_at=None,
                batch_seq=1)
    staging = spark.createDataFrame([tuple(base.values())], wh.empty_staging(spark).schema)
    first = wh.new_places(staging)
    assert first.count() == 1
    assert wh.new_places(staging, first).count() == 0


def test_constraint_checks_cover_every_rule(spark, sf0001):
    got = wq.constraint_violations(spark, sf0001).collect()
    kinds = {(r["check_type"], r["column_name"]) for r in got}
    assert ("unique", "order_id/product_id") in kinds
    assert ("not_null", "customer_id") in kinds
    assert ("max_length", "postal_code") in kinds
    assert len(got) == 8 + 14 + 1
