"""Loads store and shuffle little: rows that come once are never shuffled, and stored rows are
compressed. The order lines are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feed_builders import feed_rows
from ordermill.operators import audit, clean, ranking
from ordermill.operators import warehouse as wh
from ordermill.operators.feed import normalize_null_tokens, tag_rows, with_exact_amounts
from ordermill.plans import warehouse_queries
from ordermill.schemas import RAW_FEED, STAGING
from ordermill.sinks import warehouse_store
from ordermill.sinks.warehouse_store import STAGING_TABLE, Warehouse, scratch_root, stored

LANDED = {"f0.csv": dt.datetime(2017, 1, 3, 9), "f1.csv": dt.datetime(2017, 2, 3, 9)}


def _feed(spark):
    rows = [dict(row_id=i, file=f"f{i % 2}.csv", order_id=f"O{i % 180}" if i else None, product_id="P1", customer_id="C1",
                 order_date="01-01-2017", ship_date="02-01-2017", sales=str(i % 7 - 1), quantity="1", profit="1")
            for i in range(200)]
    raw = stored(spark.createDataFrame(feed_rows(rows, LANDED), RAW_FEED))
    return normalize_null_tokens(tag_rows(raw)).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def test_cleaning_compares_only_repeated_keys_and_ends_the_same(spark):
    feed = _feed(spark)
    columns = ("row_id", "source_file", "line_no", "_drop_reason")
    got = sorted(map(str, clean.cleaning_outcome(feed).select(*columns).collect()))
    assert got == sorted(map(str, clean.compared_outcome(feed).select(*columns).collect()))
    single, repeated = clean.split_by_keys(feed, clean.BUSINESS_KEY, clean.repeated_keys(feed, clean.BUSINESS_KEY))
    assert (single.count(), repeated.count()) == (162, 38)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        assert "SortMergeJoin" not in single.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_the_audit_compares_only_repeated_keys_and_ends_the_same(spark, monkeypatch):
    feed = with_exact_amounts(_feed(spark))
    columns = ("row_id", "source_file", "line_no", "dup_key", "dup_amount")
    expected = sorted(map(str, audit.compared_duplicates(feed).select(*columns).collect()))
    compared, compare = [], audit.compared_duplicates
    monkeypatch.setattr(audit, "compared_duplicates", lambda x: compared.append(x.count()) or compare(x))
    assert sorted(map(str, audit.flag_duplicates(feed).select(*columns).collect())) == expected
    assert compared == [38]


def test_a_load_writes_its_new_rows_once(spark, monkeypatch):
    store = Warehouse(spark, scratch_root(spark, "written-once")).ensure()
    clean_rows = wh.stored_with_tags(clean.clean_feed(_feed(spark)))
    written, write = [], warehouse_store.write_part
    monkeypatch.setattr(warehouse_store, "write_part", lambda folder, rows: written.append(rows.columns) or write(folder, rows))
    warehouse_queries.stage_batch(store, clean_rows)
    assert store.read(STAGING_TABLE).count() == clean_rows.count()
    assert sum("product_name" in columns for columns in written) == 1


@pytest.mark.parametrize("known, unseen", [([("a", "x"), (None, None), ("b", "")], ["b", "c", "c"]),
                                           ([("a", "x"), (None, None), ("b", None)], ["c", "c"]),
                                           ([(None, None)], ["a", "b", "c", "c"])])
def test_unseen_rows_of_new_and_of_repeated_loads(spark, known, unseen):
    columns = "order_id string, product_id string"
    rows = stored(spark.createDataFrame([("a", "x"), ("b", None), (None, None), ("c", "x"), ("c", "x")], columns))
    got = wh.unseen_rows(rows, spark.createDataFrame(known, columns), ("order_id", "product_id"))
    assert sorted(r[0] for r in got.collect()) == unseen


def test_unseen_rows_are_picked_without_a_shuffle_whatever_their_number(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_SENT_HASHES", 1)  # as if the keys were too many to be sent
    rows = wh.stored_with_tags(spark.range(300).selectExpr("string(id) order_id", "'x' product_id", "repeat('long', 9) note"))
    known = spark.range(100, 250).selectExpr("string(id) order_id", "'x' product_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        got = wh.unseen_rows(rows, known, ("order_id", "product_id"))
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert sorted(int(r["order_id"]) for r in got.collect()) == [*range(100), *range(250, 300)]


def test_reload_compares_whole_lines_only_where_contents_differ(spark):
    def staging(*changed):
        lines = [dict(order_id=f"O{i}", product_id=None, row_id=i, city="A", state=None, sales=Decimal(i)) for i in range(50)]
        for at, change in changed:
            lines[at] |= change
        names = [f.name for f in STAGING.fields]
        return stored(spark.createDataFrame([tuple(line.get(n) for n in names) for line in lines if line], STAGING))

    before = staging()
    after = staging((1, dict(city=None, state="A")), (2, dict(sales=Decimal(9))), (3, dict(row_id=99)), (4, dict(order_id="new")))
    old, new = wh._differing(before, after, ["city", "state", "sales"])
    assert (old.count(), new.count()) == (3, 2)
    got = {r["order_id"]: (r["change"], r["changed_columns"]) for r in wh.reloaded_lines(before, after).collect()}
    assert got == {"O1": ("changed", ["city", "state"]), "O2": ("changed", ["sales"]), "O4": ("removed", [])}
