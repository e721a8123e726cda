"""A fourteen-row feed whose audit, cleaning, load and marts are worked out by hand.

Two files, a and b (b lands later). Customers U1 and U2 are Consumer, U3 Corporate.
Postal code 2108 is in MA, 10001 in NY. All values are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feed_builders import merged
from ordermill.operators import audit, clean, marts
from ordermill.operators import warehouse as wh

SEGMENT = {"U1": "Consumer", "U2": "Consumer", "U3": "Corporate"}
PLACE = {"10001": ("NY", "New York"), "2108": ("MA", "Boston")}

# row_id, file, order, product, customer, order date, ship date, postal, category,
# sales, quantity, profit
ROWS = [
    (1, "a", "O1", "X1", "U1", "05-01-2017", "08-01-2017", "10001", "Furniture", "100", "2", "20"),
    (2, "a", "O1", "X1", "U1", "05-01-2017", "08-01-2017", "10001", "Furniture", "150", "3", "30"),
    (3, "a", "O1", "X1", "U1", "05-01-2017", "08-01-2017", "10001", "Furniture", "150", "3", "30"),
    (4, "a", "O2", "X2", "U2", "6-1-2017", "7-1-2017", "10001", "Technology", "170", "1", "-10"),
    (5, "a", "O3", "X1", "U1", "10-01-2017", "12-01-2017", "10001", "Furniture", "-5", "1", "1"),
    (6, "a", "O4", "X2", "U2", "10-01-2017", "12-01-2017", "10001", "Technology", "40", "-1", "4"),
    (7, "a", "O5", "X2", "U2", "10-01-2017", "12-01-2017", "10001", "Technology", "40", "0", "4"),
    (8, "a", "O6", "X1", "U3", "01-02-2017", "05-02-2017", "2108", "Furniture", "60", "2", "6"),
    (9, "b", "O7", "X2", "U3", "2017-01-20", "05-02-2017", "10001", "Technology", "70", "1", "7"),
    (10, "b", "O8", "X2", "U3", "10-02-2017", "08-02-2017", "10001", "Technology", "80", "2", "8"),
    (11, "b", "O9", "X3", "U1", "11-02-2017", "31-02-2017", "10001", "Toys", "20", "1", "2"),
    (12, "b", "O10", "X4", "U2", "12-02-2017", "14-02-2017", "10001", "Furniture", None, "1", None),
    (13, "b", "O3", "X1", "U1", "10-01-2017", "12-01-2017", "10001", "Furniture", "-5", "-1", "1"),
    (14, "b", "O11", "X2", "U3", "15-02-2017", "15-02-2017", "10001", "Technology", "0", "0", "0"),
]

DISPOSITION = {1: "valid", 2: "remove", 3: "remove", 4: "valid", 5: "remove", 6: "remove",
               7: "remove", 8: "fix", 9: "fix", 10: "remove", 11: "remove", 12: "fix",
               13: "remove", 14: "valid"}
LABELS = {2: ["Duplicate Rows"], 3: ["Duplicate Rows", "Special Duplicates"],
          5: ["Negative quantitys"], 6: ["Quantity-Profit Logic"], 7: ["quantity-Sales Logic"],
          8: ["Postal Code Length"], 9: ["Invalid Dates"],
          10: ["Order Date After Delivery Date"], 11: ["Invalid Dates", "Unexpected Category"],
          12: ["Missing Values"],
          13: ["Duplicate Rows", "Special Duplicates", "Negative quantitys",
               "Quantity-Profit Logic"]}


def _dicts():
    out = []
    for rid, f, o, p, c, od, sd, pc, cat, s, q, pr in ROWS:
        state, city = PLACE[pc]
        out.append(dict(row_id=rid, file=f, order_id=o, product_id=p, customer_id=c,
                        segment=SEGMENT[c], order_date=od, ship_date=sd, postal_code=pc,
                        state=state, city=city, category=cat, sales=s, quantity=q, profit=pr,
                        product_name="Item " + p))
    return out


@pytest.fixture(scope="module")
def feed(spark):
    return merged(spark, _dicts())


@pytest.fixture(scope="module")
def audited(feed):
    return audit.audit_feed(feed).cache()


def test_labels_and_dispositions(audited):
    rows = {r["row_id"]: r for r in audited.collect()}
    for rid in range(1, 15):
        assert rows[rid]["inconsistency_type"] == LABELS.get(rid, []), rid
        assert len(rows[rid]["inconsistent_cols"]) == len(rows[rid]["inconsistency_type"])
        assert rows[rid]["disposition"] == DISPOSITION[rid], rid
    assert rows[11]["inconsistent_cols"] == ["ship_date", "category"]


def test_cleaning_and_gaps(feed):
    outcome = clean.cleaning_outcome(feed).cache()
    kept = sorted(r["row_id"] for r in clean.clean_rows(outcome).collect())
    assert kept == [2, 4, 8, 9, 10, 11, 12, 14]
    reasons = {r["row_id"]: r["drop_reason"] for r in clean.dropped_rows(outcome).collect()}
    assert reasons == {1: "Duplicate order_id/product_id (kept highest sales)",
                       3: "Duplicate order_id/product_id (kept highest sales)",
                       5: "Negative sales", 6: "Quantity-Profit Logic",
                       7: "Quantity-Sales Logic", 13: "Negative sales"}
    gaps = sorted(tuple(r) for r in clean.row_id_gaps(clean.clean_rows(outcome)).collect())
    assert gaps == [(3, 3), (5, 7), (13, 13)]
    repaired = {r["row_id"]: r for r in clean.clean_rows(outcome).collect()}
    assert repaired[8]["postal_code"] == "02108"
    assert repaired[9]["order_date"] is None
    assert repaired[11]["ship_date"] is None
    assert repaired[4]["order_date"] == dt.date(2017, 1, 6)


@pytest.fixture(scope="module")
def star(spark, feed):
    cleaned = clean.clean_feed(feed)
    staging = wh.load_staging(cleaned, wh.empty_staging(spark), 1).cache()
    customers = wh.new_customers(staging)
    products = wh.new_products(staging)
    places = wh.new_places(staging)
    fact = wh.fact_rows(staging, customers, products, places).cache()
    return fact, customers, products, places


def test_fact_rows(star):
    fact = star[0]
    assert fact.count() == 7
    days = {r["order_id"]: r["delivery_days"] for r in fact.collect()}
    assert days["O8"] == -2 and days["O9"] is None


def test_sales_by_state_month(star):
    fact, _, _, places = star
    got = {(r["state"], r["month"]): tuple(r)[2:]
           for r in marts.sales_by_state_month(fact, places).collect()}
    assert got == {
        ("MA", "2017-02"): (60.0, 2, 30.0, 4.0, 6.0, 0.1, 1),
        ("NY", "2017-01"): (320.0, 4, 80.0, 2.0, 20.0, 0.0625, 2),
        ("NY", "2017-02"): (100.0, 4, 25.0, 0.0, 10.0, 0.1, 3),
    }


def test_best_customers_ties(star):
    fact, customers, _, _ = star
    got = {r["customer_id"]: (r["total_sales"], r["rank_in_segment"])
           for r in marts.best_customers(fact, customers).collect()}
    assert got == {"U1": (170.0, 1), "U2": (170.0, 1), "U3": (140.0, 1)}


def test_products_by_state_null_total_ranks_first(star):
    fact, _, products, places = star
    got = {(r["state"], r["product_id"]): (r["total_sales"], r["rank_top"], r["rank_bottom"])
           for r in marts.products_by_state(fact, products, places).collect()}
    assert got == {("NY", "X4"): (None, 1, 4), ("NY", "X2"): (250.0, 2, 3),
                   ("NY", "X1"): (150.0, 3, 2), ("NY", "X3"): (20.0, 4, 1),
                   ("MA", "X1"): (60.0, 1, 1)}


def test_manifest(star):
    fact, customers, products, places = star
    m = marts.mart_manifest({
        "m1": marts.sales_by_state_month(fact, places),
        "m2": marts.best_customers(fact, customers),
        "m3": marts.products_by_state(fact, products, places)})
    got = {r["mart_name"]: (r["row_count"], r["distinct_key_count"]) for r in m.collect()}
    assert got == {"m1": (3, 2), "m2": (3, 3), "m3": (5, 4)}


def test_zero_divisors_give_null(spark, star):
    fact, _, _, places = star
    zero = fact.where(F.col("order_id") == "O11")
    row = marts.sales_by_state_month(zero, places).collect()[0]
    assert row["avg_price"] is None and row["profit_margin"] is None
