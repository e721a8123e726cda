"""Analyses and KPIs over small tables, against results worked out by hand or by plain loops.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from ordermill.operators import kpi


def test_measures_and_customers_by_hand(spark):
    sold = [("2017-01", "S", "P", "C", "Home", 1, "10", 2, "5"), ("2017-01", "S", "Q", "D", None, 2, "-10", 1, "1"),
            ("2017-02", None, "P", "C", "Home", 1, None, None, None)]
    rows = spark.createDataFrame([(*r[:6], r[6] and Decimal(r[6]), r[7], r[8] and Decimal(r[8])) for r in sold],
                                 "month string, state string, product_id string, customer_id string, segment string, customer_sk long, "
                                 "sales decimal(18,2), quantity int, profit decimal(18,2)")
    got = {(r["grain"], r["grain_value"]): tuple(r)[2:] for r in kpi.measures_by_grain(rows).collect()}
    paid, lost, none = (10.0, 2, 5.0, 0.5), (-10.0, 1, 1.0, -0.1), (None,) * 4
    assert got == {("month", "2017-01"): (0.0, 3, 6.0, None), ("month", "2017-02"): none, ("state", "S"): (0.0, 3, 6.0, None),
                   ("state", None): none, ("product", "P"): paid, ("product", "Q"): lost, ("customer", "C"): paid,
                   ("customer", "D"): lost, ("segment", "Home"): paid, ("segment", None): lost}
    customers = {(r["grain"], r["grain_value"]): r["distinct_customers"] for r in kpi.distinct_customers(rows).collect()}
    assert customers == {("month", "2017-01"): 2, ("month", "2017-02"): 1, ("state", "S"): 2, ("state", None): 1,
                         ("segment", "Home"): 1, ("segment", None): 1}
