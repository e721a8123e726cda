"""Forecasts of state sales, customers who come back, gaps in deliveries and double bookings.

The small tables are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from ordermill.operators.trends import customer_retention, forecast_state_sales

FACTS = "geography_sk long, customer_sk long, order_date date, sales decimal(18,2)"
PLACES = "geography_sk long, state string"


def _errors(rows):
    actual, ago = [float(r["actual_sales"]) for r in rows], [float(r["year_ago_sales"]) for r in rows]
    forecast = [r["forecast"] for r in rows]
    miss = lambda guess: sum(abs(g - a) for g, a in zip(guess, actual))
    return miss(forecast), miss(ago), abs(sum(forecast) - sum(actual)), abs(sum(ago) - sum(actual))


def test_forecast_of_a_steady_trend(spark):
    # yearly totals grow by 120 for state A and are 0 in state B; January sells double
    sold = [(1, 1, dt.date(2015 + y, m, 3), Decimal((100 + 10 * y) * (2 if m == 1 else 1))) for y in range(3) for m in range(1, 13)]
    sold += [(2, 2, dt.date(2016, 5, 1), None), (3, 3, dt.date(2016, 5, 1), Decimal(5))]
    fact, places = spark.createDataFrame(sold, FACTS), spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], PLACES)
    rows = {(r["state"], r["month"]): r["forecast"] for r in forecast_state_sales(fact, places, "2017-12", 2).collect()}
    assert set(rows) == {(s, m) for s in "AB" for m in ("2018-01", "2018-02")}
    assert abs(rows["A", "2018-01"] - 260) < 1e-6 and abs(rows["A", "2018-02"] - 130) < 1e-6 and rows["B", "2018-01"] == 0
    short = forecast_state_sales(fact.where("order_date < '2015-03-01'"), places, "2015-02", 1).collect()
    assert [(r["state"], r["forecast"]) for r in short] == [("A", 150.0)]
    assert forecast_state_sales(fact.limit(0), places, "2017-12").count() == 0


def test_retention_by_hand(spark):
    day = dt.date
    sold = [(1, 1, day(2017, 11, 2), Decimal(5)), (1, 1, day(2017, 11, 9), None), (1, 1, day(2018, 1, 1), Decimal(7)),
            (1, 2, day(2017, 11, 30), Decimal(1)), (1, 3, day(2018, 1, 5), Decimal(2))]
    got = {(r["first_month"], r["months_since"]): tuple(r)[2:] for r in customer_retention(spark.createDataFrame(sold, FACTS)).collect()}
    assert got == {("2017-11", 0): (2, 2, 1.0, Decimal(6)), ("2017-11", 2): (2, 1, 0.5, Decimal(7)), ("2018-01", 0): (1, 1, 1.0, Decimal(2))}
