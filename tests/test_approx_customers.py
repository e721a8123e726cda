"""Estimated distinct customers per state and month against the exact count."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.plans import mart_queries as mq


def test_estimate_within_bound_for_every_group(spark, sf001):
    approx = mq.approx_distinct_customers(spark, sf001)
    exact = mq.sales_by_state_month(spark, sf001).select("state", "month", "distinct_customers")
    both = approx.join(exact, ["state", "month"], "full")
    rows = both.collect()
    assert rows and all(r["approx_customers"] is not None and r["distinct_customers"] is not None
                        for r in rows if r["state"] is not None)
    for r in rows:
        a, e = r["approx_customers"], r["distinct_customers"]
        if a is None and e is None:
            continue
        if e <= 20:
            assert abs(a - e) <= 1, (r["state"], r["month"], a, e)
        else:
            assert abs(a - e) <= 0.05 * e, (r["state"], r["month"], a, e)
    assert approx.count() == exact.count()
    assert approx.where(F.col("approx_customers") < 0).count() == 0
