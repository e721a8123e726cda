"""Physical plan checks: no Python in the audit and cleaning path, no window over the feed,
and column pruning at the scan."""

from __future__ import annotations

import pytest

from ordermill.operators import marts
from ordermill.plans import feed_queries as fq
from ordermill.plans import mart_queries as mq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["audit_rows", "clean_feed", "dropped_rows", "quality_by_file",
                                 "flag_duplicate_keys", "dedup_keep_highest"])
def test_feed_jobs_stay_in_the_jvm_without_key_windows(spark, sf0001, job):
    plan = _plan(getattr(fq, job)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Window" not in plan


def test_single_rule_reads_only_needed_columns(spark, sf0001):
    plan = _plan(fq.flag_negative_sales(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line)
    assert "sales" in scan and "product_name" not in scan and "customer_name" not in scan
    assert "Exchange" not in plan


def test_top_customers_limit_is_partial_before_the_shuffle(spark, sf0001):
    star = mq.staged_star(spark, sf0001)
    plan = _plan(marts.best_customers(star.fact, star.customers))
    assert "WindowGroupLimit" in plan
