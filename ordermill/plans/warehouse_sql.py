"""DuckDB SQL stating the warehouse loads, over views `order_lines` and `staged_orders`.

Reference statements for testing: the clean feed of the run is anti-joined against staging
(NULL keys equal) and stamped with the run time and the next batch number; the star after
the run is numbered over the whole staging.
"""

from __future__ import annotations

from ordermill.plans.feed_sql import clean_rows_sql
from ordermill.schemas import APPEND_CONSTRAINTS
from ordermill.plans.star_sql import sales_by_state_month_sql, star_cte

_T = "TIMESTAMP '2019-01-15 00:00:00'"
_BASE = "(SELECT coalesce(max(batch_seq), 0) FROM staged_orders)"
_TYPED = ("row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, "
          "segment, country, city, state, postal_code, region, product_id, category, "
          "sub_category, product_name, sales, quantity, discount, profit")
_SAME_KEY = ("s.order_id IS NOT DISTINCT FROM c.order_id "
             "AND s.product_id IS NOT DISTINCT FROM c.product_id")


def _staged_rows(clean: str, against: str, seq: str) -> str:
    return f"""(
  SELECT {_TYPED}, source_file AS source_file_name, NULL::VARCHAR AS source_month,
         {_T} AS batch_loaded_at, CAST({seq} AS BIGINT) AS batch_seq
  FROM ({clean}) c
  WHERE NOT EXISTS (SELECT 1 FROM {against} s WHERE {_SAME_KEY})
)"""


# Rows the run appends to staging.
NEW_STAGING = _staged_rows(clean_rows_sql(), "staged_orders", f"{_BASE} + 1")
# Staging after the run.
AFTER_RUN_STAGING = f"(SELECT * FROM staged_orders UNION ALL BY NAME SELECT * FROM {NEW_STAGING})"

LOAD_STAGING_SQL = f"SELECT * FROM {NEW_STAGING}"
LOAD_WAREHOUSE_SQL = star_cte(AFTER_RUN_STAGING) + "SELECT * FROM fact"
RESUME_AFTER_STOP_SQL = LOAD_WAREHOUSE_SQL
RUN_ORDER_ETL_SQL = sales_by_state_month_sql(AFTER_RUN_STAGING)
RERUN_SAME_LANDING_SQL = star_cte(AFTER_RUN_STAGING) + """
SELECT 'stg.stg_orders_raw' AS table_name, count(*) AS rows_after_first,
       0 AS rows_added_by_second FROM stg
UNION ALL SELECT 'mdm.mdm_dim_customer', count(*), 0 FROM cust
UNION ALL SELECT 'mdm.mdm_dim_product', count(*), 0 FROM prod
UNION ALL SELECT 'mdm.mdm_dim_geography', count(*), 0 FROM geo
UNION ALL SELECT 'dwh.dwh_fact_sales_order', count(*), 0 FROM fact
"""

LOAD_COUNTS_SQL = f"""
WITH c AS ({clean_rows_sql()}),
counts AS (
  SELECT (SELECT count(*) FROM c) AS incoming_rows,
         (SELECT count(*) FROM staged_orders) AS existing_rows,
         (SELECT count(DISTINCT row(order_id, product_id)) FROM c) AS after_dedup_rows,
         (SELECT count(*) FROM c WHERE EXISTS (SELECT 1 FROM staged_orders s WHERE {_SAME_KEY}))
           AS skipped_rows
)
SELECT incoming_rows, existing_rows, after_dedup_rows, skipped_rows,
       after_dedup_rows - skipped_rows AS inserted_rows,
       existing_rows + after_dedup_rows - skipped_rows AS final_rows
FROM counts
"""

_COMPARED = [c for c in _TYPED.split(", ") if c not in ("row_id", "order_id", "product_id")]
_LEFT = "(SELECT * FROM staged_orders WHERE batch_seq < 22)"
RELOAD_BATCHES_SQL = f"""
WITH s AS (SELECT DISTINCT ON (order_id, product_id) * FROM {AFTER_RUN_STAGING}),
c AS (SELECT true AS found, * FROM {_LEFT}
      UNION ALL BY NAME SELECT true AS found, * FROM {_staged_rows(clean_rows_sql(), _LEFT, "0")}),
compared AS (
  SELECT s.order_id, s.product_id, c.found IS NULL AS gone, s.sales AS sales_before, c.sales AS sales_after,
         list_filter([{", ".join(f"CASE WHEN s.{x} IS DISTINCT FROM c.{x} THEN '{x}' END" for x in _COMPARED)}],
                     lambda x: x IS NOT NULL) AS differing
  FROM s LEFT JOIN c ON {_SAME_KEY}
)
SELECT order_id, product_id, CASE WHEN gone THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN gone THEN [] ELSE differing END AS changed_columns, sales_before, sales_after
FROM compared WHERE gone OR len(differing) > 0
"""

RESENT_STAGED_KEYS_SQL = f"""
SELECT c.order_id, c.product_id, s.sales AS staged_sales, c.sales AS incoming_sales,
       s.source_file_name AS staged_file, c.source_file AS incoming_file,
       c.sales - s.sales AS sales_change
FROM ({clean_rows_sql()}) c JOIN staged_orders s ON {_SAME_KEY}
"""

ASSIGN_SURROGATE_KEYS_SQL = f"""
WITH new_rows AS (SELECT * FROM {NEW_STAGING}),
existing AS (SELECT DISTINCT customer_id FROM staged_orders WHERE customer_id IS NOT NULL),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY sales DESC NULLS LAST, row_id, source_file_name) AS r
  FROM new_rows
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM existing)
)
SELECT (SELECT count(*) FROM existing) + row_number() OVER (ORDER BY customer_id)
         AS customer_sk,
       customer_id, customer_name, segment, true AS is_current, {_T} AS effective_from,
       NULL::TIMESTAMP AS effective_to
FROM picked WHERE r = 1
"""

_SPLIT = "TIMESTAMP '2017-07-01 00:00:00'"
_BATCH1 = _staged_rows(
    clean_rows_sql(f"(SELECT * FROM order_lines WHERE landed_at < {_SPLIT})"),
    "staged_orders", f"{_BASE} + 1")
_BATCH2 = _staged_rows(
    clean_rows_sql(f"(SELECT * FROM order_lines WHERE landed_at >= {_SPLIT})"),
    f"(SELECT order_id, product_id FROM staged_orders UNION ALL "
    f"SELECT order_id, product_id FROM {_BATCH1})", f"{_BASE} + 2")
INCREMENTAL_LANDING_BATCHES_SQL = f"SELECT * FROM {_BATCH1} UNION ALL SELECT * FROM {_BATCH2}"

# Streaming: every landed file is its own batch, in landing order; a key keeps its row from
# the earliest file where it survives that file's cleaning.
_FILES = """(SELECT landed_at AS _landed_at, source_file AS _file,
                    row_number() OVER (ORDER BY landed_at, source_file) AS _k
             FROM (SELECT DISTINCT landed_at, source_file FROM order_lines))"""
_STREAMED = f"""(
  SELECT {_TYPED}, source_file AS source_file_name, NULL::VARCHAR AS source_month,
         {_T} AS batch_loaded_at, CAST({_BASE} + f._k AS BIGINT) AS batch_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                                     ORDER BY _landed_at, source_file, _line_no, _copy_no) AS _f
        FROM ({clean_rows_sql(per="landed_at, source_file,")})) c
  JOIN {_FILES} f ON f._landed_at = c._landed_at AND f._file = c.source_file
  WHERE c._f = 1 AND NOT EXISTS (SELECT 1 FROM staged_orders s WHERE {_SAME_KEY})
)"""
STREAM_LANDED_ORDERS_SQL = f"SELECT * FROM {_STREAMED}"
STREAM_SALES_BY_STATE_MONTH_SQL = sales_by_state_month_sql(
    f"(SELECT * FROM staged_orders UNION ALL BY NAME SELECT * FROM {_STREAMED})")

_NOT_NULL = ("row_id", "source_file_name", "order_id", "customer_id", "product_id",
             "order_date", "city", "postal_code")
_LENGTHS = (("order_id", 64), ("ship_mode", 64), ("customer_id", 64), ("segment", 64),
            ("product_id", 64), ("category", 64), ("sub_category", 64), ("region", 64),
            ("country", 128), ("city", 128), ("state", 128), ("customer_name", 256),
            ("product_name", 256), ("postal_code", 32))
CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'not_null' AS check_type, '{c}' AS column_name, NULL::INTEGER AS limit_value, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS violating_rows FROM staged_orders"
     for c in _NOT_NULL]
    + [f"SELECT 'max_length', '{c}', {n}, count(*) FILTER (WHERE length({c}) > {n}) "
       f"FROM staged_orders" for c, n in _LENGTHS]
    + ["SELECT 'unique', 'order_id/product_id', NULL, coalesce(sum(n), 0) FROM "
       "(SELECT count(*) AS n FROM staged_orders GROUP BY order_id, product_id HAVING n > 1)"])


def _append_checks() -> str:
    tables = {"mdm.mdm_dim_customer": "cust", "mdm.mdm_dim_product": "prod",
              "mdm.mdm_dim_geography": "geo", "dwh.dwh_fact_sales_order": "fact"}
    lengths = {
        "cust": {"customer_id": 64, "customer_name": 256, "segment": 64},
        "prod": {"product_id": 64, "product_name": 256, "sub_category": 64, "category": 64},
        "geo": {"country": 128, "state": 128, "city": 128, "postal_code": 32, "region": 64},
        "fact": {"order_id": 64, "ship_mode": 64, "source_month": 6},
    }
    checks = []
    for table, cte in tables.items():
        not_null, key = APPEND_CONSTRAINTS[table]
        checks += [f"SELECT '{table}' AS table_name, 'not_null' AS check_type, '{c}' AS column_name, "
                   f"NULL::INTEGER AS limit_value, count(*) FILTER ({c} IS NULL) AS violating_rows FROM {cte}"
                   for c in not_null]
        checks += [f"SELECT '{table}', 'max_length', '{c}', {n}, count(*) FILTER (length({c}) > {n}) FROM {cte}"
                   for c, n in lengths[cte].items()]
        checks.append(f"SELECT '{table}', 'unique', '{'/'.join(key)}', NULL, coalesce(sum(n), 0) FROM "
                      f"(SELECT count(*) AS n FROM {cte} GROUP BY {', '.join(key)}) WHERE n > 1")
    return " UNION ALL ".join(checks)


CHECK_WAREHOUSE_CONSTRAINTS_SQL = star_cte(AFTER_RUN_STAGING) + _append_checks()

_ORDERED = [*_TYPED.split(", "), "source_file_name"]
_BROKEN = ", ".join(
    [f"CASE WHEN {c} IS NULL THEN 'not_null {c}' END" for c in sorted(_NOT_NULL, key=_ORDERED.index)]
    + [f"CASE WHEN length({c}) > {n} THEN 'max_length {c}' END" for c, n in sorted(_LENGTHS, key=lambda x: _ORDERED.index(x[0]))])
LOAD_WITH_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT order_id, product_id, row_id, source_file_name, sales,
         list_filter([{_BROKEN}], lambda x: x IS NOT NULL) AS broken FROM {NEW_STAGING})
WHERE len(broken) > 0
"""

CONFORM_PLACES_SQL = f"""
WITH v AS (
  SELECT city, postal_code, country, state, region, count(*) AS n FROM {AFTER_RUN_STAGING}
  WHERE city IS NOT NULL AND postal_code IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY city, postal_code) AS row_count, row_number() OVER (
    PARTITION BY city, postal_code
    ORDER BY (country IS NULL)::INT + (state IS NULL)::INT + (region IS NULL)::INT, n DESC,
             country NULLS LAST, state NULLS LAST, region NULLS LAST) AS r
  FROM v
)
SELECT city, postal_code, country, state, region, row_count, row_count - n AS corrected_rows FROM ranked WHERE r = 1
"""

RESUME_RELOAD_AFTER_STOP_SQL = f"""
SELECT * FROM {_LEFT} UNION ALL BY NAME
SELECT * FROM {_staged_rows(clean_rows_sql(), _LEFT, f"(SELECT coalesce(max(batch_seq), 0) FROM {_LEFT}) + 1")}
"""
