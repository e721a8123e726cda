"""DuckDB SQL stating the analysis jobs, over views `order_lines` and `staged_orders`."""

from __future__ import annotations

from ordermill.operators.rules import RULES
from ordermill.plans.feed_sql import AUDITED_FEED_CTE, CLEAN_CTE, clean_rows_sql
from ordermill.plans.star_sql import star_cte
from ordermill.plans.warehouse_sql import AFTER_RUN_STAGING

_LABELS = ", ".join(f"('{r.label}')" for r in RULES)
_BRANCH = r"'^(.+)_([0-9]{4}-(0[1-9]|1[0-2]))\.[^.]+$'"

AUDIT_DETAIL_BY_RULE_SQL = AUDITED_FEED_CTE + f"""
, detail AS (
  SELECT source_file, label, nullif(regexp_extract(source_file, {_BRANCH}, 1), '') AS branch,
         nullif(regexp_extract(source_file, {_BRANCH}, 2), '') AS file_month, count(*) AS total_rows,
         count(*) FILTER (list_contains(inconsistency_type, label)) AS flagged_rows
  FROM audited, (VALUES {_LABELS}) AS l(label) GROUP BY ALL
)
SELECT source_file, label AS inconsistency_type, branch, file_month, total_rows, flagged_rows,
       flagged_rows / total_rows AS flagged_share,
       (SELECT sum(p.flagged_rows) / sum(p.total_rows) FROM detail p
        WHERE p.branch = d.branch AND p.label = d.label AND p.file_month =
          strftime(CAST(d.file_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')) AS previous_share
FROM detail d
"""

NEGATIVE_AMOUNTS_BY_FILE_SQL = AUDITED_FEED_CTE + """
, amounts AS (
  SELECT source_file, 'sales' AS column_name, sales_x AS v FROM x
  UNION ALL SELECT source_file, 'profit', profit_x FROM x
  UNION ALL SELECT source_file, 'quantity', quantity_x FROM x
)
SELECT source_file, column_name, count(*) FILTER (v < 0) AS negative_rows,
       sum(CAST(v AS DOUBLE)) FILTER (v < 0) AS negative_total,
       count(*) FILTER (v < 0) / count(*) AS negative_share
FROM amounts GROUP BY ALL HAVING count(*) FILTER (v < 0) > 0
"""


def _late(order_date: str, arrived: str) -> str:
    return f"coalesce({order_date} < date_trunc('month', {arrived}) - INTERVAL 1 MONTH, false)"


def _arrivals(feed: str, staging: str) -> str:
    return f"""(
  SELECT order_date, sales, batch_loaded_at AS arrived FROM {staging}
  UNION ALL SELECT order_date, sales, _landed_at FROM ({clean_rows_sql(feed)}) c
  WHERE NOT EXISTS (SELECT 1 FROM {staging} s WHERE s.order_id IS NOT DISTINCT FROM c.order_id
                    AND s.product_id IS NOT DISTINCT FROM c.product_id))"""


_FEED_DATE = """CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
  AND NOT suffix(order_date, '-0000') THEN try_strptime(order_date, '%d-%m-%Y') END"""
_FEED_IN_TIME = f"(SELECT * FROM order_lines WHERE NOT {_late(_FEED_DATE, 'landed_at')})"
_STAGED_IN_TIME = f"(SELECT * FROM staged_orders WHERE NOT {_late('order_date', 'batch_loaded_at')})"

LATE_ROW_IMPACT_SQL = f"""
WITH r AS (
  SELECT order_date, coalesce(sales, 0) AS now, 0 AS at_close, {_late("order_date", "arrived")} AS late
  FROM {_arrivals("order_lines", "staged_orders")}
  UNION ALL
  SELECT order_date, 0, coalesce(sales, 0), false FROM {_arrivals(_FEED_IN_TIME, _STAGED_IN_TIME)}
)
SELECT strftime(order_date, '%Y-%m') AS month, sum(at_close) AS sales_at_close,
       count(*) FILTER (late) AS late_rows, coalesce(sum(now) FILTER (late), 0) AS late_sales,
       sum(now) AS sales_now, sum(now) - sum(at_close) AS restatement,
       CAST(sum(now) - sum(at_close) AS DOUBLE) / nullif(CAST(sum(at_close) AS DOUBLE), 0) AS restated_share
FROM r WHERE order_date IS NOT NULL GROUP BY ALL
"""

CUSTOMER_HISTORY_SQL = f"""
WITH picked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, batch_loaded_at ORDER BY sales DESC NULLS LAST,
    row_id NULLS FIRST, source_file_name NULLS FIRST, order_id NULLS FIRST, product_id NULLS FIRST) AS r
  FROM {AFTER_RUN_STAGING} WHERE customer_id IS NOT NULL
), states AS (
  SELECT *, row_number() OVER w AS n, lag(customer_name) OVER w AS name_before, lag(segment) OVER w AS segment_before
  FROM picked WHERE r = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY batch_loaded_at)
)
SELECT customer_id, row_number() OVER w AS version, customer_name, segment, batch_loaded_at AS effective_from,
       lead(batch_loaded_at) OVER w AS effective_to, lead(batch_loaded_at) OVER w IS NULL AS is_current
FROM states WHERE n = 1 OR customer_name IS DISTINCT FROM name_before OR segment IS DISTINCT FROM segment_before
WINDOW w AS (PARTITION BY customer_id ORDER BY batch_loaded_at)
"""

PRICE_OUTLIERS_SQL = CLEAN_CTE + """
, priced AS (
  SELECT order_id, product_id, source_file,
         CAST(sales AS DOUBLE) / (quantity * (1 - CAST(discount AS DOUBLE))) AS list_price
  FROM clean WHERE product_id IS NOT NULL AND sales > 0 AND quantity > 0 AND discount >= 0 AND discount < 1
), compared AS (SELECT *, median(list_price) OVER (PARTITION BY product_id) AS usual_price FROM priced)
SELECT *, list_price / usual_price AS ratio FROM compared
WHERE list_price / usual_price >= 1.5 OR list_price / usual_price <= 1 / 1.5
"""


def _extra_date(c: str) -> str:
    return f"""CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
      AND NOT starts_with({c}, '0000') AND (length({c}) = 10 OR TRY_CAST(substr({c}, 12) AS TIME) IS NOT NULL)
      THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END"""


RECOVER_DATES_SQL = CLEAN_CTE + f"""
, gained AS (
  SELECT *, CASE WHEN order_d IS NULL THEN {_extra_date("order_date")} END AS new_order,
         CASE WHEN ship_d IS NULL THEN {_extra_date("ship_date")} END AS new_ship
  FROM outcome WHERE kept
)
SELECT order_id, product_id, source_file, coalesce(order_d, new_order) AS order_date,
       coalesce(ship_d, new_ship) AS ship_date,
       list_filter([CASE WHEN new_order IS NOT NULL THEN 'order_date' END,
                    CASE WHEN new_ship IS NOT NULL THEN 'ship_date' END], lambda v: v IS NOT NULL) AS recovered,
       TRY_CAST(round(sales_x, 2) AS DECIMAL(18,2)) AS sales
FROM gained WHERE new_order IS NOT NULL OR new_ship IS NOT NULL
"""

PRODUCT_PAIRS_SQL = star_cte(AFTER_RUN_STAGING) + """
, lines AS (SELECT DISTINCT order_id, product_id FROM star),
orders AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT p.*, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM fact) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN orders a ON a.product_id = product_a JOIN orders b ON b.product_id = product_b
"""

DOUBLE_BOOKED_SALES_SQL = f"""
SELECT customer_id, product_id, order_date, quantity, sales, count(*) AS bookings,
       coalesce(list(order_id ORDER BY order_id) FILTER (order_id IS NOT NULL), []) AS order_ids,
       count(order_id) = count(*) AND count(DISTINCT lower(replace(order_id, ' ', ''))) = 1 AS same_order,
       sales * (count(*) - 1) AS excess_sales
FROM {AFTER_RUN_STAGING}
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
  AND quantity IS NOT NULL AND sales IS NOT NULL
GROUP BY customer_id, product_id, order_date, quantity, sales HAVING count(*) > 1
"""

MISSING_DELIVERIES_SQL = f"""
WITH f AS (
  SELECT regexp_extract(path, '[^/!]+$') AS source_file FROM landed_files
), named AS (
  SELECT source_file, regexp_extract(source_file, {_BRANCH}, 1) AS branch,
         CAST(regexp_extract(source_file, {_BRANCH}, 2) || '-01' AS DATE) AS m, count(*) AS files
  FROM f WHERE regexp_matches(source_file, '(?i)[.](csv|xlsx)$') AND regexp_matches(source_file, {_BRANCH})
  GROUP BY ALL
), seen AS (
  SELECT branch, m, sum(files) AS files,
         sum((SELECT count(*) FROM order_lines o WHERE o.source_file = named.source_file)) AS row_count
  FROM named GROUP BY ALL
), months AS (
  SELECT branch, CAST(unnest(generate_series(min(m), (SELECT max(m) FROM seen), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM seen GROUP BY branch
), complete AS (
  SELECT branch, m, coalesce(files, 0) AS files, coalesce(row_count, 0) AS row_count
  FROM months LEFT JOIN seen USING (branch, m)
), compared AS (
  SELECT *, (SELECT median(p.row_count) FROM complete p WHERE p.branch = c.branch AND p.row_count > 0
             AND p.m < c.m AND p.m >= c.m - INTERVAL 12 MONTH) AS usual_rows
  FROM complete c
)
SELECT branch, strftime(m, '%Y-%m') AS month, files, row_count,
       CASE WHEN files = 0 THEN 'missing' WHEN row_count = 0 THEN 'empty' ELSE 'delivered' END AS status,
       usual_rows, row_count / usual_rows AS share_of_usual
FROM compared
"""

CUSTOMER_RETENTION_SQL = star_cte(AFTER_RUN_STAGING) + """
, won AS (SELECT customer_sk, date_trunc('month', min(order_date)) AS m FROM fact GROUP BY 1)
SELECT strftime(w.m, '%Y-%m') AS first_month, date_diff('month', w.m, f.order_date) AS months_since,
       (SELECT count(*) FROM won x WHERE x.m = w.m) AS customers, count(DISTINCT customer_sk) AS active_customers,
       count(DISTINCT customer_sk) / (SELECT count(*) FROM won x WHERE x.m = w.m) AS retention,
       coalesce(sum(sales), 0) AS total_sales
FROM fact f JOIN won w USING (customer_sk) GROUP BY w.m, months_since
"""
