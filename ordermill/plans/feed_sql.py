"""DuckDB SQL stating what the feed jobs return, over a view `order_lines`.

These are reference statements used to test the Spark jobs: plain windows and groupings
that say what the result is, independent of how the Spark plans compute it.
"""

from __future__ import annotations

from ordermill.functions.text import NULL_TOKENS
from ordermill.schemas import FEED_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUM = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_DATE = r"'[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}'"


def _nullif(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _exact(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST({c} AS DECIMAL(38,18)) END"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, {_DATE}) AND NOT suffix({c}, '-0000') "
            f"THEN TRY_CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END")


_LABELS = [
    ("dup_key", "Duplicate Rows", "order_id/product_id"),
    ("dup_amount", "Special Duplicates", "order_id/product_id/sales"),
    ("missing_mandatory", "Missing Values", "mandatory_columns"),
    ("negative_sales", "Negative quantitys", "sales"),
    ("quantity_profit", "Quantity-Profit Logic", "quantity/profit"),
    ("quantity_sales", "quantity-Sales Logic", "quantity/sales"),
    ("bad_order_date", "Invalid Dates", "order_date"),
    ("bad_ship_date", "Invalid Dates", "ship_date"),
    ("order_after_ship", "Order Date After Delivery Date", "order_date/ship_date"),
    ("unexpected_category", "Unexpected Category", "category"),
    ("bad_postal_length", "Postal Code Length", "postal_code"),
]


def _list(idx: int) -> str:
    items = ", ".join(f"CASE WHEN {f} THEN '{v[idx - 1]}' END" for f, *v in _LABELS)
    return f"list_filter([{items}], lambda v: v IS NOT NULL)"


# Arrival order; copy_no tells apart identical repeated rows, which carry the same line.
ARRIVAL = "landed_at, source_file, line_no, copy_no"

def audited_feed_cte(source: str = "order_lines") -> str:
    """The audited feed: normalised text, exact numbers, parsed dates, every flag, the issue
    lists and the disposition. Ends with a CTE named `audited`."""
    return f"""
WITH feed AS (
  SELECT row_id, {", ".join(_nullif(c) for c in FEED_COLUMNS)}, source_file, line_no,
         CAST(landed_at AS TIMESTAMP) AS landed_at,
         row_number() OVER (PARTITION BY source_file, line_no) AS copy_no
  FROM {source}
), x AS (
  SELECT *, {_exact("sales")} AS sales_x, {_exact("quantity")} AS quantity_x,
         {_exact("profit")} AS profit_x, {_exact("discount")} AS discount_x,
         {_date("order_date")} AS order_d, {_date("ship_date")} AS ship_d
  FROM feed
), a AS (
  SELECT *,
    row_number() OVER (PARTITION BY order_id, product_id ORDER BY {ARRIVAL}) > 1 AS dup_key,
    row_number() OVER (PARTITION BY order_id, product_id, sales_x ORDER BY {ARRIVAL}) > 1
      AS dup_amount,
    (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity_x IS NULL
      OR sales_x IS NULL OR order_date IS NULL OR ship_date IS NULL) AS missing_mandatory,
    coalesce(sales_x < 0, false) AS negative_sales,
    coalesce(quantity_x < 0 AND profit_x > 0, false) AS quantity_profit,
    coalesce(quantity_x = 0 AND sales_x > 0, false) AS quantity_sales,
    order_d IS NULL AS bad_order_date,
    ship_d IS NULL AS bad_ship_date,
    coalesce(order_d > ship_d, false) AS order_after_ship,
    NOT coalesce(category IN ('Office Supplies', 'Furniture', 'Technology'), false)
      AS unexpected_category,
    NOT coalesce(length(postal_code) = 5, false) AS bad_postal_length
  FROM x
), audited AS (
  SELECT *, {_list(1)} AS inconsistency_type, {_list(2)} AS inconsistent_cols,
    CASE WHEN dup_key OR dup_amount OR negative_sales OR quantity_profit OR quantity_sales
              OR order_after_ship OR unexpected_category THEN 'remove'
         WHEN missing_mandatory OR bad_order_date OR bad_ship_date OR bad_postal_length
              THEN 'fix'
         ELSE 'valid' END AS disposition
  FROM a
)
"""


AUDITED_FEED_CTE = audited_feed_cte()


def clean_cte(source: str = "order_lines", per: str = "") -> str:
    """Cleaning on top of the audited feed; ends with CTEs `outcome` and `clean`.

    `per` (for example "landed_at, source_file,") scopes the one-row-per-key rule."""
    return audited_feed_cte(source) + f"""
, amounts AS (
  SELECT *, CASE WHEN coalesce(sales_x < 0, false) THEN 'Negative sales'
                 WHEN coalesce(quantity_x < 0 AND profit_x > 0, false) THEN 'Quantity-Profit Logic'
                 WHEN coalesce(quantity_x = 0 AND sales_x > 0, false) THEN 'Quantity-Sales Logic'
            END AS amount_reason
  FROM x
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {per} order_id, product_id
                               ORDER BY sales_x DESC NULLS LAST, {ARRIVAL}) AS keep_rank
  FROM amounts WHERE amount_reason IS NULL
), outcome AS (
  SELECT *, NULL::VARCHAR AS drop_reason, keep_rank = 1 AS kept FROM ranked
  UNION ALL BY NAME
  SELECT *, amount_reason AS drop_reason, false AS kept FROM amounts
  WHERE amount_reason IS NOT NULL
), clean AS (
  SELECT row_id, order_id, order_d AS order_date, ship_d AS ship_date, ship_mode, customer_id,
         customer_name, segment, country, city, state,
         CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END
           AS postal_code,
         region, product_id, category, sub_category, product_name,
         TRY_CAST(round(sales_x, 2) AS DECIMAL(18,2)) AS sales,
         CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER)
         END AS quantity,
         TRY_CAST(round(discount_x, 4) AS DECIMAL(9,4)) AS discount,
         TRY_CAST(round(profit_x, 2) AS DECIMAL(18,2)) AS profit, source_file,
         landed_at AS _landed_at, line_no AS _line_no, copy_no AS _copy_no
  FROM outcome WHERE kept
)
"""


CLEAN_CTE = clean_cte()

CLEAN_COLUMNS = ("row_id, order_id, order_date, ship_date, ship_mode, customer_id, "
                 "customer_name, segment, country, city, state, postal_code, region, product_id, "
                 "category, sub_category, product_name, sales, quantity, discount, profit, "
                 "source_file")


def clean_rows_sql(source: str = "order_lines", per: str = "") -> str:
    """A query of the clean rows of `source` (a table or a parenthesised query), with their
    arrival as _landed_at, _line_no and _copy_no."""
    return clean_cte(source, per) + "SELECT * FROM clean"


def _flagged(flag: str, extra: str = "") -> str:
    return AUDITED_FEED_CTE + f"SELECT source_file, line_no, row_id{extra} FROM audited WHERE {flag}"


FLAG_DUPLICATE_KEYS_SQL = _flagged("dup_key")
FLAG_DUPLICATE_AMOUNTS_SQL = _flagged("dup_amount")
FLAG_MISSING_MANDATORY_SQL = _flagged("missing_mandatory")
FLAG_NEGATIVE_SALES_SQL = _flagged("negative_sales")
FLAG_QUANTITY_PROFIT_SQL = _flagged("quantity_profit")
FLAG_QUANTITY_SALES_SQL = _flagged("quantity_sales")
FLAG_ORDER_AFTER_SHIP_SQL = _flagged("order_after_ship")
FLAG_UNEXPECTED_CATEGORY_SQL = _flagged("unexpected_category", ", 'Check with Customer' AS hint")
FLAG_POSTAL_LENGTH_SQL = _flagged(
    "bad_postal_length",
    ", postal_code, CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') "
    "ELSE postal_code END AS repaired")
FLAG_INVALID_DATES_SQL = AUDITED_FEED_CTE + """
SELECT source_file, line_no, row_id, 'order_date' AS column_name, order_date AS raw_value
FROM audited WHERE bad_order_date
UNION ALL
SELECT source_file, line_no, row_id, 'ship_date', ship_date FROM audited WHERE bad_ship_date
"""
AUDIT_ROWS_SQL = AUDITED_FEED_CTE + """
SELECT source_file, line_no, row_id, inconsistency_type, inconsistent_cols FROM audited
"""
ROW_DISPOSITION_SQL = AUDITED_FEED_CTE + """
SELECT source_file, line_no, row_id, disposition FROM audited
"""
QUALITY_BY_FILE_SQL = AUDITED_FEED_CTE + """
, q AS (
  SELECT source_file, count(*) AS total_rows,
         count(*) FILTER (WHERE disposition = 'remove') AS invalid_removed_rows,
         count(*) FILTER (WHERE disposition = 'fix') AS invalid_fixed_rows
  FROM audited GROUP BY source_file
)
SELECT source_file, total_rows,
       total_rows - invalid_removed_rows - invalid_fixed_rows AS valid_rows,
       invalid_removed_rows + invalid_fixed_rows AS invalid_rows,
       invalid_removed_rows, invalid_fixed_rows,
       round_even(CAST(total_rows - invalid_removed_rows - invalid_fixed_rows AS DOUBLE)
                  * 100 / total_rows, 2) AS validation_pct
FROM q
"""
ISSUE_COUNTS_CTE = AUDITED_FEED_CTE + """
, per_label AS (
  SELECT source_file, t AS inconsistency_type, count(*) AS row_count
  FROM (SELECT source_file, unnest(list_distinct(inconsistency_type)) AS t FROM audited)
  GROUP BY ALL
)
"""
ISSUE_RANKING_SQL = ISSUE_COUNTS_CTE + """
SELECT inconsistency_type, sum(row_count) AS row_count,
       dense_rank() OVER (ORDER BY sum(row_count) DESC) AS rank
FROM per_label GROUP BY inconsistency_type
"""
QUALITY_TOTALS_SQL = AUDITED_FEED_CTE + """
SELECT d.disposition, count(a.disposition) AS row_count,
       count(a.disposition) / (SELECT count(*) FROM audited)::DOUBLE AS share
FROM (VALUES ('valid'), ('remove'), ('fix')) d(disposition)
LEFT JOIN audited a ON a.disposition = d.disposition
GROUP BY d.disposition
"""
CLEAN_FEED_SQL = CLEAN_CTE + f"SELECT {CLEAN_COLUMNS} FROM clean"
DROPPED_ROWS_SQL = CLEAN_CTE + """
SELECT source_file, line_no, row_id, order_id, product_id, sales,
       coalesce(drop_reason, 'Duplicate order_id/product_id (kept highest sales)') AS drop_reason
FROM outcome WHERE NOT kept
"""
DEDUP_KEEP_HIGHEST_SQL = AUDITED_FEED_CTE + f"""
SELECT order_id, product_id, source_file, line_no, row_id, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                               ORDER BY sales_x DESC NULLS LAST, {ARRIVAL}) AS r
  FROM x) WHERE r = 1
"""
REPAIR_DATES_SQL = AUDITED_FEED_CTE + """
SELECT source_file, line_no, row_id, order_d AS order_date, ship_d AS ship_date FROM x
"""
REPAIR_POSTAL_CODE_SQL = AUDITED_FEED_CTE + """
SELECT source_file, line_no, row_id, postal_code,
       CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END
         AS repaired
FROM x
"""
ROW_ID_GAPS_SQL = CLEAN_CTE + """
SELECT id + 1 AS gap_start, nxt - 1 AS gap_end FROM (
  SELECT id, lead(id) OVER (ORDER BY id) AS nxt
  FROM (SELECT DISTINCT row_id AS id FROM clean WHERE row_id IS NOT NULL))
WHERE nxt - id > 1
"""
DUPLICATE_KEY_REPORT_SQL = AUDITED_FEED_CTE + """
SELECT order_id, product_id, count(*) AS row_count, count(DISTINCT sales_x) AS distinct_sales,
       CAST(max(sales_x) AS DOUBLE) AS max_sales, count(DISTINCT source_file) AS file_count
FROM x GROUP BY order_id, product_id HAVING count(*) >= 2
"""
CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = AUDITED_FEED_CTE + """
SELECT customer_id, count(DISTINCT customer_name) AS name_count,
       count(DISTINCT segment) AS segment_count, count(*) AS row_count
FROM feed WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT customer_name) > 1 OR count(DISTINCT segment) > 1
"""
LATE_ROWS_BY_FILE_SQL = AUDITED_FEED_CTE + """
SELECT source_file, count(*) AS total_rows, count(order_d) AS dated_rows,
       count(*) FILTER (WHERE order_d < date_trunc('month', landed_at) - INTERVAL 1 MONTH)
         AS late_rows,
       min(order_d) FILTER (WHERE order_d < date_trunc('month', landed_at) - INTERVAL 1 MONTH)
         AS oldest_order_date
FROM x GROUP BY source_file
"""

NORMALIZE_NULL_TOKENS_SQL = AUDITED_FEED_CTE + """
SELECT row_id, {cols}, source_file, line_no, landed_at FROM feed
""".format(cols=", ".join(FEED_COLUMNS))
CONFORM_FEED_TYPES_SQL = AUDITED_FEED_CTE + """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       country, city, state, postal_code, region, product_id, category, sub_category,
       product_name, TRY_CAST(round(sales_x, 2) AS DECIMAL(18,2)) AS sales,
       CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER)
       END AS quantity,
       TRY_CAST(round(discount_x, 4) AS DECIMAL(9,4)) AS discount,
       TRY_CAST(round(profit_x, 2) AS DECIMAL(18,2)) AS profit, source_file, line_no, landed_at
FROM x
"""
AUDIT_DETAIL_SQL = AUDITED_FEED_CTE + """
SELECT source_file, line_no, row_id, inconsistency_type, inconsistent_cols, disposition,
       strftime(order_d, '%d-%m-%Y') AS order_date_fix,
       strftime(ship_d, '%d-%m-%Y') AS ship_date_fix,
       CASE WHEN length(postal_code) < 5 THEN lpad(postal_code, 5, '0') ELSE postal_code END
         AS postal_code_fix,
       CASE WHEN category IN ('Office Supplies', 'Furniture', 'Technology') THEN category
            ELSE 'Check with Customer' END AS category_hint
FROM audited
"""

# Report text per label, as in the rule catalog.
_CATALOG = """
(VALUES
 ('Duplicate Rows', 'Extra duplicate rows based on order_id and product_id',
  'Remove Duplicate Rows'),
 ('Special Duplicates', 'Duplicate rows considering order_id, product_id, and sales',
  'Remove Duplicate Row and share with customer'),
 ('Missing Values', 'Mandatory columns missing values',
  'Keep but share with customer to fill if available'),
 ('Negative quantitys', 'Sales quantity is negative', 'Remove Row and share with customer'),
 ('Quantity-Profit Logic', 'Quantity negative while profit positive',
  'Remove Row and share with customer'),
 ('quantity-Sales Logic', 'Quantity is zero but sales > 0', 'Remove Row and share with customer'),
 ('Invalid Dates', 'Dates are not in correct format (DD-MM-YYYY)', 'Fix Format'),
 ('Order Date After Delivery Date', 'Order date occurs after ship/delivery date',
  'Remove Row and share with customer'),
 ('Unexpected Category', 'Category is not in the expected set',
  'Remove Row and share with customer'),
 ('Postal Code Length', 'Postal code is not 5 digits', 'Fix Format')
) AS catalog(inconsistency_type, description, suggestion)
"""
ISSUE_SUMMARY_SQL = ISSUE_COUNTS_CTE + f"""
SELECT p.inconsistency_type, coalesce(catalog.description, 'Check and validate') AS description,
       coalesce(catalog.suggestion, 'Check with Customer') AS suggestion, p.row_count,
       p.source_file
FROM per_label p LEFT JOIN {_CATALOG} ON catalog.inconsistency_type = p.inconsistency_type
"""
ISSUE_EXAMPLES_SQL = AUDITED_FEED_CTE + """
, labeled AS (
  SELECT *, unnest(list_distinct(inconsistency_type)) AS label FROM audited
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY label ORDER BY landed_at, source_file, line_no) AS r,
         row_number() OVER (PARTITION BY label, landed_at, source_file, line_no
                            ORDER BY copy_no) AS c
  FROM labeled
)
SELECT label AS inconsistency_type, row_id, {cols}, source_file, line_no, inconsistent_cols
FROM ranked WHERE r <= 2 AND c = 1
""".format(cols=", ".join(FEED_COLUMNS))
CLEAN_AND_QUARANTINE_SQL = CLEAN_FEED_SQL
STREAM_QUALITY_BY_FILE_SQL = QUALITY_BY_FILE_SQL
AUDIT_LANDED_FILES_SQL = QUALITY_BY_FILE_SQL
READ_DELIMITED_FEED_SQL = AUDITED_FEED_CTE + """
SELECT row_id, {cols}, source_file FROM feed WHERE lower(source_file) LIKE '%.csv'
""".format(cols=", ".join(FEED_COLUMNS))
READ_WORKBOOK_FEED_SQL = AUDITED_FEED_CTE + """
SELECT row_id, {cols}, source_file FROM feed WHERE lower(source_file) LIKE '%.xlsx'
""".format(cols=", ".join(FEED_COLUMNS))
QUARANTINE_BY_REASON_SQL = CLEAN_CTE + f"""
SELECT source_file,
       coalesce(drop_reason, 'Duplicate order_id/product_id (kept highest sales)') AS drop_reason,
       count(*) AS dropped_rows,
       CASE WHEN count(sales_x) = count(*) FILTER (regexp_full_match(sales, {_NUM})) THEN CAST(sum(sales_x) AS DOUBLE)
            ELSE sum(TRY_CAST(sales AS DOUBLE)) FILTER (regexp_full_match(sales, {_NUM})) END AS sales_at_stake
FROM outcome WHERE NOT kept GROUP BY ALL
"""
