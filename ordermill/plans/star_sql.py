"""DuckDB SQL stating the star, marts and KPIs built from a view `staged_orders`.

Reference statements for testing the Spark jobs: dimensions numbered with plain
row_number windows, the fact by joins, marts and KPIs by grouping.
"""

from __future__ import annotations

_PICK = "batch_seq, sales DESC NULLS LAST, row_id, source_file_name"
_T = "TIMESTAMP '2019-01-15 00:00:00'"

def star_cte(staging: str = "staged_orders") -> str:
    """Dimensions and fact over the whole staging; ends with CTEs cust, prod, geo, fact, star."""
    return f"""
WITH stg AS (SELECT * FROM {staging}),
cust AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id, customer_name,
         segment, true AS is_current, {_T} AS effective_from, NULL::TIMESTAMP AS effective_to
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_PICK}) AS r
        FROM stg WHERE customer_id IS NOT NULL) WHERE r = 1
), prod AS (
  SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id, product_name,
         sub_category, category, true AS is_current, {_T} AS effective_from,
         NULL::TIMESTAMP AS effective_to
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {_PICK}) AS r
        FROM stg WHERE product_id IS NOT NULL) WHERE r = 1
), geo AS (
  SELECT row_number() OVER (ORDER BY country NULLS FIRST, state NULLS FIRST, city NULLS FIRST,
                            postal_code NULLS FIRST, region NULLS FIRST) AS geography_sk, *
  FROM (SELECT DISTINCT country, state, city, postal_code, region FROM stg
        WHERE city IS NOT NULL AND postal_code IS NOT NULL)
), fact AS (
  SELECT s.order_id, s.order_date, s.ship_date,
         CAST(s.ship_date - s.order_date AS INTEGER) AS delivery_days, s.ship_mode,
         c.customer_sk, p.product_sk, g.geography_sk, s.sales, s.quantity, s.discount, s.profit,
         s.source_month, s.batch_loaded_at
  FROM stg s
  JOIN cust c ON c.customer_id = s.customer_id
  JOIN prod p ON p.product_id = s.product_id
  LEFT JOIN geo g ON g.country IS NOT DISTINCT FROM s.country
       AND g.state IS NOT DISTINCT FROM s.state AND g.city = s.city
       AND g.postal_code = s.postal_code AND g.region IS NOT DISTINCT FROM s.region
  WHERE s.order_id IS NOT NULL AND s.order_date IS NOT NULL
), star AS (
  SELECT f.*, c.customer_id, c.customer_name, c.segment, p.product_id, p.product_name, g.state,
         strftime(f.order_date, '%Y-%m') AS month
  FROM fact f
  LEFT JOIN cust c USING (customer_sk)
  LEFT JOIN prod p USING (product_sk)
  LEFT JOIN geo g USING (geography_sk)
)
"""


STAR_CTE = star_cte()


def sales_by_state_month_sql(staging: str = "staged_orders") -> str:
    return star_cte(staging) + _SALES_BY_STATE_MONTH


_SALES_BY_STATE_MONTH = """
SELECT state, month, CAST(sum(sales) AS DOUBLE) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales) AS DOUBLE) / NULLIF(sum(quantity), 0) AS avg_price,
       avg(delivery_days) AS avg_delivery_days, CAST(sum(profit) AS DOUBLE) AS total_profit,
       CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(sales) AS DOUBLE), 0) AS profit_margin,
       count(DISTINCT customer_sk) AS distinct_customers
FROM star WHERE geography_sk IS NOT NULL GROUP BY state, month
"""

LOAD_DIM_CUSTOMER_SQL = STAR_CTE + "SELECT * FROM cust"
LOAD_DIM_PRODUCT_SQL = STAR_CTE + "SELECT * FROM prod"
LOAD_DIM_GEOGRAPHY_SQL = STAR_CTE + "SELECT * FROM geo"
LOAD_FACT_SQL = STAR_CTE + "SELECT * FROM fact"

SALES_BY_STATE_MONTH_SQL = sales_by_state_month_sql()
KPI_MONTHLY_SALES_BY_STATE_SQL = STAR_CTE + """
SELECT state, month, CAST(sum(sales) AS DOUBLE) AS total_sales
FROM star WHERE geography_sk IS NOT NULL GROUP BY state, month
"""
_CUSTOMER_TOTALS = """
SELECT customer_id, customer_name, segment, sum(sales) AS total FROM star
GROUP BY customer_id, customer_name, segment
"""
KPI_CUSTOMER_RANK_SQL = STAR_CTE + f"""
SELECT customer_id, customer_name, segment, CAST(total AS DOUBLE) AS total_sales,
       dense_rank() OVER (PARTITION BY segment ORDER BY total DESC NULLS FIRST) AS rank_in_segment
FROM ({_CUSTOMER_TOTALS})
"""
BEST_CUSTOMERS_SQL = f"SELECT * FROM ({KPI_CUSTOMER_RANK_SQL}) WHERE rank_in_segment <= 10"
PRODUCTS_BY_STATE_SQL = STAR_CTE + """
SELECT product_id, product_name, state, CAST(total AS DOUBLE) AS total_sales,
       dense_rank() OVER (PARTITION BY state ORDER BY total DESC NULLS FIRST) AS rank_top,
       dense_rank() OVER (PARTITION BY state ORDER BY total ASC NULLS LAST) AS rank_bottom
FROM (SELECT product_id, product_name, state, sum(sales) AS total FROM star
      WHERE geography_sk IS NOT NULL GROUP BY ALL)
"""
KPI_TOP_BOTTOM_PRODUCTS_SQL = (f"SELECT * FROM ({PRODUCTS_BY_STATE_SQL}) "
                               "WHERE rank_top <= 5 OR rank_bottom <= 5")
MART_MANIFEST_SQL = f"""
SELECT 'dm_sales_by_state_month' AS mart_name, count(*) AS row_count,
       count(DISTINCT state) AS distinct_key_count FROM ({SALES_BY_STATE_MONTH_SQL})
UNION ALL
SELECT 'dm_best_customers', count(*), count(DISTINCT customer_id) FROM ({BEST_CUSTOMERS_SQL})
UNION ALL
SELECT 'dm_products_by_state', count(*), count(DISTINCT product_id) FROM ({PRODUCTS_BY_STATE_SQL})
"""
KPI_MEASURES_BY_GRAIN_SQL = STAR_CTE + """
, g AS (
  SELECT 'month' AS grain, month AS grain_value, sales, quantity, profit FROM star
  UNION ALL SELECT 'state', state, sales, quantity, profit FROM star
  UNION ALL SELECT 'product', product_id, sales, quantity, profit FROM star
  UNION ALL SELECT 'customer', customer_id, sales, quantity, profit FROM star
  UNION ALL SELECT 'segment', segment, sales, quantity, profit FROM star
)
SELECT grain, grain_value, CAST(sum(sales) AS DOUBLE) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(profit) AS DOUBLE) AS total_profit,
       CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(sales) AS DOUBLE), 0) AS profit_margin
FROM g GROUP BY grain, grain_value
"""
KPI_DISTINCT_CUSTOMERS_SQL = STAR_CTE + """
SELECT 'month' AS grain, month AS grain_value, count(DISTINCT customer_sk) AS distinct_customers
FROM star GROUP BY month
UNION ALL SELECT 'state', state, count(DISTINCT customer_sk) FROM star GROUP BY state
UNION ALL SELECT 'segment', segment, count(DISTINCT customer_sk) FROM star GROUP BY segment
"""
KPI_DELIVERY_DAYS_BY_STATE_SQL = STAR_CTE + """
SELECT state, avg(delivery_days) AS avg_delivery_days, count(*) AS line_count,
       count(delivery_days) AS dated_count
FROM star WHERE geography_sk IS NOT NULL GROUP BY state
"""
KPI_DELIVERY_DAYS_BY_PRODUCT_SQL = STAR_CTE + """
SELECT product_id, product_name, avg_delivery_days,
       dense_rank() OVER (ORDER BY avg_delivery_days DESC NULLS FIRST) AS rank_slowest,
       dense_rank() OVER (ORDER BY avg_delivery_days ASC NULLS LAST) AS rank_fastest
FROM (SELECT product_id, product_name, avg(delivery_days) AS avg_delivery_days
      FROM star GROUP BY product_id, product_name)
"""
GEOGRAPHY_CONFLICTS_SQL = """
SELECT city, postal_code, count(*) AS variant_count, sum(n) AS row_count FROM (
  SELECT city, postal_code, country, state, region, count(*) AS n FROM staged_orders
  WHERE city IS NOT NULL AND postal_code IS NOT NULL GROUP BY ALL)
GROUP BY city, postal_code HAVING count(*) > 1
"""
PUBLISH_MARTS_SQL = MART_MANIFEST_SQL
EXPORT_MARTS_CSV_SQL = f"""
SELECT mart_name, row_count AS csv_rows, row_count AS gzip_rows FROM ({MART_MANIFEST_SQL})
UNION ALL
SELECT 'mart_manifest', 3, 3
"""
FACT_RECONCILIATION_SQL = STAR_CTE + """
, s AS (SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS staged_rows,
               CAST(sum(sales) AS DOUBLE) AS staged_sales FROM stg GROUP BY 1),
f AS (SELECT month, count(*) AS fact_rows, CAST(sum(sales) AS DOUBLE) AS fact_sales
      FROM star GROUP BY 1),
m AS (SELECT month, sum(total_sales) AS mart_sales FROM (
        SELECT state, month, CAST(sum(sales) AS DOUBLE) AS total_sales FROM star
        WHERE geography_sk IS NOT NULL GROUP BY state, month) GROUP BY 1)
SELECT s.month, s.staged_rows, s.staged_sales, coalesce(f.fact_rows, 0) AS fact_rows,
       f.fact_sales, m.mart_sales
FROM s LEFT JOIN f ON f.month IS NOT DISTINCT FROM s.month
       LEFT JOIN m ON m.month IS NOT DISTINCT FROM s.month
"""
