"""Column lists and Spark schemas of the feed, the warehouse, the marts and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty order-line columns between row_id and the file tag, in canonical order.
FEED_COLUMNS = (
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id",
    "category", "sub_category", "product_name", "sales", "quantity", "discount", "profit",
)

# row_id plus the twenty feed columns: what a landed order file holds.
ORDER_COLUMNS = ("row_id",) + FEED_COLUMNS

# Position of a row in the merged feed: the file's landing time, the file, the line.
ARRIVAL_COLUMNS = ("landed_at", "source_file", "line_no")

BUSINESS_KEY = ("order_id", "product_id")

# Internal unique tag of one physical feed row; identical repeated rows get different tags.
ROW_UID = "_row_uid"

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
FRACTION = T.DecimalType(9, 4)


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_FEED = _struct(("row_id", L), *[(c, S) for c in FEED_COLUMNS],
                   ("source_file", S), ("line_no", L), ("landed_at", TS))

_TYPED_ORDER = [
    ("row_id", L), ("order_id", S), ("order_date", D), ("ship_date", D), ("ship_mode", S),
    ("customer_id", S), ("customer_name", S), ("segment", S), ("country", S), ("city", S),
    ("state", S), ("postal_code", S), ("region", S), ("product_id", S), ("category", S),
    ("sub_category", S), ("product_name", S), ("sales", MONEY), ("quantity", I),
    ("discount", FRACTION), ("profit", MONEY),
]
TYPED_ORDER_COLUMNS = tuple(name for name, _ in _TYPED_ORDER)

CLEAN_FEED = _struct(*_TYPED_ORDER, ("source_file", S))

STAGING = _struct(*_TYPED_ORDER, ("source_file_name", S), ("source_month", S),
                  ("batch_loaded_at", TS), ("batch_seq", L))

# Rows that a load kept out of staging, with the checks they break.
REJECTS = T.StructType([*STAGING.fields, T.StructField("broken", T.ArrayType(S))])

DIM_CUSTOMER = _struct(("customer_sk", L), ("customer_id", S), ("customer_name", S),
                       ("segment", S), ("is_current", B), ("effective_from", TS),
                       ("effective_to", TS))

DIM_PRODUCT = _struct(("product_sk", L), ("product_id", S), ("product_name", S),
                      ("sub_category", S), ("category", S), ("is_current", B),
                      ("effective_from", TS), ("effective_to", TS))

GEOGRAPHY_COLUMNS = ("country", "state", "city", "postal_code", "region")

DIM_GEOGRAPHY = _struct(("geography_sk", L), *[(c, S) for c in GEOGRAPHY_COLUMNS])

FACT = _struct(("order_id", S), ("order_date", D), ("ship_date", D), ("delivery_days", I),
               ("ship_mode", S), ("customer_sk", L), ("product_sk", L), ("geography_sk", L),
               ("sales", MONEY), ("quantity", I), ("discount", FRACTION), ("profit", MONEY),
               ("source_month", S), ("batch_loaded_at", TS))

DBL = T.DoubleType()
MART_SALES_BY_STATE_MONTH = _struct(
    ("state", S), ("month", S), ("total_sales", DBL), ("total_quantity", L),
    ("avg_price", DBL), ("avg_delivery_days", DBL), ("total_profit", DBL),
    ("profit_margin", DBL), ("distinct_customers", L))
MART_BEST_CUSTOMERS = _struct(("customer_id", S), ("customer_name", S), ("segment", S),
                              ("total_sales", DBL), ("rank_in_segment", L))
MART_PRODUCTS_BY_STATE = _struct(("product_id", S), ("product_name", S), ("state", S),
                                 ("total_sales", DBL), ("rank_top", L), ("rank_bottom", L))
MART_MANIFEST = _struct(("mart_name", S), ("row_count", L), ("distinct_key_count", L))

QUALITY_BY_FILE = _struct(("source_file", S), ("total_rows", L), ("valid_rows", L),
                          ("invalid_rows", L), ("invalid_removed_rows", L),
                          ("invalid_fixed_rows", L), ("validation_pct", DBL))
ISSUE_SUMMARY = _struct(("inconsistency_type", S), ("description", S), ("suggestion", S),
                        ("row_count", L), ("source_file", S))

# Warehouse column limits, in characters.
MAX_LENGTHS = (
    ("order_id", 64), ("ship_mode", 64), ("customer_id", 64), ("segment", 64),
    ("product_id", 64), ("category", 64), ("sub_category", 64), ("region", 64),
    ("country", 128), ("city", 128), ("state", 128),
    ("customer_name", 256), ("product_name", 256), ("postal_code", 32),
)
STAGING_NOT_NULL = ("row_id", "source_file_name", "order_id", "customer_id", "product_id",
                    "order_date", "city", "postal_code")

# Constraints of the tables that a load appends to: not-null columns and the key.
APPEND_CONSTRAINTS = {
    "mdm.mdm_dim_customer": (("customer_sk", "customer_id"), ("customer_id",)),
    "mdm.mdm_dim_product": (("product_sk", "product_id"), ("product_id",)),
    "mdm.mdm_dim_geography": (("geography_sk", "city", "postal_code"), ("city", "postal_code")),
    "dwh.dwh_fact_sales_order": (("order_id", "order_date", "product_sk"), ("order_id", "product_sk")),
}
SOURCE_MONTH_LENGTH = ("source_month", 6)
