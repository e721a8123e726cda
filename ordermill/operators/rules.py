"""The audit rule catalog.

A rule is data: its label, the flag column that marks a breaking row, the offending columns
reported with it, the action the audit proposes, and the text shown in reports. One list
drives the issue arrays, the row disposition, the reports and the cleaning reasons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

REMOVE, FIX, VALID = "remove", "fix", "valid"


@dataclass(frozen=True)
class Check:
    flag: str          # boolean column set by the audit
    label: str         # the label reported for the row
    columns: str       # offending columns, as reported


@dataclass(frozen=True)
class Rule:
    label: str
    action: str
    description: str
    suggestion: str


# Per-row checks in reporting order. Invalid Dates is checked once per date column.
CHECKS = (
    Check("dup_key", "Duplicate Rows", "order_id/product_id"),
    Check("dup_amount", "Special Duplicates", "order_id/product_id/sales"),
    Check("missing_mandatory", "Missing Values", "mandatory_columns"),
    Check("negative_sales", "Negative quantitys", "sales"),
    Check("quantity_profit", "Quantity-Profit Logic", "quantity/profit"),
    Check("quantity_sales", "quantity-Sales Logic", "quantity/sales"),
    Check("bad_order_date", "Invalid Dates", "order_date"),
    Check("bad_ship_date", "Invalid Dates", "ship_date"),
    Check("order_after_ship", "Order Date After Delivery Date", "order_date/ship_date"),
    Check("unexpected_category", "Unexpected Category", "category"),
    Check("bad_postal_length", "Postal Code Length", "postal_code"),
)

# Report text per label: the audit's proposed action, description and suggestion.
RULES = (
    Rule("Duplicate Rows", REMOVE,
         "Extra duplicate rows based on order_id and product_id",
         "Remove Duplicate Rows"),
    Rule("Special Duplicates", REMOVE,
         "Duplicate rows considering order_id, product_id, and sales",
         "Remove Duplicate Row and share with customer"),
    Rule("Missing Values", FIX,
         "Mandatory columns missing values",
         "Keep but share with customer to fill if available"),
    Rule("Negative quantitys", REMOVE,
         "Sales quantity is negative",
         "Remove Row and share with customer"),
    Rule("Quantity-Profit Logic", REMOVE,
         "Quantity negative while profit positive",
         "Remove Row and share with customer"),
    Rule("quantity-Sales Logic", REMOVE,
         "Quantity is zero but sales > 0",
         "Remove Row and share with customer"),
    Rule("Invalid Dates", FIX,
         "Dates are not in correct format (DD-MM-YYYY)",
         "Fix Format"),
    Rule("Order Date After Delivery Date", REMOVE,
         "Order date occurs after ship/delivery date",
         "Remove Row and share with customer"),
    Rule("Unexpected Category", REMOVE,
         "Category is not in the expected set",
         "Remove Row and share with customer"),
    Rule("Postal Code Length", FIX,
         "Postal code is not 5 digits",
         "Fix Format"),
)

# Text for a label the catalog does not know.
UNKNOWN_DESCRIPTION = "Check and validate"
UNKNOWN_SUGGESTION = "Check with Customer"

# The categories a feed row may carry.
KNOWN_CATEGORIES = ("Office Supplies", "Furniture", "Technology")
CATEGORY_HINT_DEFAULT = "Check with Customer"

# Reasons recorded for rows that cleaning drops, in the order the steps run.
DROP_NEGATIVE_SALES = "Negative sales"
DROP_QUANTITY_PROFIT = "Quantity-Profit Logic"
DROP_QUANTITY_SALES = "Quantity-Sales Logic"
DROP_DUPLICATE = "Duplicate order_id/product_id (kept highest sales)"


def labels_with(action: str) -> tuple[str, ...]:
    return tuple(r.label for r in RULES if r.action == action)


def checks_with(action: str) -> tuple[Check, ...]:
    wanted = set(labels_with(action))
    return tuple(c for c in CHECKS if c.label in wanted)


def _lookup(field: str) -> Column:
    pairs = []
    for rule in RULES:
        pairs += [F.lit(rule.label), F.lit(getattr(rule, field))]
    return F.create_map(*pairs)


def description_of(label: Column) -> Column:
    return F.coalesce(F.try_element_at(_lookup("description"), label), F.lit(UNKNOWN_DESCRIPTION))


def suggestion_of(label: Column) -> Column:
    return F.coalesce(F.try_element_at(_lookup("suggestion"), label), F.lit(UNKNOWN_SUGGESTION))
