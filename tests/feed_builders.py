"""Building small order feeds for tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from ordermill.operators.feed import normalize_null_tokens, tag_rows
from ordermill.schemas import FEED_COLUMNS, RAW_FEED

DEFAULTS = {
    "ship_mode": "Standard Class", "customer_name": None, "segment": "Consumer",
    "country": "United States", "city": "New York", "state": "NY", "postal_code": "10001",
    "region": "East", "category": "Furniture", "sub_category": "Chairs",
    "product_name": "Chair", "discount": "0", "quantity": "1", "profit": "0",
}
LANDED = {"a": dt.datetime(2017, 3, 1, 8), "b": dt.datetime(2017, 3, 2, 8)}


def feed_rows(rows: list[dict], files=LANDED) -> list[tuple]:
    out = []
    line = {}
    for r in rows:
        f = r.get("file", "a")
        line[f] = line.get(f, 0) + 1
        values = {**DEFAULTS, **{k: v for k, v in r.items() if k in FEED_COLUMNS}}
        if values.get("customer_name") is None:
            values["customer_name"] = "Name " + str(values.get("customer_id"))
        out.append((r["row_id"], *[values.get(c) for c in FEED_COLUMNS], f,
                    r.get("line_no", line[f]), files[f]))
    return out


def raw_feed(spark, rows: list[dict], files=LANDED):
    return spark.createDataFrame(feed_rows(rows, files), RAW_FEED)


def merged(spark, rows: list[dict], files=LANDED):
    return tag_rows(normalize_null_tokens(raw_feed(spark, rows, files)))
