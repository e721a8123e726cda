"""Building the star schema (dimensions and fact) from a staging table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermill.operators import warehouse as wh


@dataclass
class Star:
    customers: DataFrame
    products: DataFrame
    places: DataFrame
    fact: DataFrame


def star_from_staging(staging: DataFrame, run_time: dt.datetime = wh.DEFAULT_RUN_TIME) -> Star:
    """Dimensions and fact derived from the whole staging, starting from empty tables."""
    customers = wh.new_customers(staging, None, run_time)
    products = wh.new_products(staging, None, run_time)
    places = wh.new_places(staging, None)
    fact = wh.fact_rows(staging, customers, products, places)
    return Star(customers, products, places, fact)
