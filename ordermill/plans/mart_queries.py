"""Marts and KPIs over the star built from the staged orders (table `staged_orders`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import kpi, marts
from ordermill.plans.star import Star, star_from_staging
from ordermill.schemas import MART_MANIFEST
from ordermill.sinks.reports import export_csv, read_csv_export
from ordermill.sinks.warehouse_store import (
    CUSTOMER_MART, PRODUCT_MART, SALES_MART, Warehouse, scratch_root,
)
from ordermill.sources.tables import read_staging


def staged_star(spark: SparkSession, tables_dir: str) -> Star:
    return star_from_staging(read_staging(spark, tables_dir))


def star_rows(s: Star) -> DataFrame:
    return marts.star(s.fact, s.customers, s.products, s.places)


def _replaced(spark: SparkSession, table: str, mart: DataFrame, warehouse_root: str | None) -> DataFrame:
    """Replace a mart table of the warehouse (by default a fresh one); returns the stored rows."""
    store = Warehouse(spark, warehouse_root or scratch_root(spark, "marts"))
    store.replace(table, mart)
    return store.read(table)


def sales_by_state_month(spark, tables_dir, warehouse_root: str | None = None):
    s = staged_star(spark, tables_dir)
    return _replaced(spark, SALES_MART, marts.sales_by_state_month(s.fact, s.places), warehouse_root)


def best_customers(spark, tables_dir, warehouse_root: str | None = None):
    s = staged_star(spark, tables_dir)
    return _replaced(spark, CUSTOMER_MART, marts.best_customers(s.fact, s.customers), warehouse_root)


def products_by_state(spark, tables_dir, warehouse_root: str | None = None):
    s = staged_star(spark, tables_dir)
    return _replaced(spark, PRODUCT_MART, marts.products_by_state(s.fact, s.products, s.places),
                     warehouse_root)


def all_marts(s: Star) -> dict[str, DataFrame]:
    return {
        "dm_sales_by_state_month": marts.sales_by_state_month(s.fact, s.places),
        "dm_best_customers": marts.best_customers(s.fact, s.customers),
        "dm_products_by_state": marts.products_by_state(s.fact, s.products, s.places),
    }


def mart_manifest(spark, tables_dir, export_root: str | None = None):
    """Write the manifest of the three marts into the export folder; returns it as read back."""
    path = f"{export_root or scratch_root(spark, 'exports')}/mart_manifest/csv"
    export_csv(marts.mart_manifest(all_marts(staged_star(spark, tables_dir))), path)
    return read_csv_export(spark, path, MART_MANIFEST)


def kpi_measures_by_grain(spark, tables_dir):
    return kpi.measures_by_grain(star_rows(staged_star(spark, tables_dir)))


def kpi_customer_rank(spark, tables_dir):
    s = staged_star(spark, tables_dir)
    return marts.customer_rank(s.fact, s.customers)


def kpi_top_bottom_products(spark, tables_dir, n: int = 5):
    s = staged_star(spark, tables_dir)
    return kpi.top_bottom_products(s.fact, s.products, s.places, n)


def kpi_delivery_days_by_state(spark, tables_dir):
    s = staged_star(spark, tables_dir)
    return kpi.delivery_days_by_state(s.fact, s.places)


def kpi_delivery_days_by_product(spark, tables_dir):
    s = staged_star(spark, tables_dir)
    return kpi.delivery_days_by_product(s.fact, s.products)


def kpi_distinct_customers(spark, tables_dir):
    return kpi.distinct_customers(star_rows(staged_star(spark, tables_dir)))


def approx_distinct_customers(spark, tables_dir):
    s = staged_star(spark, tables_dir)
    return kpi.approx_customers_by_state_month(s.fact, s.places)


def kpi_monthly_sales_by_state(spark, tables_dir):
    s = staged_star(spark, tables_dir)
    return kpi.monthly_sales_by_state(s.fact, s.places)


def fact_reconciliation(spark, tables_dir):
    """Per order month, staged versus fact versus mart sales over the staged orders."""
    from ordermill.operators.reconcile import layer_reconciliation
    s = staged_star(spark, tables_dir)
    return layer_reconciliation(read_staging(spark, tables_dir), s.fact, s.places)
