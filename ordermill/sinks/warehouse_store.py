"""A Parquet warehouse with four layers (stg, mdm, dwh, dm) under one root folder.

Tables are addressed by `layer.table`. Every append and replacement becomes visible in one step,
whole or not at all; `table_parts` says how. Loads append, and appends are idempotent because every
load anti-joins the table first; marts are replaced whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.sinks.table_parts import current_parts, path_exists, switch_parts, write_part

STAGING_TABLE = "stg.stg_orders_raw"
REJECT_TABLE = "stg.stg_order_rejects"
CUSTOMER_TABLE = "mdm.mdm_dim_customer"
PRODUCT_TABLE = "mdm.mdm_dim_product"
GEOGRAPHY_TABLE = "mdm.mdm_dim_geography"
FACT_TABLE = "dwh.dwh_fact_sales_order"
SALES_MART = "dm.dm_sales_by_state_month"
CUSTOMER_MART = "dm.dm_best_customers"
PRODUCT_MART = "dm.dm_products_by_state"

LOAD_TABLES = {
    STAGING_TABLE: schemas.STAGING,
    CUSTOMER_TABLE: schemas.DIM_CUSTOMER,
    PRODUCT_TABLE: schemas.DIM_PRODUCT,
    GEOGRAPHY_TABLE: schemas.DIM_GEOGRAPHY,
    FACT_TABLE: schemas.FACT,
}
MART_TABLES = {
    SALES_MART: schemas.MART_SALES_BY_STATE_MONTH,
    CUSTOMER_MART: schemas.MART_BEST_CUSTOMERS,
    PRODUCT_MART: schemas.MART_PRODUCTS_BY_STATE,
}
ALL_TABLES = {**LOAD_TABLES, **MART_TABLES, REJECT_TABLE: schemas.REJECTS}


def read_if_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows under a path, or no rows when nothing was stored there yet. Any other
    storage error is raised."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        layer, name = table.split(".")
        return f"{self.root}/{layer}/{name}"

    def ensure(self) -> "Warehouse":
        """Create the load, mart and reject tables when absent."""
        for table in ALL_TABLES:
            if not path_exists(self.spark, self.path(table)):
                switch_parts(self.spark, self.path(table), [])
        return self

    def read(self, table: str) -> DataFrame:
        """The table's rows as they are now; a later append or replacement doesn't change them."""
        parts = current_parts(self.spark, self.path(table))
        if not parts:
            return self.spark.createDataFrame([], ALL_TABLES[table])
        return self.spark.read.schema(ALL_TABLES[table]).parquet(*parts)

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        schema = ALL_TABLES[table]
        present = set(df.columns)
        return df.select(*[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields])

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows by column name; columns the rows lack are stored as NULL."""
        self.add(table, self.write(table, df))

    def write(self, table: str, df: DataFrame) -> str:
        """Store rows, as `append` does, without making them part of the table yet; returns their folder."""
        return write_part(self.path(table), self._conform(table, df))

    def read_part(self, table: str, part: str) -> DataFrame:
        return self.spark.read.schema(ALL_TABLES[table]).parquet(part)

    def add(self, table: str, part: str) -> None:
        """Make rows from `write` part of the table."""
        self.switch(table, [*current_parts(self.spark, self.path(table)), part])

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a table's contents completely. The rows may come from the table itself."""
        self.switch(table, [self.write(table, df)])

    def switch(self, table: str, parts: list[str]) -> None:
        """The last step of every change: from now on the table consists of these parts."""
        switch_parts(self.spark, self.path(table), parts)

    def adopt_staging(self, staging: DataFrame) -> bool:
        """Start an empty warehouse from staging loaded by earlier runs; no-op otherwise."""
        self.ensure()
        if self.read(STAGING_TABLE).limit(1).count() == 0:
            self.append(STAGING_TABLE, staging)
            return True
        return False

    def row_counts(self) -> dict[str, int]:
        return {t: self.read(t).count() for t in LOAD_TABLES}


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder for one job's outputs."""
    import uuid

    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return qualify(spark, os.path.join(base, "ordermill", f"{purpose}-{uuid.uuid4().hex[:12]}"))


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written once to a scratch folder. Wide rows take about a tenth of a checkpoint's
    space there, since a checkpoint is not compressed."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(write_part(scratch_root(spark, "rows"), rows))


def qualify(spark: SparkSession, path: str) -> str:
    """The path with its filesystem scheme, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()
