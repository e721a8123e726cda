"""Incremental warehouse loads: staging, the three dimensions, surrogate keys and the fact.

Loads are insert-only. A key already present is skipped (anti join, NULL equal to NULL), so
replaying a batch adds nothing. Dimension attributes come from one chosen staging row per
member, picked with a grouped min over a sort struct; the hot key account is therefore
pre-aggregated map-side. New members are numbered after the existing largest key with the
distributed numbering of `ranking.number_rows`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.feed import tag_rows
from ordermill.operators.ranking import join_null_safe, key_hash, number_rows, split_by_keys, with_tags
from ordermill.schemas import (
    BUSINESS_KEY,
    GEOGRAPHY_COLUMNS,
    MAX_LENGTHS,
    ROW_UID,
    STAGING,
    STAGING_NOT_NULL,
    TYPED_ORDER_COLUMNS,
)
from ordermill.sinks.warehouse_store import stored

# Default run time of a load: the moment stamped on staged batches and new members.
DEFAULT_RUN_TIME = dt.datetime(2019, 1, 15, 0, 0, 0)


def _ts(t: dt.datetime) -> Column:
    return F.lit(t).cast("timestamp_ntz")


def next_batch_seq(staging: DataFrame) -> int:
    """The batch number of the next load: the largest staged batch_seq plus 1, or 1."""
    top = staging.agg(F.max("batch_seq")).first()[0]
    return 1 if top is None else int(top) + 1


def as_staging_rows(clean: DataFrame, batch_seq: int | Column, loaded_at: dt.datetime,
                    source_month: str | None = None) -> DataFrame:
    """Clean feed rows in the staging layout, stamped with file, batch time and number."""
    seq = batch_seq if isinstance(batch_seq, Column) else F.lit(batch_seq)
    return clean.select(
        *TYPED_ORDER_COLUMNS,
        F.col("source_file").alias("source_file_name"),
        F.lit(source_month).cast("string").alias("source_month"),
        _ts(loaded_at).alias("batch_loaded_at"),
        seq.cast("bigint").alias("batch_seq"),
    )


# Keys of one batch that are sent to every task reading a growing table, at most.
MAX_SENT_KEYS = 1_000_000


def keys_present(history: DataFrame, rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The keys of `rows`, which should be stored, that a growing table already holds.

    Up to MAX_SENT_KEYS rows, their keys are sent to the table's tasks, and the table is read but not
    shuffled. Larger batches meet the table in a shuffle.
    """
    wanted = rows.select(*key)
    if wanted.limit(MAX_SENT_KEYS + 1).count() <= MAX_SENT_KEYS:
        wanted = F.broadcast(wanted)
    return join_null_safe(history.select(*key), wanted, list(key), "left_semi").distinct()


def unseen_rows(rows: DataFrame, history: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The rows, from `stored_with_tags`, whose key a growing table does not hold yet.

    Only the keys of table and rows meet in a shuffle. The new rows are then picked by their tags.
    """
    if ROW_UID not in rows.columns:
        rows = stored_with_tags(rows)
    known = keys_present(history, rows, key)
    new = join_null_safe(rows.select(ROW_UID, *key), known, list(key), "left_anti")
    return with_tags(rows, new).drop(ROW_UID)


def stored_with_tags(rows: DataFrame) -> DataFrame:
    """The rows, written once, each with a tag of its own that stays the same in every reading."""
    return stored(tag_rows(rows))


def load_staging(clean: DataFrame, staging: DataFrame, batch_seq: int,
                 loaded_at: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Rows to append: clean rows whose (order_id, product_id) is not staged yet.

    The clean feed already holds one row per key; a staged key is skipped even when the new
    row has higher sales, so staged rows never change.
    """
    return as_staging_rows(unseen_rows(clean, staging, BUSINESS_KEY), batch_seq, loaded_at)


def resent_staged_keys(clean: DataFrame, staging: DataFrame) -> DataFrame:
    """Clean rows whose key is already staged, with both sales amounts and files."""
    staged = staging.select(*BUSINESS_KEY, F.col("sales").alias("staged_sales"),
                            F.col("source_file_name").alias("staged_file"))
    both = join_null_safe(clean, staged, list(BUSINESS_KEY), "inner")
    return both.select(*BUSINESS_KEY, "staged_sales",
                       F.col("sales").alias("incoming_sales"), "staged_file",
                       F.col("source_file").alias("incoming_file"),
                       (F.col("sales") - F.col("staged_sales")).cast("decimal(19,2)")
                       .alias("sales_change"))


def load_counts(clean: DataFrame, staging: DataFrame) -> DataFrame:
    """One row of counts for a staging load, taken before anything is appended."""
    key = list(BUSINESS_KEY)
    marked = join_null_safe(
        clean.select(*key), staging.select(*key).distinct().withColumn("_staged", F.lit(True)),
        key, "left")
    incoming = marked.agg(F.count(F.lit(1)).alias("incoming_rows"),
                          F.count_if(F.col("_staged").isNotNull()).alias("skipped_rows"))
    distinct_keys = clean.select(*key).distinct().agg(F.count(F.lit(1)).alias("after_dedup_rows"))
    existing = staging.agg(F.count(F.lit(1)).alias("existing_rows"))
    row = side_by_side(incoming, distinct_keys, existing)
    inserted = F.col("after_dedup_rows") - F.col("skipped_rows")
    return row.select(
        F.col("incoming_rows").cast("bigint"), F.col("existing_rows").cast("bigint"),
        F.col("after_dedup_rows").cast("bigint"), F.col("skipped_rows").cast("bigint"),
        inserted.cast("bigint").alias("inserted_rows"),
        (F.col("existing_rows") + inserted).cast("bigint").alias("final_rows"))


def side_by_side(*single_rows: DataFrame) -> DataFrame:
    """Place global aggregates (one row each) next to each other, or next to every row of the first
    table."""
    out = single_rows[0].withColumn("_one", F.lit(1))
    for other in single_rows[1:]:
        out = out.join(F.broadcast(other.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def _pick_order() -> list[Column]:
    """Which staging row describes a member: first batch, highest sales, lowest row, file."""
    s = F.col("sales")
    return [F.col("batch_seq"), s.isNull().alias("_no_sales"),
            F.coalesce(-s, F.lit(0)).alias("_neg_sales"), F.col("row_id"),
            F.col("source_file_name")]


def _members(staging: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    best = F.min(F.struct(*_pick_order(), *[F.col(a) for a in attrs])).alias("_best")
    return (staging.where(F.col(key).isNotNull()).groupBy(key).agg(best)
                   .select(key, *[F.col(f"_best.{a}").alias(a) for a in attrs]))


def _max_key(dim: DataFrame | None, sk: str) -> Column:
    if dim is None:
        return F.lit(0).cast("bigint")
    top = dim.agg(F.max(sk)).first()[0]
    return F.lit(0 if top is None else int(top)).cast("bigint")


def _scd_columns(run_time: dt.datetime) -> list[Column]:
    return [F.lit(True).alias("is_current"), _ts(run_time).alias("effective_from"),
            F.lit(None).cast("timestamp_ntz").alias("effective_to")]


def new_customers(staging: DataFrame, existing: DataFrame | None = None,
                  run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Customer members to append: unseen non-null ids, keys after the existing largest."""
    members = _members(staging, "customer_id", ("customer_name", "segment"))
    if existing is not None:
        members = members.join(existing.select("customer_id"), "customer_id", "left_anti")
    numbered = number_rows(members, [F.col("customer_id").asc()], "customer_sk",
                           start=_max_key(existing, "customer_sk") + 1)
    return numbered.select("customer_sk", "customer_id", "customer_name", "segment",
                           *_scd_columns(run_time))


def new_products(staging: DataFrame, existing: DataFrame | None = None,
                 run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Product members to append: unseen non-null ids, keys after the existing largest."""
    members = _members(staging, "product_id", ("product_name", "sub_category", "category"))
    if existing is not None:
        members = members.join(existing.select("product_id"), "product_id", "left_anti")
    numbered = number_rows(members, [F.col("product_id").asc()], "product_sk",
                           start=_max_key(existing, "product_sk") + 1)
    return numbered.select("product_sk", "product_id", "product_name", "sub_category",
                           "category", *_scd_columns(run_time))


def new_places(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Geography members to append: unseen distinct place tuples with city and postal code."""
    cols = list(GEOGRAPHY_COLUMNS)
    places = (staging.where(F.col("city").isNotNull() & F.col("postal_code").isNotNull())
                     .select(*cols).distinct())
    if existing is not None:
        places = join_null_safe(places, existing.select(*cols), cols, "left_anti")
    order = [F.col(c).asc_nulls_first() for c in cols]
    numbered = number_rows(places, order, "geography_sk",
                           start=_max_key(existing, "geography_sk") + 1)
    return numbered.select("geography_sk", *cols)


def realigned_members(existing: DataFrame, staging: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    """The existing members that staging still holds, under their keys, described from it anew."""
    return existing.drop(*attrs).join(_members(staging, key, attrs), key)


def reloaded_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Staged lines that a reload removed or changed, with the typed columns that differ.

    Row ids are not compared: they number the lines of a file, not the orders. Whole lines meet only
    where a line's digest is not found afterwards.
    """
    compared = [c for c in TYPED_ORDER_COLUMNS if c not in ("row_id", *BUSINESS_KEY)]
    before, after = _differing(before, after, compared)
    old = before.dropDuplicates(list(BUSINESS_KEY)).select(*BUSINESS_KEY, F.struct(*compared).alias("_old"))
    new = after.dropDuplicates(list(BUSINESS_KEY)).select(*BUSINESS_KEY, F.struct(*compared).alias("_new"))
    both = join_null_safe(old, new, list(BUSINESS_KEY), "left").where(~F.col("_old").eqNullSafe(F.col("_new")))
    removed = F.col("_new").isNull()
    differing = F.array_compact(F.array(*[
        F.when(~removed & ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in compared]))
    return both.select(*BUSINESS_KEY, F.when(removed, "removed").otherwise("changed").alias("change"),
                       differing.alias("changed_columns"), F.col("_old.sales").alias("sales_before"),
                       F.col("_new.sales").alias("sales_after"))


def _differing(before: DataFrame, after: DataFrame, compared: list[str]) -> tuple[DataFrame, DataFrame]:
    """The lines of both tables whose keys may have other contents afterwards, or none."""
    # hashing skips nulls, so their places are hashed too; two hashes make 128 bits
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in compared])
    digest = [F.xxhash64(nulls, *compared).alias("_d1"), F.xxhash64(*compared, nulls).alias("_d2")]
    same = [*BUSINESS_KEY, "_d1", "_d2"]
    gone = join_null_safe(before.select(*BUSINESS_KEY, *digest), after.select(*BUSINESS_KEY, *digest), same, "left_anti")
    hashes = stored(gone.select(key_hash(BUSINESS_KEY).alias("key_hash")).distinct())
    return tuple(split_by_keys(rows, BUSINESS_KEY, hashes)[1] for rows in (before, after))


def fact_rows(staging: DataFrame, customers: DataFrame, products: DataFrame,
              places: DataFrame) -> DataFrame:
    """Fact rows for staged lines with order, customer, product and order date."""
    eligible = staging.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                             & F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    # places and products are few; customers come last, when the lines have lost their long texts
    f = join_null_safe(eligible, places.select("geography_sk", *GEOGRAPHY_COLUMNS),
                       list(GEOGRAPHY_COLUMNS), "left")
    f = (f.join(products.select("product_id", "product_sk"), "product_id", "left")
          .join(customers.select("customer_id", "customer_sk"), "customer_id", "left"))
    return f.select(
        "order_id", "order_date", "ship_date",
        F.datediff("ship_date", "order_date").cast("int").alias("delivery_days"),
        "ship_mode", "customer_sk", "product_sk", "geography_sk", "sales", "quantity",
        "discount", "profit", "source_month", "batch_loaded_at")


def check_constraints(rows: DataFrame, not_null: tuple[str, ...], lengths: tuple[tuple[str, int], ...],
                      key: tuple[str, ...], key_name: str | None = None) -> DataFrame:
    """How many rows break each not-null, length and key constraint; one row per check, violated
    or not. A key check counts every row whose key occurs more than once (NULL equals NULL)."""
    checks = [("not_null", c, None, F.count_if(F.col(c).isNull())) for c in not_null]
    checks += [("max_length", c, limit, F.count_if(F.length(c) > limit)) for c, limit in lengths]
    counts = rows.agg(*[count.alias(f"_c{i}") for i, (*_, count) in enumerate(checks)])
    repeated = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                    .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(f"_c{len(checks)}")))
    checks.append(("unique", key_name or "/".join(key), None, None))
    return side_by_side(counts, repeated).select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("check_type"), F.lit(column).alias("column_name"),
                 F.lit(limit).cast("int").alias("limit_value"),
                 F.col(f"_c{i}").cast("bigint").alias("violating_rows"))
        for i, (kind, column, limit, _) in enumerate(checks)])))


def broken_constraints(not_null: tuple[str, ...] = STAGING_NOT_NULL,
                       lengths: tuple[tuple[str, int], ...] = MAX_LENGTHS) -> Column:
    """The not-null and length checks that a row breaks, such as 'not_null city'; empty if none.

    Each kind of check follows the column order of the order lines.
    """
    place = {c: i for i, c in enumerate((*TYPED_ORDER_COLUMNS, "source_file_name"))}
    checks = [(f"not_null {c}", F.col(c).isNull()) for c in sorted(not_null, key=place.get)]
    checks += [(f"max_length {c}", F.length(c) > limit) for c, limit in sorted(lengths, key=lambda x: place[x[0]])]
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks]))


def constraint_violations(staging: DataFrame) -> DataFrame:
    """Rows breaking each not-null, length and key constraint of staging; one row per check."""
    return check_constraints(staging, STAGING_NOT_NULL, MAX_LENGTHS, BUSINESS_KEY)


def geography_conflicts(staging: DataFrame) -> DataFrame:
    """(city, postal code) pairs that staging places in more than one country/state/region."""
    placed = staging.where(F.col("city").isNotNull() & F.col("postal_code").isNotNull())
    variants = (placed.groupBy("city", "postal_code", "country", "state", "region")
                      .agg(F.count(F.lit(1)).alias("_n")))
    per_pair = variants.groupBy("city", "postal_code").agg(
        F.count(F.lit(1)).alias("variant_count"), F.sum("_n").alias("row_count"))
    return per_pair.where(F.col("variant_count") > 1).select(
        "city", "postal_code", F.col("variant_count").cast("bigint"),
        F.col("row_count").cast("bigint"))


def empty_staging(spark) -> DataFrame:
    return spark.createDataFrame([], STAGING)
