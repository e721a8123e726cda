"""Audit, report and cleaning jobs over the merged order feed (table `order_lines`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import audit, clean, feed, reports
from ordermill.operators.rules import CATEGORY_HINT_DEFAULT
from ordermill.sources.tables import read_merged_feed, read_table


def merged_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_merged_feed(spark, tables_dir)


def audited_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_feed(merged_feed(spark, tables_dir))


def normalize_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_lines with every missing-value spelling turned into NULL."""
    raw = read_table(spark, tables_dir, "order_lines")
    return feed.normalize_null_tokens(raw).withColumn(
        "landed_at", F.col("landed_at").cast("timestamp_ntz"))


def conform_feed_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_lines with warehouse types and the canonical column order."""
    return feed.conform_feed_types(normalize_null_tokens(spark, tables_dir))


def duplicate_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the two duplicate rules (the rules that look at other rows)."""
    return audit.flag_duplicates(feed.with_exact_amounts(merged_feed(spark, tables_dir)))


def row_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the rules that look at one row at a time (no shuffle)."""
    return audit.row_flags(feed.with_exact_amounts(merged_feed(spark, tables_dir)))


def flag_duplicate_keys(spark, tables_dir):
    return audit.flagged_rows(duplicate_flags(spark, tables_dir), "dup_key")


def flag_duplicate_amounts(spark, tables_dir):
    return audit.flagged_rows(duplicate_flags(spark, tables_dir), "dup_amount")


def flag_missing_mandatory(spark, tables_dir):
    return audit.flagged_rows(row_rule_flags(spark, tables_dir), "missing_mandatory")


def flag_negative_sales(spark, tables_dir):
    return audit.flagged_rows(row_rule_flags(spark, tables_dir), "negative_sales")


def flag_quantity_profit(spark, tables_dir):
    return audit.flagged_rows(row_rule_flags(spark, tables_dir), "quantity_profit")


def flag_quantity_sales(spark, tables_dir):
    return audit.flagged_rows(row_rule_flags(spark, tables_dir), "quantity_sales")


def flag_invalid_dates(spark, tables_dir):
    return audit.invalid_dates(row_rule_flags(spark, tables_dir))


def flag_order_after_ship(spark, tables_dir):
    return audit.flagged_rows(row_rule_flags(spark, tables_dir), "order_after_ship")


def flag_unexpected_category(spark, tables_dir):
    return audit.flagged_rows(row_rule_flags(spark, tables_dir), "unexpected_category",
                              F.lit(CATEGORY_HINT_DEFAULT).alias("hint"))


def flag_postal_length(spark, tables_dir):
    from ordermill.functions import pad_postal_code
    return audit.flagged_rows(row_rule_flags(spark, tables_dir), "bad_postal_length",
                              F.col("postal_code"),
                              pad_postal_code(F.col("postal_code")).alias("repaired"))


def audit_rows(spark, tables_dir):
    return audit.audit_rows(audited_feed(spark, tables_dir))


def row_disposition(spark, tables_dir):
    return audit.row_disposition(audited_feed(spark, tables_dir))


def audit_detail(spark, tables_dir):
    return audit.audit_detail(audited_feed(spark, tables_dir))


def quality_by_file(spark, tables_dir):
    return reports.quality_by_file(audited_feed(spark, tables_dir))


def issue_summary(spark, tables_dir):
    return reports.issue_summary(audited_feed(spark, tables_dir))


def issue_examples(spark, tables_dir):
    return reports.issue_examples(audited_feed(spark, tables_dir))


def quality_totals(spark, tables_dir):
    return reports.quality_totals(audited_feed(spark, tables_dir))


def issue_ranking(spark, tables_dir):
    return reports.issue_ranking(reports.issue_summary(audited_feed(spark, tables_dir)))


def duplicate_key_report(spark, tables_dir):
    return reports.duplicate_key_report(merged_feed(spark, tables_dir))


def customer_attribute_conflicts(spark, tables_dir):
    return reports.customer_attribute_conflicts(merged_feed(spark, tables_dir))


def late_rows_by_file(spark, tables_dir):
    return reports.late_rows_by_file(merged_feed(spark, tables_dir))


def clean_feed(spark, tables_dir):
    return clean.clean_feed(merged_feed(spark, tables_dir))


def dedup_keep_highest(spark, tables_dir):
    return clean.dedup_keep_highest(merged_feed(spark, tables_dir))


def repair_dates(spark, tables_dir):
    return clean.repair_dates(merged_feed(spark, tables_dir))


def repair_postal_code(spark, tables_dir):
    return clean.repair_postal_code(merged_feed(spark, tables_dir))


def dropped_rows(spark, tables_dir):
    return clean.dropped_rows(clean.cleaning_outcome(merged_feed(spark, tables_dir)))


def row_id_gaps(spark, tables_dir):
    return clean.row_id_gaps(clean_feed(spark, tables_dir))


def quarantine_by_reason(spark, tables_dir):
    """Per file and drop reason, the rows cleaning sets aside and the sales they carry."""
    from ordermill.operators.reconcile import quarantine_by_reason as report
    return report(clean.cleaning_outcome(merged_feed(spark, tables_dir)))
