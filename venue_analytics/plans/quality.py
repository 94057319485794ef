"""Data-quality queries: key audits, quarantined rows, orphans and unreadable values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.operators import business as biz
from venue_analytics.operators import checkins as chk
from venue_analytics.operators import quality as q
from venue_analytics.session import scratch_path
from venue_analytics.sources.exports import load_table

# The key each export is audited on (tip has no true key; its author is used).
AUDITED_KEYS = [("business", "business_id"), ("reviewer", "user_id"), ("review", "review_id"),
                ("checkin", "business_id"), ("tip", "user_id")]


def input_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per export: rows, NULL keys, distinct keys, repeated keys, repeated rows."""
    audits = [q.key_audit(load_table(spark, root, t), t, key) for t, key in AUDITED_KEYS]
    return reduce(DataFrame.unionByName, audits)


def business_rejects(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Quarantine the business rows the dimension drops, each with its first failing reason.

    Kept and rejected rows are written as two Parquet tables below ``out_root``
    (by default a fresh folder below the checkpoint root); the rejected table
    is returned as read back.
    """
    kept, rejected = biz.business_rejects(load_table(spark, root, "business"))
    target = out_root or scratch_path(spark, "business-quarantine")
    kept.write.mode("overwrite").parquet(f"{target}/kept")
    rejected.write.mode("overwrite").parquet(f"{target}/rejected")
    return spark.read.parquet(f"{target}/rejected")


def business_drop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows the dimension drops by reason, plus the kept rows under ``kept``."""
    rows = biz.dimension_with_reasons(load_table(spark, root, "business"))
    return (rows.groupBy(F.coalesce(F.col("reason"), F.lit("kept")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows")))


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review rows whose business or author is not in the exports."""
    return q.orphan_reviews(load_table(spark, root, "review"), load_table(spark, root, "business"),
                            load_table(spark, root, "reviewer"))


def duplicate_review_ids(spark: SparkSession, root: str) -> DataFrame:
    """Review ids in several rows, with copy count and whether the copies agree."""
    return q.duplicate_review_ids(load_table(spark, root, "review"))


def hours_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Opening-hours entries whose start or end cannot be read."""
    return q.hours_parse_failures(load_table(spark, root, "business"))


def attribute_dict_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Attribute values that look like dict text but do not parse, or are cut short."""
    return q.attribute_dict_parse_failures(load_table(spark, root, "business"))


def checkin_time_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per business with unreadable check-in pieces: bad pieces and all pieces."""
    return chk.checkin_time_parse_failures(load_table(spark, root, "checkin"))
