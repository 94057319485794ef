"""Reading the exports with declared schemas, and the CSV report round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.plans.reports import top_businesses_by_reviews
from venue_analytics.session import scratch_path
from venue_analytics.sources.exports import load_table
from venue_analytics.sources.sinks import read_report_csv, write_report_csv as write_csv


def read_business_export(spark: SparkSession, root: str) -> DataFrame:
    """The business export with its declared 14-column schema."""
    return load_table(spark, root, "business")


def read_reviewer_export(spark: SparkSession, root: str) -> DataFrame:
    """The member export with its declared 22-column schema."""
    return load_table(spark, root, "reviewer")


def read_review_export(spark: SparkSession, root: str) -> DataFrame:
    """The review export with its declared schema."""
    return load_table(spark, root, "review")


def read_checkin_export(spark: SparkSession, root: str) -> DataFrame:
    """The check-in export: one row per line with its packed time list."""
    return load_table(spark, root, "checkin")


def read_tip_export(spark: SparkSession, root: str) -> DataFrame:
    """The tip export with its declared schema."""
    return load_table(spark, root, "tip")


def write_report_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the top-reviewed report as headerless CSV and read it back.

    The folder defaults to a fresh one below the checkpoint root; an existing
    folder is replaced whole, so writing again leaves one copy.
    """
    report = top_businesses_by_reviews(spark, root)
    target = folder or scratch_path(spark, "top20_business_good_reviewed.csv")
    write_csv(report, target)
    return read_report_csv(spark, target, report.schema)
