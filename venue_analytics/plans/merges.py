"""Keyed merges over the exports: current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.operators.merge import current_listings
from venue_analytics.sources.exports import load_table


def upsert_business_listings(spark: SparkSession, root: str) -> DataFrame:
    """One current row per listing id from the business export.

    The export is treated as one delivery; a listing given twice keeps the
    row with the most reviews, then the later one in the file.
    """
    business = (load_table(spark, root, "business")
                .withColumn("_export", F.lit(0))
                .withColumn("_pos", F.monotonically_increasing_id()))
    return current_listings(business, "_export", "_pos")
