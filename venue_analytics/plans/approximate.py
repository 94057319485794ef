"""Approximate and sampled summaries of the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.operators import sketches as sk
from venue_analytics.operators.reviews import distinct_reviews
from venue_analytics.sources.exports import load_table


def approx_distinct_reviewers_per_business(spark: SparkSession, root: str) -> DataFrame:
    """Per business, a HyperLogLog estimate of its distinct authors."""
    return sk.approx_distinct_per_key(load_table(spark, root, "review"), "business_id", "user_id",
                                      "authors")


def approx_business_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and an estimated count of distinct listing ids."""
    return sk.approx_table_profile(load_table(spark, root, "business"))


def approx_star_quantiles_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city: reviews and the median and 90th percentile of their stars."""
    return sk.star_quantiles_by_city(load_table(spark, root, "business"),
                                     load_table(spark, root, "review"))


def approx_heavy_hitter_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Businesses holding at least 1% of review rows, in one bounded-memory pass."""
    return sk.heavy_hitters(load_table(spark, root, "review"), "business_id")


def stratified_review_sample(spark: SparkSession, root: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """A reproducible sample of distinct reviews; each star stratum is sampled at the same rate."""
    reviews = distinct_reviews(load_table(spark, root, "review"))
    return sk.sample_by_key(reviews, "review_id", fraction, seed)
