"""Review aggregates: per-author and per-business totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.measures import rating_value, rating_value_aggregates


def distinct_reviews(review: DataFrame, *columns: str) -> DataFrame:
    """One row per ``review_id``; rows sharing an id are copies of each other.

    With ``columns``, only ``review_id`` and those columns are kept, and the
    copies are removed with a plain ``distinct`` on them: a hash aggregation
    over a few columns, where removing copies of whole rows needs a
    sort-based one that also moves every other column (the text) around.
    """
    if columns:
        return review.select("review_id", *columns).distinct()
    return review.dropDuplicates(["review_id"])


def user_review_totals(review: DataFrame) -> DataFrame:
    """Per ``user_id``: review rows (repeats included) and received rating value."""
    return (review.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_review_counts"), *rating_value_aggregates())
            .select("user_id", "total_review_counts",
                    rating_value().alias("total_rate_value_received")))


def business_review_totals(review: DataFrame) -> DataFrame:
    """Per ``business_id``: distinct reviews and received rating value over all rows.

    The distinct count is planned as an aggregation on (business_id,
    review_id) first, which spreads a business holding a large share of all
    reviews over many tasks before the final per-business merge.
    """
    return (review.groupBy("business_id")
            .agg(F.count_distinct("review_id").alias("total_users_reviewed"),
                 *rating_value_aggregates())
            .select("business_id", "total_users_reviewed",
                    rating_value().alias("total_rate_value_received")))
