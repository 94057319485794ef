"""Analytic summaries of listings, members, reviews, tips and check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.operators import analytics as a
from venue_analytics.operators.business import attribute_entries
from venue_analytics.sources.exports import load_table


def _t(spark, root, entity):
    return load_table(spark, root, entity)


def businesses_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Listings, open listings and mean listed stars per state and normalised city."""
    return a.businesses_by_city(_t(spark, root, "business"))


def category_business_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per category: listings carrying it and review rows of those listings."""
    return a.category_business_counts(_t(spark, root, "business"), _t(spark, root, "review"))


def attribute_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per attribute label: listings carrying it and entries with it."""
    return a.attribute_label_counts(attribute_entries(_t(spark, root, "business")))


def business_star_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per business and star value: distinct reviews."""
    return a.business_star_histogram(_t(spark, root, "review"))


def monthly_review_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per month: distinct reviews, mean stars and distinct authors."""
    return a.monthly_review_volume(_t(spark, root, "review"))


def checkins_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins by weekday (1 = Monday) and hour of day."""
    return a.checkins_by_weekday_hour(_t(spark, root, "checkin"))


def business_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per business id seen anywhere: listed flag, reviews, tips and check-ins."""
    return a.business_engagement_summary(_t(spark, root, "business"), _t(spark, root, "review"),
                                         _t(spark, root, "tip"), _t(spark, root, "checkin"))


def tip_totals_by_business(spark: SparkSession, root: str) -> DataFrame:
    """Per business, after dropping repeat tips: tips, authors, likes, first and last."""
    return a.tip_totals_by_business(_t(spark, root, "tip"))


def elite_members_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per elite year: members holding it."""
    return a.elite_members_per_year(_t(spark, root, "reviewer"))


def member_cohorts_by_join_year(spark: SparkSession, root: str) -> DataFrame:
    """Per join year: members, mean friends, mean fans and elite members."""
    return a.member_cohorts_by_join_year(_t(spark, root, "reviewer"))


def most_useful_reviews(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` distinct reviews with the most useful votes, ranked."""
    return a.most_useful_reviews(_t(spark, root, "review"), k)


def business_rating_gap(spark: SparkSession, root: str) -> DataFrame:
    """Listed stars against the mean stars of each listing's reviews."""
    return a.business_rating_gap(_t(spark, root, "business"), _t(spark, root, "review"))


def member_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per author: reviews, businesses, first and last date and days between."""
    return a.member_activity_span(_t(spark, root, "review"))


def top_businesses_per_city(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Within each city, the ``k`` listings with the most distinct reviews."""
    return a.top_businesses_per_city(_t(spark, root, "business"), _t(spark, root, "review"), k)


def category_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per category: distinct reviews of its listings and their mean stars."""
    return a.category_rating_summary(_t(spark, root, "business"), _t(spark, root, "review"))


def business_monthly_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per business and month: reviews, mean stars and a three-month rolling mean."""
    return a.business_monthly_rating_trend(_t(spark, root, "review"))


def checkin_visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each business's distinct check-in times grouped into visits split by gaps over an hour."""
    return a.checkin_visit_sessions(_t(spark, root, "checkin"))


def repeat_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Author-business pairs with several distinct reviews, and the change in stars."""
    return a.repeat_reviewers(_t(spark, root, "review"))


def opening_hours_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Per weekday: listings with readable hours, mean hours open and overnight listings."""
    return a.opening_hours_by_weekday(_t(spark, root, "business"))


def review_length_by_stars(spark: SparkSession, root: str) -> DataFrame:
    """Per star value: distinct reviews, mean words and mean characters of their texts."""
    return a.review_length_by_stars(_t(spark, root, "review"))
