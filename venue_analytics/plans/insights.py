"""Queries on histories, neighbours and friends, and the publishing of clean exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.operators import coordination, following, history, places, upkeep, words
from venue_analytics.operators.publish import REQUIRED, publish
from venue_analytics.session import checkpoint_root, scratch_path
from venue_analytics.sources.exports import load_table


def review_history_features(spark: SparkSession, root: str) -> DataFrame:
    """For each review, what was known before it about its business and its author."""
    return history.review_history_features(load_table(spark, root, "review"))


def business_listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Which name, address, rating and open state of a listing held from when to when."""
    return history.listing_history(load_table(spark, root, "business_delivery"))


def author_retention_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Of the authors who started in a month, how many still write reviews months later."""
    return history.author_retention(load_table(spark, root, "review"))


def nearest_competitors(spark: SparkSession, root: str) -> DataFrame:
    """For each open listing, the five nearest open ones that share a category with it."""
    listings = places.current_open_listings(load_table(spark, root, "business_delivery"))
    return places.nearest_competitors(listings)


def business_distinctive_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each business's reviews apart from those of others."""
    return words.distinctive_words(load_table(spark, root, "review"))


def reviews_following_friends(spark: SparkSession, root: str) -> DataFrame:
    """Per business, how many of its reviews came after one by a friend of the author."""
    return following.reviews_following_friends(load_table(spark, root, "review"),
                                               load_table(spark, root, "reviewer"))


def publish_clean_exports(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write all five exports as clean, typed tables and count what became of their rows.

    The tables are written below ``out_root``, by default a new folder below the checkpoint
    root. A rerun with the same folder replaces them by the same tables.
    """
    folder = out_root or scratch_path(spark, "clean-exports")
    return reduce(DataFrame.unionByName, [
        publish(load_table(spark, root, export), export, folder) for export in REQUIRED])


def activity_by_city_and_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly reviews, tips and check-ins per city, as the listings stood at the time."""
    return history.activity_by_city_and_week(load_table(spark, root, "activity"),
                                             load_table(spark, root, "business_delivery"))


def coordinated_reviewer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of authors who keep rating the same businesses alike within days of each other."""
    checkpoint_root(spark)
    return coordination.coordinated_groups(load_table(spark, root, "activity"))


def bring_exports_up_to_date(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the exports with all later deliveries in them and tell each business's present state.

    ``out_root`` is by default a new folder below the checkpoint root; the daily job can read it
    in place of ``root``.
    """
    names = ("business", "review", "tip", "checkin", "business_delivery", "activity")
    tables = {name: load_table(spark, root, name) for name in names}
    current = upkeep.fold_deliveries(tables, out_root or scratch_path(spark, "current-exports"))
    return upkeep.present_state(current, tables["business_delivery"])


def forget_inactive_members(spark: SparkSession, root: str, before: str = "2019-01-01",
                            out_root: str | None = None) -> DataFrame:
    """Write all tables without the members last active before a day; return those who remain.

    ``out_root`` is by default a new folder below the checkpoint root.
    """
    written = {name: load_table(spark, root, name) for name in ("review", "tip", "activity")}
    return upkeep.forget_members(load_table(spark, root, "reviewer"), written, before,
                                 out_root or scratch_path(spark, "remaining"))
