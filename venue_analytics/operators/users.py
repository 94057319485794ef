"""Member measures as the reports use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.lists import elite_years, friend_count
from venue_analytics.functions.measures import compliment_total, votes_sent

PROFILE_COLUMNS = ["user_id", "name", "member_since", "friends_number", "fans",
                   "total_rate_value_sent", "total_compliment_received"]


def user_profile(reviewer: DataFrame, ignore_placeholders: bool = False) -> DataFrame:
    """Per member: friend count, votes sent and compliments received."""
    return reviewer.select(
        "user_id", "name", "member_since",
        friend_count(F.col("friends"), ignore_placeholders).alias("friends_number"),
        "fans",
        votes_sent(F.col("useful"), F.col("funny"), F.col("cool")).alias("total_rate_value_sent"),
        compliment_total().alias("total_compliment_received"))


def member_elite_years(reviewer: DataFrame) -> DataFrame:
    """Per member, the list of elite years with the split year 2020 repaired."""
    return reviewer.select("user_id", elite_years(F.col("elite")).alias("elite_years"))
