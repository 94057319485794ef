"""Reviews written after a friend's review of the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.operators import graph as g
from venue_analytics.operators.reviews import distinct_reviews


def reviews_following_friends(review: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Per business, its reviews and how many of them follow a friend's earlier one.

    Only the first review of each author counts as one to follow. Each author of a business is
    joined with the friends who have more friends than they, and these with the business's
    authors. No member has many such friends, so neither a popular member nor a popular
    business makes all pairs.
    """
    reviews = distinct_reviews(review, "business_id", "user_id", "date")
    firsts = reviews.groupBy("business_id", "user_id").agg(F.min("date").alias("first"))
    edges = g.friend_edges(reviewer)
    degrees = g.both_directions(edges).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    ends = (edges.join(degrees.select(F.col("node").alias("src"), F.col("degree").alias("d1")), "src")
            .join(degrees.select(F.col("node").alias("dst"), F.col("degree").alias("d2")), "dst"))
    upward = F.struct("d1", "src") < F.struct("d2", "dst")
    friends = ends.select(F.when(upward, F.col("src")).otherwise(F.col("dst")).alias("user_id"),
                          F.when(upward, F.col("dst")).otherwise(F.col("src")).alias("friend"))
    met = (firsts.join(friends, "user_id")
           .join(firsts.select("business_id", F.col("user_id").alias("friend"),
                               F.col("first").alias("friend_first")), ["business_id", "friend"]))
    # Each pair tells both of them when the other came first.
    earliest = (met.select("business_id", F.explode(F.array(
        F.struct(F.col("user_id"), F.col("friend_first").alias("since")),
        F.struct(F.col("friend").alias("user_id"), F.col("first").alias("since")))).alias("seen"))
        .select("business_id", "seen.*").groupBy("business_id", "user_id")
        .agg(F.min("since").alias("since")))
    follows = F.count_if(F.col("since") < F.col("date"))
    return (reviews.join(earliest, ["business_id", "user_id"], "left").groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("reviews"), follows.alias("following"))
            .withColumn("following_share", F.col("following") / F.col("reviews")))
