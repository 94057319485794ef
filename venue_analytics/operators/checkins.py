"""Check-ins: unpacking the packed time lists and per-business statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.lists import checkin_pieces, is_timestamp_text
from venue_analytics.operators.ranking import global_rank


def checkin_events(checkin: DataFrame) -> DataFrame:
    """One row per check-in piece, in list order; ``''`` pieces kept, NULL lists give none."""
    return checkin.select("business_id",
                          F.explode(checkin_pieces(F.col("date"))).alias("check_in_date"))


def checkin_stats(checkin: DataFrame) -> DataFrame:
    """Per ``business_id``: number of check-ins and the greatest and least piece.

    The statistics of each packed list are taken with array functions before
    the shuffle, so a very long list (the busiest business) never becomes
    millions of rows, and the aggregation by ``business_id`` combines map-side.
    Pieces compare as strings, so ``''`` is least.
    """
    pieces = checkin_pieces(F.col("date"))
    per_row = checkin.where(F.col("date").isNotNull()).select(
        "business_id",
        F.size(pieces).cast("long").alias("_n"),
        F.array_max(pieces).alias("_max"),
        F.array_min(pieces).alias("_min"))
    return per_row.groupBy("business_id").agg(
        F.sum("_n").alias("check_in_count"),
        F.max("_max").alias("latest_checkout"),
        F.min("_min").alias("first_checkout"))


def checkin_leaderboard(stats: DataFrame) -> DataFrame:
    """All businesses ranked by check-in count descending, then id ascending."""
    ranked = global_rank(stats, [F.col("check_in_count").desc(), F.col("business_id").asc()])
    return ranked.select("rank", "business_id", "check_in_count", "latest_checkout",
                         "first_checkout")


def checkin_time_parse_failures(checkin: DataFrame) -> DataFrame:
    """Per business with an unreadable check-in piece: bad pieces and all pieces."""
    events = checkin_events(checkin)
    bad = (~is_timestamp_text(F.col("check_in_date"))).cast("long")
    return (events.groupBy("business_id")
            .agg(F.sum(bad).alias("bad"), F.count(F.lit(1)).alias("total"))
            .where(F.col("bad") > 0))
