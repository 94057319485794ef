"""Keeping the tables current, and erasing members from them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.lists import checkin_pieces, friend_list
from venue_analytics.operators.checkins import checkin_stats
from venue_analytics.operators.reviews import distinct_reviews

_NO_VOTES = {"useful": 0, "funny": 0, "cool": 0, "compliment_count": 0}


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def newest_listings(deliveries: DataFrame) -> DataFrame:
    """Per delivered listing id, the row of its greatest version."""
    others = [c for c in deliveries.columns if c != "business_id"]
    return (deliveries.where("business_id IS NOT NULL").groupBy("business_id")
            .agg(F.max_by(F.struct(*others), "version").alias("newest"))
            .select("business_id", "newest.*"))


def fold_deliveries(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write ``business``, ``review``, ``tip`` and ``checkin`` with all later deliveries in them.

    ``tables`` holds these four exports with ``business_delivery`` and ``activity``. The new
    tables have the exports' columns, so every report can read ``folder`` in their place. Votes
    and likes of new reviews and tips are 0. Old rows stay as they are, repeats included; a
    listing row is replaced by its newest delivered one. Running it again from the same inputs
    writes the same rows. A business's check-ins are one text in the export's format, so the
    busiest one's list has to fit in a task.
    """
    business, activity = tables["business"], tables["activity"]
    newest = newest_listings(tables["business_delivery"])
    delivered = newest.select("business_id")
    new = {"business": business.join(delivered, "business_id", "left_anti").select(business.columns)
           .unionByName(newest.select(business.columns))}
    for kind in ("review", "tip"):
        old = tables[kind]
        events = (activity.where(F.col("kind") == kind).dropDuplicates(["event_id"])
                  .withColumnRenamed("event_id", "review_id"))
        new[kind] = old.unionByName(events.select(*[
            (F.lit(_NO_VOTES[f.name]) if f.name in _NO_VOTES else F.col(f.name))
            .cast(f.dataType).alias(f.name) for f in old.schema]))
    arrived = (activity.where("kind = 'checkin'").select("event_id", "business_id", "date").distinct()
               .groupBy("business_id").agg(F.collect_list("date").alias("pieces")))
    listed = tables["checkin"].select("business_id", checkin_pieces(F.col("date")).alias("pieces"))
    new["checkin"] = (listed.where("pieces IS NOT NULL").unionByName(arrived).groupBy("business_id")
                      .agg(F.array_join(F.array_sort(F.flatten(F.collect_list("pieces"))), ", ")
                           .alias("date")))
    return {name: _written(table, f"{folder}/{name}.parquet") for name, table in new.items()}


def present_state(tables: Mapping[str, DataFrame], deliveries: DataFrame) -> DataFrame:
    """Per business id of any table: open state as last delivered, reviews, tips and check-ins."""
    reviews = (distinct_reviews(tables["review"], "business_id").groupBy("business_id")
               .agg(F.count("review_id").alias("reviews")))
    tips = tables["tip"].groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"))
    visits = checkin_stats(tables["checkin"]).select(
        "business_id", F.col("check_in_count").alias("checkins"),
        F.col("latest_checkout").alias("latest_checkin"))
    parts = [tables["business"].select("business_id").distinct(),
             newest_listings(deliveries).select("business_id", "is_open"), reviews, tips, visits]
    joined = reduce(lambda a, b: a.join(b, "business_id", "full"), parts)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("reviews", "tips", "checkins")]
    return (joined.where("business_id IS NOT NULL")
            .select("business_id", "is_open", *counts, "latest_checkin"))


def last_active(reviewer: DataFrame, *written: DataFrame) -> DataFrame:
    """Per member, the greatest of the joining date and the dates of all that they wrote."""
    dates = reduce(DataFrame.unionByName, [
        t.where("user_id IS NOT NULL").groupBy("user_id").agg(F.max("date").alias("date"))
        for t in written])
    dates = dates.groupBy("user_id").agg(F.max("date").alias("date"))
    return reviewer.select("user_id", "member_since").join(dates, "user_id", "left").select(
        "user_id", F.greatest("member_since", "date").alias("last_active"))


def _without_authors(rows: DataFrame, forgotten: DataFrame) -> DataFrame:
    """``rows`` with a NULL ``user_id`` where it is a forgotten one; NULL ids aren't shuffled."""
    marked = rows.where("user_id IS NOT NULL").join(
        forgotten.withColumn("gone", F.lit(True)), "user_id", "left")
    kept = marked.withColumn("user_id", F.when(F.col("gone").isNull(), F.col("user_id")))
    return kept.select(rows.columns).unionByName(rows.where("user_id IS NULL"))


def _without_friends(reviewer: DataFrame, forgotten: DataFrame) -> DataFrame:
    """Per member, the friend list without forgotten ids and how many pieces that removed."""
    pieces = reviewer.select("user_id", F.posexplode(friend_list(F.col("friends"))).alias("at", "id"))
    gone = forgotten.select(F.col("user_id").alias("id"), F.lit(True).alias("gone"))
    kept = F.when(F.col("gone").isNull(), F.struct("at", "id"))
    lists = (pieces.join(gone, "id", "left").groupBy("user_id")
             .agg(F.array_sort(F.collect_list(kept)).alias("kept"), F.count("gone").alias("removed")))
    text = F.when(F.size("kept") == 0, "None").otherwise(F.array_join("kept.id", ", "))
    return lists.select("user_id", text.alias("friends"), "removed")


def forget_members(reviewer: DataFrame, written: Mapping[str, DataFrame], before: str,
                   folder: str) -> DataFrame:
    """Erase members last active before the day ``before`` and return those who remain.

    ``written`` holds the tables of what members wrote, each with ``user_id`` and ``date``.
    ``folder`` gets ``reviewer`` without the forgotten members, also in friend lists, and the
    other tables whole, but without forgotten ids. The result has each remaining member's
    ``last_active``, new ``friends`` and how many pieces were ``removed`` from that list. A list
    left empty becomes ``'None'``, as the export writes it.
    """
    # Kept on the executors while the tables are written, so that no file lists forgotten ids.
    activity = last_active(reviewer, *written.values()).persist()
    gone = F.coalesce(F.col("last_active") < before, F.lit(False))
    forgotten = activity.where(gone).select("user_id")
    try:
        for name, rows in written.items():
            _written(_without_authors(rows, forgotten), f"{folder}/{name}.parquet")
        remaining = reviewer.join(activity.where(~gone), "user_id")
        lists = _without_friends(remaining.select("user_id", "friends"), forgotten)
        members = _written(
            activity.where(~gone).join(lists, "user_id", "left")
            .select("user_id", "last_active", "friends", F.coalesce("removed", F.lit(0)).alias("removed")),
            f"{folder}/remaining_members.parquet")
    finally:
        activity.unpersist()
    _written(reviewer.drop("friends").join(members.select("user_id", "friends"), "user_id")
             .select(reviewer.columns), f"{folder}/reviewer.parquet")
    return members
