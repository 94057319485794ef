"""Analytic summaries over listings, members, reviews, tips and check-ins.

Review-side measures are aggregated per business before they meet the
listing side, so a business holding a large share of all reviews is reduced to
one row (per task) before any join or per-category fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.lists import (category_set, checkin_pieces, elite_years,
                                             friend_count, parse_timestamp)
from venue_analytics.operators.business import opening_hours
from venue_analytics.operators.checkins import checkin_events
from venue_analytics.operators.ranking import top_k_per_group
from venue_analytics.operators.reviews import distinct_reviews


def normal_city(city):
    """City compared after trimming spaces and lower-casing."""
    return F.lower(F.trim(city))


def businesses_by_city(business: DataFrame) -> DataFrame:
    """Per (state, normalised city): listings, open listings and mean listed stars."""
    listings = business.where(F.col("business_id").isNotNull()).dropDuplicates(["business_id"])
    return (listings.groupBy("state", normal_city(F.col("city")).alias("city"))
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.count(F.when(F.col("is_open") == 1, F.lit(1))).alias("open_businesses"),
                 F.avg("stars").alias("mean_stars")))


def business_categories(business: DataFrame) -> DataFrame:
    """Distinct (business_id, category) pairs: trimmed, lower-cased, empty pieces dropped."""
    return (business.where(F.col("business_id").isNotNull() & F.col("categories").isNotNull())
            .select("business_id", F.explode(category_set(F.col("categories"))).alias("category"))
            .distinct())


def category_business_counts(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per category: distinct listings carrying it and review rows of those listings."""
    per_business = review.groupBy("business_id").agg(F.count(F.lit(1)).alias("_rows"))
    cats = business_categories(business)
    return (cats.join(per_business, "business_id", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("review_rows")))


def category_rating_summary(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per category with reviews: distinct reviews and mean of non-NULL stars."""
    per_business = (distinct_reviews(review, "business_id", "stars").groupBy("business_id")
                    .agg(F.count(F.lit(1)).alias("_reviews"), F.sum("stars").alias("_stars"),
                         F.count("stars").alias("_rated")))
    return (business_categories(business).join(per_business, "business_id", "inner")
            .groupBy("category")
            .agg(F.sum("_reviews").cast("long").alias("reviews"),
                 F.try_divide(F.sum("_stars"), F.sum("_rated")).alias("mean_stars")))


def attribute_label_counts(entries: DataFrame) -> DataFrame:
    """Per label: distinct listing ids carrying it, and entries with it."""
    return entries.groupBy("label").agg(F.count_distinct("business_id").alias("businesses"),
                                        F.count(F.lit(1)).alias("entries"))


def business_star_histogram(review: DataFrame) -> DataFrame:
    """Per (business_id, stars): distinct reviews; NULL stars form their own group."""
    return (distinct_reviews(review, "business_id", "stars").groupBy("business_id", "stars")
            .agg(F.count(F.lit(1)).alias("reviews")))


def monthly_review_volume(review: DataFrame) -> DataFrame:
    """Per month (yyyy-MM): distinct reviews, mean stars and distinct authors."""
    return (distinct_reviews(review, "user_id", "stars", "date")
            .groupBy(F.substring("date", 1, 7).alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"),
                 F.count_distinct("user_id").alias("authors")))


def checkins_by_weekday_hour(checkin: DataFrame) -> DataFrame:
    """Check-ins by weekday (1 = Monday) and hour; unreadable times dropped."""
    ts = parse_timestamp(F.col("check_in_date"))
    events = checkin_events(checkin).select(ts.alias("ts")).where(F.col("ts").isNotNull())
    return (events.groupBy((F.weekday("ts") + 1).alias("weekday"), F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("checkins")))


def business_engagement_summary(business: DataFrame, review: DataFrame, tip: DataFrame,
                                checkin: DataFrame) -> DataFrame:
    """Per business id seen anywhere: listed flag, distinct reviews, tips and check-ins.

    Each source is reduced to one row per id, the four are stacked and merged
    with one aggregation, instead of three full outer joins.
    """
    zero = F.lit(0).cast("long")
    listed = (business.where(F.col("business_id").isNotNull()).select("business_id").distinct()
              .select("business_id", F.lit(True).alias("listed"), zero.alias("reviews"),
                      zero.alias("tips"), zero.alias("checkins")))
    reviews = (review.where(F.col("business_id").isNotNull()).groupBy("business_id")
               .agg(F.count_distinct("review_id").alias("reviews"))
               .select("business_id", F.lit(False).alias("listed"), "reviews",
                       zero.alias("tips"), zero.alias("checkins")))
    tips = (tip.where(F.col("business_id").isNotNull()).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("tips"))
            .select("business_id", F.lit(False).alias("listed"), zero.alias("reviews"), "tips",
                    zero.alias("checkins")))
    pieces = F.when(F.col("date").isNotNull(), F.size(checkin_pieces(F.col("date")))).otherwise(0)
    checkins = (checkin.where(F.col("business_id").isNotNull()).groupBy("business_id")
                .agg(F.sum(pieces).cast("long").alias("checkins"))
                .select("business_id", F.lit(False).alias("listed"), zero.alias("reviews"),
                        zero.alias("tips"), "checkins"))
    return (listed.unionByName(reviews).unionByName(tips).unionByName(checkins)
            .groupBy("business_id")
            .agg(F.bool_or("listed").alias("listed"), F.sum("reviews").alias("reviews"),
                 F.sum("tips").alias("tips"), F.sum("checkins").alias("checkins")))


def tip_totals_by_business(tip: DataFrame) -> DataFrame:
    """Per business after dropping exact repeat rows: tips, authors, likes, first and last."""
    return (tip.distinct().groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("tips"), F.count_distinct("user_id").alias("authors"),
                 F.sum("compliment_count").cast("long").alias("likes"),
                 F.min("date").alias("first_tip"), F.max("date").alias("last_tip")))


def elite_members_per_year(reviewer: DataFrame) -> DataFrame:
    """Per elite year: distinct members holding it (pieces trimmed, empty ones dropped)."""
    years = (reviewer.select("user_id", F.explode(elite_years(F.col("elite"))).alias("year"))
             .select("user_id", F.trim("year").alias("year"))
             .where(F.col("year") != ""))
    return years.groupBy("year").agg(F.count_distinct("user_id").alias("members"))


def member_cohorts_by_join_year(reviewer: DataFrame) -> DataFrame:
    """Per join year: members, mean friend count, mean fans, members with elite years."""
    return (reviewer.groupBy(F.substring("member_since", 1, 4).try_cast("int").alias("join_year"))
            .agg(F.count(F.lit(1)).alias("members"),
                 F.avg(friend_count(F.col("friends"))).alias("mean_friends"),
                 F.avg("fans").alias("mean_fans"),
                 F.count(F.when(F.trim("elite") != "", F.lit(1))).alias("elite_members")))


def most_useful_reviews(review: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` distinct reviews with the most useful votes, ranked from 1."""
    order = [F.col("useful").desc(), F.col("review_id").asc()]
    top = distinct_reviews(review, "business_id", "user_id", "useful", "stars") \
        .orderBy(*order).limit(k)
    # At most k rows remain, so one window over them is bounded.
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "review_id", "business_id", "user_id", "useful", "stars")
            .orderBy("rank"))


def business_rating_gap(business: DataFrame, review: DataFrame) -> DataFrame:
    """Listed stars against the mean of review stars, per listed business with rated reviews."""
    listings = (business.where(F.col("business_id").isNotNull()).groupBy("business_id")
                .agg(F.max("stars").alias("listed_stars")))
    reviews = (distinct_reviews(review, "business_id", "stars").groupBy("business_id")
               .agg(F.avg("stars").alias("review_mean"), F.count(F.lit(1)).alias("reviews"),
                    F.count("stars").alias("_rated"))
               .where(F.col("_rated") > 0))
    return (listings.join(reviews, "business_id", "inner")
            .select("business_id", "listed_stars", "review_mean", "reviews",
                    (F.col("review_mean") - F.col("listed_stars").cast("double")).alias("gap")))


def _day(text):
    return F.try_to_timestamp(F.substring(text, 1, 10), F.lit("yyyy-MM-dd")).cast("date")


def member_activity_span(review: DataFrame) -> DataFrame:
    """Per author: distinct reviews and businesses, first and last date, days between."""
    return (distinct_reviews(review, "user_id", "business_id", "date").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("business_id").alias("businesses"),
                 F.min("date").alias("first_review"), F.max("date").alias("last_review"))
            .withColumn("active_days",
                        F.datediff(_day(F.col("last_review")), _day(F.col("first_review")))))


def top_businesses_per_city(business: DataFrame, review: DataFrame, k: int = 5) -> DataFrame:
    """Within each city, the ``k`` listed businesses with the most distinct reviews."""
    listings = (business.where(F.col("business_id").isNotNull()).groupBy("business_id")
                .agg(F.min(normal_city(F.col("city"))).alias("city")))
    counts = review.groupBy("business_id").agg(F.count_distinct("review_id").alias("reviews"))
    joined = listings.join(counts, "business_id", "inner")
    ranked = top_k_per_group(joined, ["city"], [F.col("reviews").desc(), F.col("business_id")], k,
                             salt_column="business_id")
    return ranked.select("city", "rank", "business_id", "reviews")


def business_monthly_rating_trend(review: DataFrame) -> DataFrame:
    """Per business and month: reviews, mean stars, and the mean over a three-month span."""
    monthly = (distinct_reviews(review, "business_id", "date", "stars")
               .groupBy("business_id", F.substring("date", 1, 7).alias("month"))
               .agg(F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("_stars"),
                    F.count("stars").alias("_rated")))
    index = (F.substring("month", 1, 4).try_cast("int") * 12
             + F.substring("month", 6, 2).try_cast("int"))
    # A window over one business's months: at most one row per calendar month.
    span = Window.partitionBy("business_id").orderBy(index).rangeBetween(-2, 0)
    return monthly.select(
        "business_id", "month", "reviews",
        F.try_divide(F.col("_stars"), F.col("_rated")).alias("mean_stars"),
        F.try_divide(F.sum("_stars").over(span), F.sum("_rated").over(span))
        .alias("rolling_mean_stars"))


def repeat_reviewers(review: DataFrame) -> DataFrame:
    """Author-business pairs with two or more distinct reviews, and the change in stars."""
    ordering = F.struct("date", "review_id")
    return (distinct_reviews(review, "user_id", "business_id", "date", "stars")
            .groupBy("user_id", "business_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"),
                 (F.max_by("stars", ordering) - F.min_by("stars", ordering)).alias("star_change"))
            .where(F.col("reviews") >= 2))


def checkin_visit_sessions(checkin: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Group each business's distinct check-in times into visits split by gaps over an hour.

    Sessionising with one window per business would put the busiest business
    in one task. Instead times are bucketed by day: each (business, day) is
    sessionised locally, a day's first time is compared with the last time of
    the business's previous non-empty day, and session numbers are made global
    with a running total over the per-day session counts, which has at most
    one row per calendar day per business.
    """
    ts = parse_timestamp(F.col("check_in_date"))
    events = (checkin_events(checkin).select("business_id", ts.alias("ts"))
              .where(F.col("ts").isNotNull()).distinct()
              .withColumn("day", F.to_date("ts")))
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    local = Window.partitionBy("business_id", "day").orderBy("ts")
    events = events.withColumn("_prev", F.lag("ts").over(local))
    days = (events.groupBy("business_id", "day")
            .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"),
                 F.sum(F.when(F.col("_prev").isNotNull() & (F.col("ts") - F.col("_prev") > gap), 1)
                       .otherwise(0)).alias("_inner_starts")))
    by_day = Window.partitionBy("business_id").orderBy("day")
    days = days.withColumn("_prev_last", F.lag("_last").over(by_day))
    days = days.withColumn(
        "_first_starts",
        F.when(F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap), 1)
        .otherwise(0))
    days = days.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_first_starts") + F.col("_inner_starts")).over(
            by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    starts = (F.when(F.col("_prev").isNull(), F.col("_first_starts"))
              .otherwise(F.when(F.col("ts") - F.col("_prev") > gap, 1).otherwise(0)))
    numbered = (events.join(days.select("business_id", "day", "_first_starts", "_offset"),
                            ["business_id", "day"])
                .withColumn("_start", starts)
                .withColumn("_session", F.col("_offset") + F.sum("_start").over(
                    local.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    fmt = "yyyy-MM-dd HH:mm:ss"
    return (numbered.groupBy("business_id", "_session")
            .agg(F.min("ts").alias("_s"), F.max("ts").alias("_e"),
                 F.count(F.lit(1)).alias("checkins"))
            .select("business_id", F.date_format("_s", fmt).alias("session_start"),
                    F.date_format("_e", fmt).alias("session_end"), "checkins"))


def opening_hours_by_weekday(business: DataFrame) -> DataFrame:
    """Per listed weekday: listings with readable hours, mean hours open, overnight listings.

    From the opening-hours entries of valid listings; an entry is readable when
    both ends parse, and overnight when it ends earlier in the day than it starts.
    """
    readable = (opening_hours(business)
                .where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()))
    return (readable.groupBy("day")
            .agg(F.count_distinct("business_id").alias("listings"),
                 F.avg("duration_hours").alias("mean_hours"),
                 F.count_distinct(F.when(F.col("end_time") < F.col("start_time"),
                                         F.col("business_id"))).alias("overnight_listings")))


def review_length_by_stars(review: DataFrame) -> DataFrame:
    """Per star value: distinct reviews, mean words and mean characters of their whole texts.

    Words are runs of non-whitespace; an empty or blank text has none.
    """
    texts = distinct_reviews(review, "stars", "text")
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"),
                            lambda w: w != F.lit("")))
    return (texts.groupBy("stars")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg(words).alias("mean_words"),
                 F.avg(F.char_length(F.coalesce("text", F.lit("")))).alias("mean_characters")))
