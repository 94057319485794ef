"""Histories: what was known before each review, and which state of a listing held when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.lists import parse_timestamp
from venue_analytics.operators.reviews import distinct_reviews

#: A change in one of these columns starts a new period of a listing.
TRACKED = ["name", "address", "city", "state", "postal_code", "stars", "is_open"]


def _day(date: Column) -> Column:
    return F.substring(date, 1, 10)


def _with_totals_before(reviews: DataFrame, key: str, prefix: str) -> DataFrame:
    """``reviews`` with the number and stars of earlier reviews of the same ``key``.

    A busy key is split by day: its reviews are summed within each day, and only the days'
    totals, one row per key and day, are summed over all days.
    """
    names = [f"{prefix}_{c}" for c in ("rows", "stars", "rated")]
    figures = [F.count(F.lit(1)), F.sum(F.coalesce("stars", F.lit(0.0))), F.count("stars")]
    days = (reviews.groupBy(key, _day(F.col("date")).alias("day"))
            .agg(*[f.alias(n) for f, n in zip(figures, names)]))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "day", F.max("day").over(earlier).alias(f"{prefix}_last_day"),
                       *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_days")
                         for n in names])
    # Sums up to and including this date, less those of this very date.
    so_far = (Window.partitionBy(key, "day").orderBy("date")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    now = Window.partitionBy(key, "day", "date")
    placed = reviews.withColumn("day", _day(F.col("date")))
    for figure, name in zip(figures, names):
        placed = placed.withColumn(name, figure.over(so_far) - figure.over(now))
    placed = placed.withColumn(f"{prefix}_today", F.col(names[0]) > 0).join(days, [key, "day"])
    for name in names:
        placed = placed.withColumn(name, F.col(name) + F.col(f"{name}_days")).drop(f"{name}_days")
    return placed.withColumn(f"{prefix}_last_day", F.when(F.col(f"{prefix}_today"), F.col("day"))
                             .otherwise(F.col(f"{prefix}_last_day"))).drop(f"{prefix}_today")


def review_history_features(review: DataFrame) -> DataFrame:
    """For each review, what its business and its author had received and written before it.

    Reviews of the same date don't see each other, so a model trained on these columns learns
    nothing that was unknown when the review was written.
    """
    reviews = distinct_reviews(review, "business_id", "user_id", "stars", "date")
    known = _with_totals_before(reviews, "business_id", "business").drop("day")
    known = _with_totals_before(known, "user_id", "author")

    def mean(prefix: str) -> Column:
        rated = F.col(f"{prefix}_rated")
        return F.when(rated > 0, F.col(f"{prefix}_stars") / rated).alias(f"{prefix}_mean_stars_before")

    days = F.date_diff(F.col("day").try_cast("date"), F.col("author_last_day").try_cast("date"))
    return known.select(
        "review_id", F.col("business_rows").alias("business_reviews_before"), mean("business"),
        F.col("author_rows").alias("author_reviews_before"), mean("author"),
        days.alias("days_since_author_review"))


def listing_history(deliveries: DataFrame) -> DataFrame:
    """The periods in which each listing's tracked columns stayed the same.

    Of the rows of one export the newest counts. A period ends when the next one starts, so each
    listing has one open period and no gaps. A listing has at most one row per export here,
    which bounds what one task orders.
    """
    current = (deliveries.where("business_id IS NOT NULL").groupBy("business_id", "exported_at")
               .agg(F.max("version").alias("version"),
                    F.max_by(F.struct(*TRACKED), "version").alias("state_now")))
    order = Window.partitionBy("business_id").orderBy("version")
    starts = (current.withColumn("before", F.lag("state_now").over(order))
              .where(~F.col("state_now").eqNullSafe(F.col("before"))))
    return starts.select("business_id", F.col("exported_at").alias("valid_from"),
                         F.lead("exported_at").over(order).alias("valid_to"), "state_now.*")


def author_retention(review: DataFrame) -> DataFrame:
    """Of the authors whose first review fell in a month, how many reviewed again months later.

    Reviews are reduced to one row per author and month before an author's first month is
    found, so even a very active author is a row for each month at most.
    """
    time = parse_timestamp(F.col("date"))
    months = (review.where(time.isNotNull())
              .select("user_id", (F.year(time) * 12 + F.month(time) - 1).alias("month")).distinct())
    active = (months.withColumn("first", F.min("month").over(Window.partitionBy("user_id")))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_authors")))
    # All authors of a cohort are active in its first month.
    sizes = active.where("months_since = 0").select("first", F.col("active_authors").alias("cohort_size"))
    cohort = F.format_string("%04d-%02d", F.expr("first div 12").cast("int"), F.col("first") % 12 + 1)
    return active.join(sizes, "first").select(
        cohort.alias("cohort"), "months_since", "cohort_size", "active_authors",
        (F.col("active_authors") / F.col("cohort_size")).alias("retention"))


def activity_by_city_and_week(activity: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Weekly reviews, tips and check-ins per city, under the city a listing had at the time.

    An activity belongs to the newest listing row exported by then. A listing's rows become one
    sorted array, so each activity meets one row, and activities are counted by business and time
    before that: a busy business has at most one row per second and kind.
    """
    states = (deliveries.where("business_id IS NOT NULL").groupBy("business_id", "exported_at")
              .agg(F.max_by(F.struct("version", "state", "city", "is_open"), "version").alias("row"))
              .groupBy("business_id").agg(F.collect_list(F.struct("exported_at", "row")).alias("rows")))
    counted = (activity.select("event_id", "business_id", "kind", "date").distinct()
               .groupBy("business_id", "kind", "date").agg(F.count(F.lit(1)).alias("n")))
    known = F.filter("rows", lambda r: r["exported_at"] <= F.col("date"))
    then = F.array_max(F.transform(known, lambda r: r["row"]))
    time = parse_timestamp(F.col("date"))
    placed = (counted.where(time.isNotNull()).join(states, "business_id")
              .select("kind", "n", F.date_format(F.date_trunc("week", time), "yyyy-MM-dd").alias("week"),
                      then.alias("listing"))
              .where("listing IS NOT NULL"))

    def total(wanted: Column) -> Column:
        return F.sum(F.when(wanted, F.col("n")).otherwise(0))

    return (placed.groupBy(F.col("listing.state").alias("state"),
                           F.lower(F.trim("listing.city")).alias("city"), "week")
            .agg(total(F.col("kind") == "review").alias("reviews"),
                 total(F.col("kind") == "tip").alias("tips"),
                 total(F.col("kind") == "checkin").alias("checkins"),
                 total(F.col("listing.is_open") == 0).alias("at_closed")))
