"""Streaming aggregates over landing folders of reviews, tips and check-ins.

Each ``*_stream`` function turns a streaming DataFrame into the streaming
result; each ``run_*`` function starts it against a checkpoint folder, drains
what has arrived (``availableNow``) and returns the result table as a batch
DataFrame. Running a ``run_*`` function again with the same checkpoint after
more files arrive processes only the new files. Each micro-batch takes ``files_per_batch`` files:
deliveries of several files each are taken in whole if it is their number.

Aggregates run in update mode: each micro-batch writes only the keys it
changed, into its own ``epoch=<n>`` folder, so a micro-batch costs what it
changes rather than the whole result, and replaying it after a failure
rewrites the same folder. ``read_latest`` takes each key's row from its latest
epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.functions.lists import checkin_pieces, parse_timestamp
from venue_analytics.functions.measures import rating_value, rating_value_aggregates


def _write_epoch(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        # A replayed micro-batch rewrites only its own epoch folder with the same rows.
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
    return write


def read_latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current result of an update-mode aggregate: each key's row from its latest epoch."""
    log = spark.read.parquet(out)
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_row"))
    return latest.select(*keys, "_row.*")


# -- transformations -------------------------------------------------------------------------

def review_sums_stream(reviews: DataFrame, key: str) -> DataFrame:
    """Running row count and rating value per ``key`` over every arriving row."""
    return (reviews.groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"), *rating_value_aggregates())
            .select(key, "rows", rating_value().alias("total_rate_value_received")))


def distinct_reviews_stream(reviews: DataFrame) -> DataFrame:
    """Each review id once, the first time it arrives; the seen ids live in state."""
    return reviews.dropDuplicates(["review_id"])


def review_sums_by_id_stream(reviews: DataFrame) -> DataFrame:
    """Running sums of votes and stars per business and review id, over every arriving row."""
    return reviews.groupBy("business_id", "review_id").agg(*rating_value_aggregates())


def daily_review_counts_stream(reviews: DataFrame) -> DataFrame:
    """Distinct reviews and mean stars per calendar day; late rows still count."""
    return (distinct_reviews_stream(reviews)
            .groupBy(F.substring("date", 1, 10).alias("day"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars")))


def hourly_checkins_stream(checkins: DataFrame) -> DataFrame:
    """Check-ins per business per hour; unreadable times dropped, repeats counted."""
    events = (checkins.select("business_id",
                              F.explode(checkin_pieces(F.col("date"))).alias("piece"))
              .select("business_id", parse_timestamp(F.col("piece")).alias("ts"))
              .where(F.col("ts").isNotNull()))
    return (events.groupBy("business_id", F.date_trunc("hour", "ts").alias("_hour"))
            .agg(F.count(F.lit(1)).alias("checkins"))
            .select("business_id",
                    F.date_format("_hour", "yyyy-MM-dd HH:00:00").alias("window_start"),
                    "checkins"))


def tip_counts_stream(tips: DataFrame) -> DataFrame:
    """Tips and likes per business after dropping rows equal to an earlier one."""
    return (tips.dropDuplicates()
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("tips"),
                 F.sum("compliment_count").cast("long").alias("likes")))


def watermarked_daily_reviews_stream(reviews: DataFrame, delay: str = "30 days") -> DataFrame:
    """Per-day distinct reviews with an event-time watermark of ``delay``.

    Rows whose date is older than the latest date seen minus ``delay`` are
    dropped as too late, and a day leaves the state when the watermark passes
    its end, so the state stays bounded.
    """
    stated = parse_timestamp(F.col("date"))
    # The stated wall-clock time as a UTC instant, so day windows (aligned to
    # UTC midnight) are the stated calendar days whatever the session time zone.
    event_time = F.make_timestamp(F.year(stated), F.month(stated), F.dayofmonth(stated),
                                  F.hour(stated), F.minute(stated), F.second(stated), F.lit("UTC"))
    timed = reviews.withColumn("event_time", event_time)
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds(F.col("window.start")) / F.lit(86400)).cast("int")).cast("string")
    return (timed.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["review_id"])
            .groupBy(F.window("event_time", "1 day"))
            .agg(F.count(F.lit(1)).alias("reviews"))
            .select(day.alias("day"), "reviews"))


# -- runners over a landing folder -----------------------------------------------------------
