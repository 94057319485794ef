"""Visits from a stream of check-ins, with a watermark against rows that arrive too late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.functions.lists import parse_timestamp
from venue_analytics.streaming.sources import drain, export_stream

#: Check-ins may arrive 14 days late; the hour on top keeps those that are exactly as late.
LATENESS = "14 days 1 hour"
#: Check-ins up to an hour apart are one visit. Times are whole seconds, so half a second more
#: takes in those exactly an hour apart and no others.
LONGEST_GAP = "3600 seconds 500 milliseconds"


def visits_stream(activity: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Visits per business, each given once no more of its check-ins can arrive.

    The stated times are read as UTC instants, so that gaps don't depend on the session's time
    zone. Unreadable times are dropped, and repeats of a business and time count once.
    """
    stated = parse_timestamp(F.col("date"))
    time = F.make_timestamp(F.year(stated), F.month(stated), F.dayofmonth(stated), F.hour(stated),
                            F.minute(stated), F.second(stated), F.lit("UTC"))
    return (activity.where("kind = 'checkin'").select("business_id", time.alias("time"))
            .where("time IS NOT NULL").withWatermark("time", lateness)
            .dropDuplicates(["business_id", "time"])
            .groupBy("business_id", F.session_window("time", LONGEST_GAP).alias("visit"))
            .agg(F.min("time").alias("first"), F.max("time").alias("last"),
                 F.count(F.lit(1)).alias("checkins"))
            .select("business_id", "first", "last", "checkins"))


def _open_visits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Visits that the stream still holds in its state, since more check-ins may join them."""
    held = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    return held.select("value.business_id", F.col("value.min").alias("first"),
                       F.col("value.max").alias("last"), F.col("value.count").alias("checkins"))


def run_checkin_visits(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       lateness: str = LATENESS) -> DataFrame:
    """Take in the deliveries that have arrived, one file each; return all visits so far.

    Finished visits are appended to ``out`` once. Open ones are read from the stream's state,
    which stays as it is, so later deliveries still extend them. Another run with the same
    ``checkpoint`` goes on where the last one ended, even if that was stopped half-way.
    """
    activity = export_stream(spark, landing, "activity")
    drain(spark, visits_stream(activity, lateness).writeStream.outputMode("append")
          .format("parquet").option("path", out).option("checkpointLocation", checkpoint))
    visits = spark.read.parquet(out).unionByName(_open_visits(spark, checkpoint))

    def text(name: str) -> Column:
        since_1970 = F.make_dt_interval(secs=F.unix_seconds(F.col(name)))
        return (F.lit("1970-01-01").cast("timestamp_ntz") + since_1970).cast("string")

    return visits.select("business_id", text("first").alias("session_start"),
                         text("last").alias("session_end"), "checkins")
