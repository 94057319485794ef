"""The daily job's building blocks as named queries, and its three ranked reports.

* top users: the members with the most friends who wrote at least one review;
* top check-ins: open businesses keeping 40+ weekly hours, by check-ins;
* top reviewed: businesses by distinct reviews plus received rating value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.operators import business as biz
from venue_analytics.operators import checkins as chk
from venue_analytics.operators import reviews as rev
from venue_analytics.operators import users as usr
from venue_analytics.operators.ranking import top_k
from venue_analytics.session import scratch_path
from venue_analytics.sources.exports import load_table
from venue_analytics.sources.sinks import read_report_csv, write_report_csv

# Folder names of the three reports under the output root.
USER_REPORT = "top50_users_friends_number"
CHECKIN_REPORT = "top20_best_checkin_business"
REVIEW_REPORT = "top20_business_good_reviewed"

CHECKIN_REPORT_COLUMNS = ["business_id", "name", "state", "city", "is_open",
                          "total_business_hours", "check_in_count", "latest_checkout",
                          "first_checkout"]
REVIEW_REPORT_COLUMNS = ["business_id", "name", "state", "city", "is_open",
                         "total_business_hours", "total_users_reviewed",
                         "total_rate_value_received"]
USER_REPORT_COLUMNS = usr.PROFILE_COLUMNS + ["total_review_counts", "total_rate_value_received"]


# A listing given twice keeps one id but may differ in its other columns; ordering by
# them after the id makes the choice between such rows at the cut-off repeatable.
_TIE_BREAK_COLUMNS = ("name", "state", "city", "is_open", "total_business_hours")


def _listing_tie_break():
    return [F.col(c).asc_nulls_last() for c in _TIE_BREAK_COLUMNS]


# -- report logic over DataFrames -------------------------------------------------------------

def top_users(reviewer: DataFrame, review: DataFrame, k: int = 50,
              ignore_placeholders: bool = False) -> DataFrame:
    """Members with a review, by friend count descending then ``user_id``; first ``k``."""
    profile = usr.user_profile(reviewer, ignore_placeholders)
    totals = rev.user_review_totals(review)
    joined = profile.join(totals, "user_id", "inner")
    return top_k(joined, [F.col("friends_number").desc(), F.col("user_id").asc()], k) \
        .select(*USER_REPORT_COLUMNS)


def top_checkin_businesses(dimension: DataFrame, checkin: DataFrame, k: int = 20,
                           min_hours: float = 40.0) -> DataFrame:
    """Open listings with ``min_hours``+ weekly hours, by check-ins then ``business_id``."""
    eligible = biz.open_full_time(dimension, min_hours).select(
        "business_id", "name", "state", "city", "is_open", "total_business_hours")
    joined = eligible.join(chk.checkin_stats(checkin), "business_id", "inner")
    order = [F.col("check_in_count").desc(), F.col("business_id").asc(), *_listing_tie_break()]
    return top_k(joined, order, k).select(*CHECKIN_REPORT_COLUMNS)


def top_reviewed_businesses(dimension: DataFrame, review: DataFrame, k: int = 20) -> DataFrame:
    """Listings by distinct reviews plus rating value (NULL last), then ``business_id``."""
    listed = dimension.select("business_id", "name", "state", "city", "is_open",
                              "total_business_hours")
    joined = rev.business_review_totals(review).join(listed, "business_id", "inner")
    score = F.col("total_users_reviewed") + F.col("total_rate_value_received")
    order = [score.desc_nulls_last(), F.col("business_id").asc(), *_listing_tie_break()]
    return top_k(joined, order, k).select(*REVIEW_REPORT_COLUMNS)


# -- named queries over an input root ---------------------------------------------------------

def _t(spark: SparkSession, root: str, entity: str) -> DataFrame:
    return load_table(spark, root, entity)


def business_table_profile(spark: SparkSession, root: str, show: bool = True) -> DataFrame:
    """Total rows and distinct non-NULL listing ids of the raw export, by SQL.

    The raw table is registered as the view ``business_export``; with ``show``
    both counts and the raw schema are printed, as the daily job does.
    """
    business = _t(spark, root, "business")
    business.createOrReplaceTempView("business_export")
    profile = spark.sql(
        "SELECT count(*) AS total_rows, "
        "count(DISTINCT business_id) AS distinct_business_id_count FROM business_export")
    if show:
        profile.show()
        business.printSchema()
    return profile


def business_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Clean listings with sorted attribute labels, weekly hours and category lists."""
    return biz.business_dimension(_t(spark, root, "business"))


def business_attribute_entries(spark: SparkSession, root: str) -> DataFrame:
    """Surviving attribute entries of valid listings, with unquoted value, flags and label."""
    return biz.attribute_entries(_t(spark, root, "business")).select(
        "business_id", "attribute_key", "raw_value", "unquoted_value", "flags", "label")


def business_attribute_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per listing id, every attribute label of its rows, sorted."""
    return biz.attribute_labels(_t(spark, root, "business"))


def business_opening_hours(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed weekday with padded start and end times and hours open."""
    return biz.opening_hours(_t(spark, root, "business")).select(
        "business_id", "day", "start_time", "end_time", "duration_hours")


def business_weekly_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per listing id, total weekly opening hours (NULL when no day parses)."""
    return biz.weekly_hours(_t(spark, root, "business"))


def business_category_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per valid listing row, its categories lower-cased and split on ', '."""
    return biz.category_lists(_t(spark, root, "business"))


def open_full_time_businesses(spark: SparkSession, root: str, min_hours: float = 40.0) -> DataFrame:
    """Open listings keeping at least ``min_hours`` weekly opening hours."""
    dimension = biz.business_dimension(_t(spark, root, "business"))
    return biz.open_full_time(dimension, min_hours).select(
        "business_id", "name", "city", "state", "total_business_hours")


def user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per member: friend count, votes sent and compliments received."""
    return usr.user_profile(_t(spark, root, "reviewer"))


def member_elite_years(spark: SparkSession, root: str) -> DataFrame:
    """Per member, the elite years with a split 2020 repaired."""
    return usr.member_elite_years(_t(spark, root, "reviewer"))


def user_review_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per author: review rows and received rating value."""
    return rev.user_review_totals(_t(spark, root, "review"))


def business_review_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per business: distinct reviews and received rating value."""
    return rev.business_review_totals(_t(spark, root, "review"))


def checkin_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per check-in piece of the packed lists."""
    return chk.checkin_events(_t(spark, root, "checkin"))


def checkin_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per business: check-ins and the latest and first check-in time."""
    return chk.checkin_stats(_t(spark, root, "checkin"))


def checkin_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every business ranked by check-ins, then id."""
    return chk.checkin_leaderboard(chk.checkin_stats(_t(spark, root, "checkin")))


def _reported(spark: SparkSession, report: DataFrame, name: str,
              output_root: str | None) -> DataFrame:
    """Overwrite the report's CSV folder and return its rows in order.

    ``output_root`` defaults to a fresh folder below the checkpoint root.
    """
    folder = f"{(output_root or scratch_path(spark, 'report')).rstrip('/')}/{name}.csv"
    write_report_csv(report, folder)
    return read_report_csv(spark, folder, report.schema)


def top_users_by_friends(spark: SparkSession, root: str, k: int = 50,
                         output_root: str | None = None) -> DataFrame:
    """The ``k`` members with a review and the most friends, with vote and review totals.

    The report is also written as a CSV folder.
    """
    report = top_users(_t(spark, root, "reviewer"), _t(spark, root, "review"), k)
    return _reported(spark, report, USER_REPORT, output_root)


def top_users_by_friends_ignoring_placeholders(spark: SparkSession, root: str,
                                               k: int = 50) -> DataFrame:
    """The top-users report with NULL, '' and 'None' friend lists counting zero."""
    return top_users(_t(spark, root, "reviewer"), _t(spark, root, "review"), k,
                     ignore_placeholders=True)


def top_businesses_by_checkins(spark: SparkSession, root: str, k: int = 20,
                               min_hours: float = 40.0,
                               output_root: str | None = None) -> DataFrame:
    """The ``k`` open listings with ``min_hours``+ weekly hours and the most check-ins.

    The report is also written as a CSV folder.
    """
    dimension = biz.business_dimension(_t(spark, root, "business"))
    report = top_checkin_businesses(dimension, _t(spark, root, "checkin"), k, min_hours)
    return _reported(spark, report, CHECKIN_REPORT, output_root)


def top_businesses_by_checkins_wrapped_hours(spark: SparkSession, root: str, k: int = 20,
                                             min_hours: float = 40.0) -> DataFrame:
    """The check-in report with opening hours running past midnight."""
    dimension = biz.business_dimension(_t(spark, root, "business"), wrap_midnight=True)
    return top_checkin_businesses(dimension, _t(spark, root, "checkin"), k, min_hours)


def top_businesses_by_reviews(spark: SparkSession, root: str, k: int = 20,
                              output_root: str | None = None) -> DataFrame:
    """The ``k`` listings with the most distinct reviews plus received rating value.

    The report is also written as a CSV folder.
    """
    dimension = biz.business_dimension(_t(spark, root, "business"))
    report = top_reviewed_businesses(dimension, _t(spark, root, "review"), k)
    return _reported(spark, report, REVIEW_REPORT, output_root)
