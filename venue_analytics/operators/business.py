"""Business listings: validation, attribute labels, opening hours and the dimension.

Listings may repeat (an exact copy, or a re-listing with other hours). Labels
and hours are pooled over all rows sharing a ``business_id`` and every kept row
carries the pooled values, so a repeated listing yields repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.attributes import (attribute_label, is_kept_value,
                                                  nested_true_flags, nested_true_flags_of_all,
                                                  unquote_value)
from venue_analytics.functions.clock import (clock_minutes, duration_minutes, format_clock,
                                             minutes_to_hours, range_end, range_start)
from venue_analytics.functions.lists import category_list, item_count

BUSINESS_COLUMNS = ["business_id", "name", "address", "city", "state", "postal_code",
                    "latitude", "longitude", "stars", "review_count", "is_open",
                    "attributes", "categories", "hours"]

DIMENSION_COLUMNS = ["business_id", "name", "address", "city", "state", "postal_code",
                     "latitude", "longitude", "stars", "review_count", "is_open",
                     "categories", "overall_attributes", "total_business_hours"]


def valid_businesses(business: DataFrame) -> DataFrame:
    """Rows with a non-NULL ``business_id`` and ``categories``."""
    return business.filter(F.col("business_id").isNotNull() & F.col("categories").isNotNull())


def attribute_entries(business: DataFrame) -> DataFrame:
    """One row per surviving attribute entry of each valid listing row.

    Columns: business_id, attribute_key, raw_value, unquoted_value, flags, label.
    An entry survives unless its unquoted value is NULL or exactly ``False``.
    """
    exploded = (valid_businesses(business)
                .select("business_id", F.explode("attributes").alias("attribute_key", "raw_value")))
    return (exploded
            .withColumn("unquoted_value", unquote_value(F.col("raw_value")))
            .filter(is_kept_value(F.col("unquoted_value")))
            .withColumn("flags", nested_true_flags(F.col("raw_value")))
            .withColumn("label", attribute_label(F.col("attribute_key"), F.col("flags"))))


def attribute_labels(business: DataFrame) -> DataFrame:
    """Per ``business_id``, every label of its entries, sorted, duplicates kept."""
    return (attribute_entries(business)
            .groupBy("business_id")
            .agg(F.array_sort(F.collect_list("label")).alias("overall_attributes")))


def opening_hours(business: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    """One row per listed weekday of each valid listing row.

    Columns: business_id, day, start_time, end_time (padded ``HH:mm`` or NULL),
    duration_hours (NULL when either end is unreadable), raw_value, and the
    whole-minute ``duration_minutes`` the weekly totals are summed from.
    """
    days = (valid_businesses(business)
            .select("business_id", F.explode("hours").alias("day", "raw_value"))
            .withColumn("_start", clock_minutes(range_start(F.col("raw_value"))))
            .withColumn("_end", clock_minutes(range_end(F.col("raw_value")))))
    minutes = duration_minutes(F.col("_start"), F.col("_end"), wrap_midnight)
    return days.select(
        "business_id", "day",
        format_clock(F.col("_start")).alias("start_time"),
        format_clock(F.col("_end")).alias("end_time"),
        minutes_to_hours(minutes).alias("duration_hours"),
        "raw_value",
        minutes.alias("duration_minutes"))


def weekly_hours(business: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    """Per ``business_id`` with at least one hours entry, total weekly hours.

    Whole minutes are summed and divided once, so five 8-hour days give exactly
    40.0; NULL when no day of the id parses.
    """
    return (opening_hours(business, wrap_midnight)
            .groupBy("business_id")
            .agg(minutes_to_hours(F.sum("duration_minutes")).alias("total_business_hours")))


def category_lists(business: DataFrame) -> DataFrame:
    """Per valid listing row, its categories lower-cased and split on ``', '``."""
    return valid_businesses(business).select(
        "business_id", category_list(F.col("categories")).alias("categories"))


def _row_kept_entries(attributes):
    """Number of surviving attribute entries of one row (no dict parsing needed)."""
    return item_count(F.filter(F.map_values(attributes), lambda v: is_kept_value(unquote_value(v))))


def _row_labels(attributes):
    """Labels of one row's surviving entries."""
    kept = F.filter(F.map_entries(attributes), lambda e: is_kept_value(unquote_value(e["value"])))
    return F.zip_with(kept["key"], nested_true_flags_of_all(kept["value"]), attribute_label)


def _row_minutes(hours, wrap_midnight: bool):
    """Sum of one row's parsable day durations in minutes; NULL when none parses."""
    durations = F.transform(F.map_values(hours), lambda v: duration_minutes(
        clock_minutes(range_start(v)), clock_minutes(range_end(v)), wrap_midnight))
    return F.aggregate(durations, F.lit(None).cast("long"),
                       lambda acc, d: F.when(d.isNull(), acc)
                       .otherwise(F.coalesce(acc, F.lit(0).cast("long")) + d))


def dimension_with_reasons(business: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    """Every raw row with its pooled labels and hours and the first reason it fails.

    ``reason`` is NULL for kept rows, else ``null_id``, ``null_categories``,
    ``no_attributes`` or ``no_hours``, checked in that order. Labels and hours
    are computed per row with higher-order functions and pooled over rows that
    share a ``business_id`` with one window, so the export is scanned once and
    shuffled once by ``business_id``; rows without one stay out of it (a listing repeats at most a few times,
    so no window partition grows large).
    """
    valid = F.col("business_id").isNotNull() & F.col("categories").isNotNull()
    reason = (F.when(F.col("business_id").isNull(), F.lit("null_id"))
              .when(F.col("categories").isNull(), F.lit("null_categories")))
    return _pooled(business.where(valid), wrap_midnight).unionByName(
        business.where(~valid).select(*BUSINESS_COLUMNS, reason.alias("reason")),
        allowMissingColumns=True)


def _pooled(valid: DataFrame, wrap_midnight: bool) -> DataFrame:
    """Rows with an id and categories, with the labels and hours of all rows of their id."""
    per_row = valid.select(
        *BUSINESS_COLUMNS, _row_kept_entries(F.col("attributes")).alias("_kept_entries"),
        _row_labels(F.col("attributes")).alias("_labels"),
        _row_minutes(F.col("hours"), wrap_midnight).alias("_minutes"),
        item_count(F.col("hours")).alias("_hour_entries"))
    by_id = Window.partitionBy("business_id")
    # The labels are
    # pooled separately from the entry count, so a query that never outputs
    # them (the ranked reports) has the dict parsing pruned from its plan.
    pooled = per_row.select(
        "*",
        F.sum("_kept_entries").over(by_id).alias("_pooled_kept_entries"),
        F.array_sort(F.flatten(F.collect_list("_labels").over(by_id))).alias("_pooled_labels"),
        F.sum("_minutes").over(by_id).alias("_pooled_minutes"),
        F.sum("_hour_entries").over(by_id).alias("_pooled_hour_entries"))
    reason = (F.when(F.coalesce(F.col("_pooled_kept_entries"), F.lit(0)) == 0,
                    F.lit("no_attributes"))
              .when(F.coalesce(F.col("_pooled_hour_entries"), F.lit(0)) == 0, F.lit("no_hours")))
    return pooled.withColumn("reason", reason)


def business_dimension(business: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    """Clean listings with sorted labels, weekly hours and a lower-cased category list.

    Keeps valid rows whose id has at least one surviving attribute entry and at
    least one hours entry; one output row per kept input row.
    """
    valid = business.where("business_id IS NOT NULL AND categories IS NOT NULL")
    kept = _pooled(valid, wrap_midnight).filter(F.col("reason").isNull())
    return kept.select(
        "business_id", "name", "address", "city", "state", "postal_code", "latitude",
        "longitude", "stars", "review_count", "is_open",
        category_list(F.col("categories")).alias("categories"),
        F.col("_pooled_labels").alias("overall_attributes"),
        minutes_to_hours(F.col("_pooled_minutes")).alias("total_business_hours"))


def business_rejects(business: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (kept, rejected); rejected rows carry their ``reason``."""
    rows = dimension_with_reasons(business)
    kept = rows.filter(F.col("reason").isNull()).select(*BUSINESS_COLUMNS)
    rejected = rows.filter(F.col("reason").isNotNull()).select(*BUSINESS_COLUMNS, "reason")
    return kept, rejected


def open_full_time(dimension: DataFrame, min_hours: float = 40.0) -> DataFrame:
    """Open listings (``is_open = 1``) with at least ``min_hours`` weekly hours."""
    return dimension.where((F.col("is_open") == 1)
                           & (F.col("total_business_hours") >= F.lit(float(min_hours))))
