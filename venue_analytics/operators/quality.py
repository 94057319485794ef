"""Data-quality audits: key checks, orphans, duplicates and unreadable values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from venue_analytics.operators.business import attribute_entries, opening_hours


def comparable(df: DataFrame) -> list[Column]:
    """Columns in a form rows can be grouped by: maps become sorted entry arrays."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, MapType):
            c = F.array_sort(F.map_entries(c))
        cols.append(c.alias(field.name))
    return cols


def key_audit(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: total rows, NULL keys, distinct keys, keys in several rows, repeated rows.

    ``repeated_rows`` is the row count minus the number of distinct whole rows
    (NULLs equal; maps equal when their entries are).
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    keys = per_key.agg(
        F.sum("_n").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count(key).alias("distinct_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.lit(1))).alias("repeated_keys"))
    distinct_rows = (df.select(comparable(df)).groupBy(*df.columns).count()
                     .agg(F.count(F.lit(1)))).scalar()
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("long")
    return keys.select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        total.alias("total_rows"),
        F.col("null_keys").cast("long"), F.col("distinct_keys").cast("long"),
        F.col("repeated_keys").cast("long"),
        (total - distinct_rows).cast("long").alias("repeated_rows"))


def orphan_reviews(review: DataFrame, business: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Review rows whose business or author is absent from the exports (repeats kept)."""
    listed = (business.where(F.col("business_id").isNotNull())
              .select("business_id").distinct().withColumn("_listed", F.lit(True)))
    members = reviewer.select("user_id").distinct().withColumn("_member", F.lit(True))
    flagged = (review.select("review_id", "user_id", "business_id")
               .join(listed, "business_id", "left")
               .join(members, "user_id", "left")
               .select("review_id", "user_id", "business_id",
                       F.col("_listed").isNull().alias("missing_business"),
                       F.col("_member").isNull().alias("missing_user")))
    return flagged.where(F.col("missing_business") | F.col("missing_user"))


def duplicate_review_ids(review: DataFrame) -> DataFrame:
    """Review ids in more than one row, with copy count and whether all copies agree."""
    versions = review.groupBy(*review.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("review_id")
            .agg(F.sum("_n").cast("long").alias("copies"),
                 (F.count(F.lit(1)) == 1).alias("identical"))
            .where(F.col("copies") > 1))


def hours_parse_failures(business: DataFrame) -> DataFrame:
    """Opening-hours entries whose start or end cannot be read, with which side fails."""
    hours = opening_hours(business)
    problem = (F.when(F.col("start_time").isNull() & F.col("end_time").isNull(), F.lit("both"))
               .when(F.col("start_time").isNull(), F.lit("start"))
               .otherwise(F.lit("end")))
    return (hours.where(F.col("start_time").isNull() | F.col("end_time").isNull())
            .select("business_id", "day", "raw_value", problem.alias("problem")))


def attribute_dict_parse_failures(business: DataFrame) -> DataFrame:
    """Attribute values that look like dict text but do not parse, or are cut short."""
    entries = attribute_entries(business)
    raw = F.col("raw_value")
    unparsed = raw.startswith("{") & raw.endswith("}") & F.col("flags").isNull()
    truncated = raw.startswith("{") & ~raw.endswith("}")
    return entries.where(unparsed | truncated).select("business_id", "attribute_key", "raw_value")
