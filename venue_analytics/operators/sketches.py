"""Approximate summaries: distinct counts, quantiles, heavy hitters and sampling."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from venue_analytics.operators.reviews import distinct_reviews
from venue_analytics.session import checkpoint_root


def approx_distinct_per_key(df: DataFrame, key: str, value: str, alias: str,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``key`` (relative error ``rsd``)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(alias))


def approx_table_profile(business: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and estimated distinct non-NULL listing ids, in one pass."""
    return business.agg(F.count(F.lit(1)).alias("total_rows"),
                        F.approx_count_distinct("business_id", rsd)
                        .alias("approx_distinct_business_ids"))


def star_quantiles_by_city(business: DataFrame, review: DataFrame,
                           probabilities: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of distinct reviews' stars per listing city.

    Reviews are first counted per (business, stars), so the busiest business is
    one row per star value before the join to its city. The quantiles then come
    from the per-city histogram of star values: the value at rank ceil(p * n)
    is found with a running total over the city's (few) distinct star values,
    which is exact whatever the skew.
    """
    cities = (business.where(F.col("business_id").isNotNull()).groupBy("business_id")
              .agg(F.min(F.lower(F.trim("city"))).alias("city")))
    per_business = (distinct_reviews(review, "business_id", "stars")
                    .where(F.col("stars").isNotNull())
                    .groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("_n")))
    histogram = (per_business.join(cities, "business_id", "inner")
                 .groupBy("city", "stars").agg(F.sum("_n").alias("_n")))
    by_city = Window.partitionBy("city")
    running = Window.partitionBy("city").orderBy("stars").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (histogram.withColumn("_total", F.sum("_n").over(by_city))
              .withColumn("_upto", F.sum("_n").over(running)))
    p50, p90 = probabilities
    reach = lambda p: F.min(F.when(F.col("_upto") >= F.ceil(F.col("_total") * p), F.col("stars")))
    return (ranked.groupBy("city")
            .agg(F.first("_total").cast("long").alias("reviews"), reach(p50).alias("p50"),
                 reach(p90).alias("p90")))


_SUMMARY = StructType([StructField("key", StringType()), StructField("count", LongType()),
                       StructField("rows", LongType()), StructField("total", BooleanType())])


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary with at most ``counters`` keys.

    Each kept count underestimates the key's true count in the partition by
    at most rows / (counters + 1). The partition's row count travels in the
    ``rows`` column of every output row and marks one of them as ``total``.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table: dict = {}
        rows = 0
        for batch in batches:
            rows += len(batch)
            for key, n in batch["key"].value_counts(dropna=False).items():
                table[key] = table.get(key, 0) + int(n)
            if len(table) > counters:
                # Decrement every counter by the (counters + 1)-th largest count.
                cut = sorted(table.values(), reverse=True)[counters]
                table = {k: v - cut for k, v in table.items() if v > cut}
        out = pd.DataFrame({"key": list(table.keys()) + [None],
                            "count": list(table.values()) + [0]})
        out["rows"] = rows
        out["total"] = [False] * len(table) + [True]
        yield out

    return summarise


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Keys holding at least ``share`` of all rows, in one pass with bounded memory.

    Every partition keeps a Misra-Gries summary of ``ceil(1 / error)``
    counters; summaries merge by adding counts, so each merged estimate is at
    most ``error * n`` below the true count. Keys whose estimate reaches
    ``(share - error) * n`` are reported: all keys with ``share`` or more are
    found and none below ``share - error`` is. NULL keys are never reported.
    """
    counters = int(1 / error) + 1
    summaries = (df.select(F.col(key).cast("string").alias("key"))
                 .mapInPandas(_misra_gries(counters), _SUMMARY))
    # Both sums below read the stored summaries, so the rows are read once.
    checkpoint_root(df.sparkSession)
    summaries = summaries.checkpoint()
    merged = summaries.groupBy("key").agg(F.sum("count").alias("rows"))
    total = summaries.where("total").agg(F.sum("rows")).scalar()
    return (merged.where(F.col("key").isNotNull()
                         & (F.col("rows") >= F.lit(share - error) * total))
            .select(F.col("key").alias(key), F.col("rows").cast("long"),
                    (F.col("rows") / total).alias("share")))


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by seed and key.

    The decision is a hash of (seed, key) mapped to [0, 1), so the same seed
    always draws the same rows, wherever and however often they are processed.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(unit < F.lit(fraction))
