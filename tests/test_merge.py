"""Keyed merges: order-independent upserts, resumable totals, current listings."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from venue_analytics.operators.merge import (IncrementalReviewTotals, current_listings,
                                             upsert_by_key)
from venue_analytics.operators.reviews import business_review_totals
from venue_analytics.sources.exports import load_table


def test_upsert_is_order_independent_and_idempotent(spark, sf001):
    reviews = load_table(spark, sf001, "review").withColumn("day", F.substring("date", 1, 10))
    forward = upsert_by_key(None, reviews.withColumn("o", F.xxhash64("day")).drop("day"),
                            "review_id", "o")
    backward = upsert_by_key(None, reviews.withColumn("o", -F.xxhash64("day")).drop("day"),
                             "review_id", "o")
    again = upsert_by_key(forward, reviews.where("day < '2012'").withColumn("o", F.lit(1))
                          .drop("day"), "review_id", "o")
    expected = spark_rows(load_table(spark, sf001, "review").distinct())
    for result in (forward, backward, again):
        ok, why = same_rows(spark_rows(result), expected)
        assert ok, why


def test_upsert_compares_the_order_in_its_own_type(spark):
    days = spark.createDataFrame([("a", 1, "2021-02-01"), ("a", 2, "2021-10-01")],
                                 "id string, v int, day string")
    large = spark.createDataFrame([("a", 1, 2 ** 62), ("a", 2, 2 ** 62 + 1)],
                                  "id string, v int, day bigint")
    current = spark.createDataFrame([("a", 0), ("b", 0)], "id string, v int")
    for batches in (days, large):
        rows = upsert_by_key(current, batches, "id", "day").collect()
        assert sorted(map(tuple, rows)) == [("a", 2), ("b", 0)]


def test_upsert_replaces_by_key(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batches = spark.createDataFrame([("a", 10, 2), ("c", 3, 1), ("a", 5, 1)],
                                    "k string, v int, o int")
    got = sorted(tuple(r) for r in upsert_by_key(current, batches, "k", "o").collect())
    assert got == [("a", 10), ("b", 2), ("c", 3)]


def test_upsert_moves_only_rows_of_changed_keys(spark):
    current = spark.createDataFrame([("a", None, "x"), ("b", "y", None), (None, "z", "z"), ("d", "d", "d")],
                                    "k string, v string, w string")
    batches = spark.createDataFrame([("a", "x", None, 1), ("b", "y", None, 1), (None, "z", "z", 1)],
                                    "k string, v string, w string, o int")
    merged = upsert_by_key(current, batches, "k", "o")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
    assert {tuple(r) for r in merged.collect()} == {
        ("a", "x", None), ("b", "y", None), (None, "z", "z"), ("d", "d", "d")}
    assert merged.count() == 4


def test_incremental_totals_resume(spark, sf001):
    reviews = load_table(spark, sf001, "review").withColumn("day", F.substring("date", 1, 10))
    state = IncrementalReviewTotals(spark, tempfile.mkdtemp(prefix="va-inc-"))
    state.apply(reviews, "day", through="2010-12-31")
    assert state.last_applied() <= "2010-12-31"
    state.apply(reviews, "day", through="2015-12-31")
    state.apply(reviews, "day")
    state.apply(reviews, "day")
    want = business_review_totals(load_table(spark, sf001, "review"))
    ok, why = same_rows(spark_rows(state.totals()), spark_rows(want))
    assert ok, why


def test_current_listings(spark):
    rows = [("b1", 5, 0, 1), ("b1", 9, 0, 2), ("b1", 1, 1, 3), ("b2", 3, 0, 4), (None, 1, 0, 5)]
    df = spark.createDataFrame(rows, "business_id string, review_count int, export int, pos long")
    got = sorted(tuple(r) for r in current_listings(df, "export", "pos").collect())
    assert got == [("b1", 1), ("b2", 3)]
