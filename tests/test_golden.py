"""The hand-computed golden set, run with ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import golden
from venue_analytics.operators import business as biz
from venue_analytics.plans.reports import (top_checkin_businesses, top_reviewed_businesses,
                                           top_users)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_dimension(spark, ansi):
    business, _, _, _ = golden.frames(spark)
    rows = {r["business_id"]: r for r in biz.business_dimension(business).collect()}
    assert set(rows) == {"b1", "b2", "b3", "b4", "b9"}
    assert rows["b1"]["total_business_hours"] == 40.0
    assert rows["b1"]["overall_attributes"] == ["parking:street,lot", "wifi"]
    assert rows["b1"]["categories"] == ["food", "coffee & tea"]
    assert rows["b2"]["total_business_hours"] == 40.0
    assert rows["b2"]["overall_attributes"] == ["alcohol"]
    assert rows["b3"]["total_business_hours"] == 0.0
    assert rows["b3"]["overall_attributes"] == ["parking"]
    assert rows["b4"]["total_business_hours"] == 48.75
    assert rows["b4"]["overall_attributes"] == ["noise"]
    assert rows["b9"]["total_business_hours"] is None
    assert rows["b9"]["overall_attributes"] == ["takeout"]


def test_repeated_listing_pools_labels_and_hours(spark, ansi):
    business = spark.createDataFrame(golden.BUSINESS_ROWS + golden.BUSINESS_ROWS[:1],
                                     golden.BUSINESS)
    b1 = biz.business_dimension(business).where("business_id = 'b1'").collect()
    assert len(b1) == 2
    for row in b1:
        assert row["total_business_hours"] == 80.0
        assert row["overall_attributes"] == ["parking:street,lot", "parking:street,lot",
                                             "wifi", "wifi"]


def test_rejects_partition_the_raw_rows(spark, ansi):
    business, _, _, _ = golden.frames(spark)
    kept, rejected = biz.business_rejects(business)
    reasons = {r["business_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {"b5": "no_attributes", "b6": "null_categories", "b7": "no_hours",
                       "b8": "no_attributes", None: "null_id"}
    assert kept.count() + rejected.count() == business.count()


def test_top_users(spark, ansi):
    _, _, review, reviewer = golden.frames(spark)
    got = [(r["user_id"], r["friends_number"], r["total_rate_value_sent"],
            r["total_compliment_received"], r["total_review_counts"],
            r["total_rate_value_received"]) for r in top_users(reviewer, review).collect()]
    assert got == [("u1", 3, 6, 11, 2, 13.0), ("u2", 1, 0, 0, 3, 9.0),
                   ("u3", -1, None, 0, 1, None)]


def test_top_users_ignoring_placeholders(spark, ansi):
    _, _, review, reviewer = golden.frames(spark)
    got = [(r["user_id"], r["friends_number"])
           for r in top_users(reviewer, review, ignore_placeholders=True).collect()]
    assert got == [("u1", 3), ("u2", 0), ("u3", 0)]


def test_top_checkins(spark, ansi):
    business, checkin, _, _ = golden.frames(spark)
    got = [(r["business_id"], r["total_business_hours"], r["check_in_count"],
            r["latest_checkout"], r["first_checkout"])
           for r in top_checkin_businesses(biz.business_dimension(business), checkin).collect()]
    assert got == [("b1", 40.0, 3, "2021-03-04 12:30:00", "2019-05-01 08:00:00"),
                   ("b2", 40.0, 1, "2020-06-01 23:00:00", "2020-06-01 23:00:00")]


def test_top_checkins_wrapping_midnight(spark, ansi):
    business, checkin, _, _ = golden.frames(spark)
    dimension = biz.business_dimension(business, wrap_midnight=True)
    got = [(r["business_id"], r["total_business_hours"])
           for r in top_checkin_businesses(dimension, checkin).collect()]
    assert got == [("b1", 40.0), ("b3", 168.0)]


def test_top_reviewed(spark, ansi):
    business, _, review, _ = golden.frames(spark)
    got = [(r["business_id"], r["total_business_hours"], r["total_users_reviewed"],
            r["total_rate_value_received"])
           for r in top_reviewed_businesses(biz.business_dimension(business), review).collect()]
    assert got == [("b1", 40.0, 2, 13.0), ("b4", 48.75, 1, 8.0), ("b9", None, 1, None)]


def test_profile_counts(spark, ansi):
    business, _, _, _ = golden.frames(spark)
    row = business.agg(F.count(F.lit(1)), F.count_distinct("business_id")).first()
    assert tuple(row) == (10, 9)
