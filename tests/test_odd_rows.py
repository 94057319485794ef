"""Analytic operators on small made-up rows with NULLs, empties and repeats, ANSI on."""

from __future__ import annotations

from venue_analytics.operators import analytics as a
from venue_analytics.operators import checkins as c
from venue_analytics.operators import quality as q
from venue_analytics.sources.schemas import BUSINESS, CHECKIN, REVIEW, TIP


def _business(spark):
    rows = [("b1", "n", "a", "  Town ", None, "p", 1.0, 2.0, 3.5, 1, 1, None, "Food,  Bars, ", None),
            ("b1", "n", "a", "town", None, "p", 1.0, 2.0, 4.0, 1, 0, {}, "food", {}),
            (None, "n", "a", "x", "S", "p", None, None, 2.0, 1, 1, None, "Food", None)]
    return spark.createDataFrame(rows, BUSINESS)


def _reviews(spark):
    rows = [("r1", "u1", "b1", None, 1, None, 0, "t", "2020-01-01 00:00:00"),
            ("r1", "u1", "b1", None, 1, None, 0, "t", "2020-01-01 00:00:00"),
            ("r2", "u2", "b9", 5.0, 0, 0, 0, "", "2020-03-05 00:00:00")]
    return spark.createDataFrame(rows, REVIEW)


def test_null_stars_give_null_means(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    business, reviews = _business(spark), _reviews(spark)
    assert sorted(tuple(r) for r in a.category_rating_summary(business, reviews).collect()) == \
        [("bars", 1, None), ("food", 1, None)]
    trend = {r["business_id"]: r for r in a.business_monthly_rating_trend(reviews).collect()}
    assert trend["b1"]["mean_stars"] is None and trend["b1"]["reviews"] == 1
    assert a.business_rating_gap(business, reviews).count() == 0


def test_city_and_categories_normalised(spark):
    business, reviews = _business(spark), _reviews(spark)
    cities = a.businesses_by_city(business).collect()
    assert [(r["state"], r["city"], r["businesses"]) for r in cities] == [(None, "town", 1)]
    cats = sorted(tuple(r) for r in a.category_business_counts(business, reviews).collect())
    assert cats == [("bars", 1, 2), ("food", 1, 2)]


def test_checkins_with_empty_and_null_lists(spark):
    rows = [("b1", ""), ("b1", None), ("b2", "2020-01-01 00:00:00,  2019-01-01 00:00:00, x"),
            ("b3", None)]
    checkin = spark.createDataFrame(rows, CHECKIN)
    stats = sorted(tuple(r) for r in c.checkin_stats(checkin).collect())
    assert stats == [("b1", 1, "", ""), ("b2", 3, "x", "2019-01-01 00:00:00")]
    bad = sorted(tuple(r) for r in c.checkin_time_parse_failures(checkin).collect())
    assert bad == [("b1", 1, 1), ("b2", 1, 3)]


def test_engagement_counts_zero_not_null(spark):
    tips = spark.createDataFrame([("u1", "b7", None, "2020-01-01 00:00:00", 0)] * 2, TIP)
    checkin = spark.createDataFrame([("b8", None)], CHECKIN)
    got = {r["business_id"]: tuple(r)[1:] for r in a.business_engagement_summary(
        _business(spark), _reviews(spark), tips, checkin).collect()}
    assert got == {"b1": (True, 1, 0, 0), "b9": (False, 1, 0, 0), "b7": (False, 0, 2, 0),
                   "b8": (False, 0, 0, 0)}


def test_duplicate_ids_and_key_audit(spark):
    reviews = _reviews(spark)
    assert [tuple(r) for r in q.duplicate_review_ids(reviews).collect()] == [("r1", 2, True)]
    audit = q.key_audit(_business(spark), "business", "business_id").first()
    assert tuple(audit)[2:] == (3, 1, 1, 1, 0)
