"""Published tables, and odd rows for histories, neighbours, words and friends."""

from __future__ import annotations

from datetime import datetime

from venue_analytics.operators.following import reviews_following_friends
from venue_analytics.operators.history import review_history_features
from venue_analytics.operators.places import nearest_competitors
from venue_analytics.operators.publish import publish
from venue_analytics.operators.words import distinctive_words
from venue_analytics.sources.schemas import BUSINESS, REVIEW, TIP


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _review(i, user, business, date, stars=4.0, text=""):
    return (f"r{i}", user, business, stars, 0, 0, 0, text, date)


def test_published_tables_are_typed_and_replaced(spark, tmp_path):
    good = ("u", "b", "fine", "2020-02-29 10:00:00", 1)
    bad = [("u", "b", "no such day", "2021-02-29 10:00:00", 1), (None, "b", "x", good[3], 0)]
    tips = spark.createDataFrame([good, good, *bad, bad[0]], TIP)
    for rows, counts in ((tips, ("tip", 5, 3, 1, 1)), (tips.limit(0), ("tip", 0, 0, 0, 0)),
                         (tips, ("tip", 5, 3, 1, 1))):
        assert tuple(publish(rows, "tip", str(tmp_path)).first()) == counts
        assert spark.read.parquet(f"{tmp_path}/clean/tip").count() == counts[4]
    clean = spark.read.parquet(f"{tmp_path}/clean/tip").first()
    assert clean["date"] == datetime(2020, 2, 29, 10)
    assert _rows(spark.read.parquet(f"{tmp_path}/rejected/tip")) == sorted([*bad, bad[0]], key=str)


def test_published_maps_are_equal_in_any_order(spark, tmp_path):
    def listing(*entries):
        return ("b", "n", "", "", None, "", None, None, 4.0, 1, 1, dict(entries), None, {})

    rows = [listing(("a", "1"), ("b", None)), listing(("b", None), ("a", "1")), listing(("a", "1"))]
    counts = publish(spark.createDataFrame(rows, BUSINESS), "business", str(tmp_path)).first()
    assert tuple(counts)[1:] == (3, 0, 1, 2)
    maps = [r.attributes for r in spark.read.parquet(f"{tmp_path}/clean/business").collect()]
    assert sorted(maps, key=len) == [{"a": "1"}, {"a": "1", "b": None}]


def test_reviews_of_one_date_do_not_see_each_other(spark):
    rows = [_review(1, "u", "b", "2020-01-01 10:00:00", None), _review(2, "u", "b", "2020-01-01 10:00:00"),
            _review(3, "u", "b", "2020-01-01 11:00:00", 2.0), _review(4, "v", "b", "2020-01-03 00:00:00"),
            _review(5, "u", "c", "2020-01-03 00:00:00")]
    assert _rows(review_history_features(spark.createDataFrame(rows + rows[:1], REVIEW))) == [
        ("r1", 0, None, 0, None, None), ("r2", 0, None, 0, None, None), ("r3", 2, 4.0, 2, 4.0, 0),
        ("r4", 3, 3.0, 0, None, None), ("r5", 0, None, 3, 3.0, 2)]


def test_neighbours_over_the_date_line_the_poles_and_far_away(spark):
    places = [("a", 0.0, 179.9999, "Food"), ("b", 0.0, -179.9999, "food,Bars"), ("c", 0.0, 179.0, "FOOD "),
              ("n", 90.0, 10.0, "x, y"), ("m", 89.9999, -170.0, "y,X"), ("s", -90.0, 0.0, "y"),
              ("t", 5.0, 5.0, "alone"), ("w", None, 5.0, "x"), ("v", 1.0, 5.0, None), ("u", 1.0, 5.0, " ,")]
    places = spark.createDataFrame(places, "business_id string, latitude float, longitude float, categories string")
    found = [(r.business_id, r.rank, r.competitor_id, r.shared_categories)
             for r in nearest_competitors(places, k=2).collect()]
    assert sorted(found) == [("a", 1, "b", 1), ("a", 2, "c", 1), ("b", 1, "a", 1), ("b", 2, "c", 1),
                             ("c", 1, "a", 1), ("c", 2, "b", 1), ("m", 1, "n", 2), ("m", 2, "s", 1),
                             ("n", 1, "m", 2), ("n", 2, "s", 1), ("s", 1, "m", 1), ("s", 2, "n", 1)]
    assert nearest_competitors(places.limit(0)).count() == 0


def test_words_of_all_businesses_are_left_out(spark):
    rows = [_review(1, "u", "b", "", text="The été, THE 2 Cafés!"), _review(2, "u", "b", "", text="été😀"),
            _review(3, "u", "c", "", text="the"), _review(4, "u", "d", "", text="The  x_y")]
    assert [r[:4] for r in _rows(distinctive_words(spark.createDataFrame(rows, REVIEW), k=2))] == [
        ("b", 1, "été", 2), ("b", 2, "cafés", 1), ("d", 1, "x", 1), ("d", 2, "y", 1)]


def test_words_of_busy_businesses_and_rare_words(spark):
    rows = [_review(i, "u", "b" if i % 3 else f"c{i % 5}", "", text=f"all w{'xyz'[i % 3]} v{'pqrst' [i % 5]}")
            for i in range(60)] + [_review(1, "u", "b", "", text="all wy vq")]
    review = spark.createDataFrame(rows, REVIEW)
    found = _rows(distinctive_words(review))
    assert [r[:4] for r in found[:3]] == [("b", 1, "wy", 20), ("b", 2, "wz", 20), ("b", 3, "vp", 8)]
    # Counted in pieces and with all words but the commonest taken as rare, it is the same.
    assert _rows(distinctive_words(review, busy_reviews=7, common_words=2)) == found


def test_following_counts_once_and_needs_an_earlier_date(spark):
    members = spark.createDataFrame([("u", "v, w, u, gone"), ("v", "None"), ("w", None), ("x", "")],
                                    "user_id string, friends string")
    rows = [_review(1, "v", "b", "1"), _review(2, "w", "b", "2"), _review(3, "u", "b", "2"),
            _review(4, "u", "b", "1"), _review(5, "w", "b", "3"), _review(6, "gone", "b", "4"),
            _review(7, "x", "c", "5")]
    found = reviews_following_friends(spark.createDataFrame(rows, REVIEW), members)
    # r2 and r5 follow r4, r3 follows r1; r4 has the same date as r1.
    assert _rows(found) == [("b", 6, 3, 0.5), ("c", 1, 0, 0.0)]
