"""Folding deliveries into the exports, erasing members, and authors who rate alike."""

from __future__ import annotations

from venue_analytics.operators.coordination import coordinated_groups
from venue_analytics.operators.history import activity_by_city_and_week
from venue_analytics.operators.upkeep import fold_deliveries, forget_members
from venue_analytics.plans.reports import top_businesses_by_reviews
from venue_analytics.sources.exports import load_table
from venue_analytics.sources.schemas import ACTIVITY, BUSINESS_DELIVERY, CHECKIN, REVIEWER


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _rating(i, user, business, date, stars=5.0, kind="review"):
    return (f"e{i}", 1, kind, business, user, stars, None, date)


def _listing(version, exported_at, **values):
    row = {"version": version, "exported_at": exported_at, "business_id": "b", **values}
    return tuple(row.get(name) for name in BUSINESS_DELIVERY.names)


def test_folded_exports_are_the_same_again_and_serve_the_reports(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    names = ("business", "review", "tip", "checkin", "business_delivery", "activity")
    tables = {name: load_table(spark, root, name) for name in names}
    first = {name: _rows(t) for name, t in fold_deliveries(tables, str(tmp_path)).items()}
    again = fold_deliveries(tables, str(tmp_path))
    for name, table in again.items():
        assert table.schema == tables[name].schema
        assert _rows(table) == first[name]
    assert again["checkin"].groupBy("business_id").count().where("count > 1").count() == 0
    events = tables["activity"].where("kind = 'tip'").select("event_id").distinct().count()
    assert again["tip"].count() == tables["tip"].count() + events
    assert top_businesses_by_reviews(spark, str(tmp_path)).count() == 20


def test_new_and_old_checkins_are_sorted_together(spark, data_dir, tmp_path):
    tables = {name: load_table(spark, f"{data_dir}/odd", name).limit(0)
              for name in ("business", "review", "tip", "business_delivery")}
    tables["checkin"] = spark.createDataFrame([("b", "3,  1, ,1"), ("b", "0"), ("c", None)], CHECKIN)
    tables["activity"] = spark.createDataFrame([_rating(1, None, "b", "2", None, "checkin")] * 2, ACTIVITY)
    assert _rows(fold_deliveries(tables, str(tmp_path))["checkin"]) == [("b", ", 0, 1, 1, 2, 3")]


def test_no_file_holds_a_forgotten_id(spark, tmp_path):
    def member(user, since, friends):
        return tuple({"user_id": user, "member_since": since, "friends": friends}.get(name)
                     for name in REVIEWER.names)

    members = spark.createDataFrame([
        member("old", "2010", "new"), member("new", "2020", "old, x, old, x"),
        member("back", "2010", "old"), member("none", None, None), member("gone", "2011", "")], REVIEWER)
    activity = spark.createDataFrame([_rating(1, "old", "b", "2012"), _rating(2, "back", "b", "2019-01-01"),
                                      _rating(3, None, "b", "2021"), _rating(4, "x", "b", "2001")], ACTIVITY)
    found = forget_members(members, {"activity": activity}, "2019-01-01", str(tmp_path))
    assert _rows(found) == [("back", "2019-01-01", "None", 1), ("new", "2020", "x, x", 2),
                            ("none", None, None, 0)]
    for path in tmp_path.glob("*.parquet"):
        values = {v for r in spark.read.parquet(str(path)).collect() for v in r}
        assert not values & {"old", "gone"}
    written = spark.read.parquet(f"{tmp_path}/activity.parquet")
    assert _rows(written.select("event_id", "user_id")) == [
        ("e1", None), ("e2", "back"), ("e3", None), ("e4", "x")]
    assert spark.read.parquet(f"{tmp_path}/reviewer.parquet").columns == members.columns


def test_authors_are_linked_by_two_businesses_within_three_days(spark):
    rows = [_rating(1, "u", "b", "2022-01-01 00:00:00"), _rating(2, "v", "b", "2022-01-04 00:00:00"),
            _rating(3, "u", "c", "2022-02-01 00:00:00"), _rating(4, "v", "c", "2022-01-31 00:00:00"),
            # One second too late, another rating, one business only, an impossible day.
            _rating(5, "w", "b", "2022-01-07 00:00:01"), _rating(6, "w", "c", "2022-02-01 00:00:00"),
            _rating(7, "x", "b", "2022-01-01 00:00:00", 4.0), _rating(8, "x", "c", "2022-02-01 00:00:00"),
            _rating(9, "y", "b", "2022-01-01 00:00:00"), _rating(10, "y", "b", "2022-01-02 00:00:00"),
            _rating(11, "z", "b", "2022-01-01 00:00:00"), _rating(12, "z", "c", "2022-02-30 00:00:00"),
            _rating(13, None, "c", "2022-02-01 00:00:00")]
    found = coordinated_groups(spark.createDataFrame(rows + rows[:3], ACTIVITY))
    assert _rows(found) == [("u", "u", 2, 1), ("v", "u", 2, 1)]


def test_activity_counts_where_the_listing_was_at_the_time(spark):
    deliveries = spark.createDataFrame([
        _listing(1, "2022-01-03 00:00:00", city=" Élan ", is_open=1),
        _listing(2, "2022-01-10 00:00:00", city="", is_open=0),
        _listing(3, "2022-01-10 00:00:00", city="Oslo", is_open=0)], BUSINESS_DELIVERY)
    rows = [_rating(1, "u", "b", "2022-01-09 23:59:59"), _rating(2, "u", "b", "2022-01-10 00:00:00"),
            _rating(3, None, "b", "2022-01-16 00:00:00", None, "checkin"),
            _rating(4, "u", "b", "2022-01-02 00:00:00"), _rating(5, "u", "a", "2022-01-12 00:00:00"),
            _rating(6, "u", "b", "2022-01-32 00:00:00")]
    found = activity_by_city_and_week(spark.createDataFrame(rows + rows[:1], ACTIVITY), deliveries)
    assert _rows(found) == [(None, "oslo", "2022-01-10", 1, 0, 1, 2),
                            (None, "élan", "2022-01-03", 1, 0, 0, 0)]
