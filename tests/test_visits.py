"""The check-in visit stream against visits computed from all check-ins at once."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from venue_analytics.sources.exports import load_table
from venue_analytics.sources.schemas import ACTIVITY
from venue_analytics.streaming.visits import run_checkin_visits

FORMAT = "%Y-%m-%d %H:%M:%S"


def expected(deliveries):
    """Visits of all check-ins that aren't late, and how many times were too late."""
    latest, kept, late = datetime.min + timedelta(days=30), {}, 0
    for rows in deliveries:
        for business, time in rows:
            if time < latest - timedelta(days=14):
                late += 1
            else:
                kept.setdefault(business, set()).add(time)
        latest = max([latest, *(t for _, t in rows)])
    visits = []
    for business, times in kept.items():
        start = last = None
        for time in sorted(times):
            if last is None or time - last > timedelta(hours=1):
                start, n = time, 0
                visits.append(None)
            last, n = time, n + 1
            visits[-1] = (business, start.strftime(FORMAT), last.strftime(FORMAT), n)
    return sorted(visits), late


def land(spark, rows, folder):
    """One file for a delivery, as it would arrive."""
    spark.createDataFrame(rows, ACTIVITY).coalesce(1).write.mode("append").parquet(folder)


def rows_of(delivery, checkins):
    return [("e", delivery, "checkin", b, None, None, None, t) for b, t in checkins]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_merges_across_deliveries_and_restarts(spark, tmp_path, zone):
    places = [str(tmp_path / name) for name in ("landing", "out", "checkpoint")]
    hour = timedelta(hours=1)
    # The second of two hours that New York's clocks skip.
    base = datetime(2022, 3, 13, 2, 30)
    deliveries = [
        [("a", base), ("a", base), ("a", base + 2 * hour), ("b", base)],
        [("a", base + hour), ("b", base + hour + timedelta(seconds=1)), ("c", base + 24 * 60 * hour)],
        [("c", base + 24 * 60 * hour), ("b", base + 24 * 58 * hour)],
        [("a", base + 3 * hour), ("d", base), ("b", base + 24 * 58 * hour + hour)],
    ]
    want, late = expected(deliveries)
    assert late == 2
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for number, checkins in enumerate(deliveries, 1):
            others = [("r", number, "review", "a", "u", 5.0, "t", "2023-01-01 00:00:00"),
                      ("x", number, "checkin", "a", None, None, None, "not a time")]
            land(spark, others + rows_of(number, [(b, t.strftime(FORMAT)) for b, t in checkins]), places[0])
            if number != 2:  # the second and third delivery are taken in by one run
                found = run_checkin_visits(spark, *places)
        assert sorted(tuple(r) for r in found.collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_deliveries_of_half_a_year(spark, data_dir, tmp_path):
    """Check-ins between 14 and 22 days late may count or not, so they are left out here."""
    checkins = (load_table(spark, f"{data_dir}/sf0.01", "activity").where("kind = 'checkin'")
                .select("delivery", "business_id", "date").collect())
    deliveries, latest = [], datetime(2000, 1, 1)
    for number in sorted({r.delivery for r in checkins}):
        rows = [(r.business_id, datetime.strptime(r.date, FORMAT)) for r in checkins
                if r.delivery == number]
        rows = [(b, t) for b, t in rows if not 14 <= (latest - t).total_seconds() / 86400 <= 30]
        latest = max([latest, *(t for _, t in rows)])
        deliveries.append(rows)
    want, late = expected(deliveries)
    assert late > 0
    places = [str(tmp_path / name) for name in ("landing", "out", "checkpoint")]
    for number, rows in enumerate(deliveries, 1):
        land(spark, rows_of(number, [(b, t.strftime(FORMAT)) for b, t in rows]), places[0])
    found = run_checkin_visits(spark, *places)
    assert sorted(tuple(r) for r in found.collect()) == want


def test_state_is_kept_in_few_partitions(spark, tmp_path):
    """Every micro-batch commits each of them, so they don't follow the size of large shuffles."""
    places = [str(tmp_path / name) for name in ("landing", "out", "checkpoint")]
    land(spark, rows_of(1, [("a", "2022-03-01 10:00:00")]), places[0])
    few = max(16, 2 * spark.sparkContext.defaultParallelism)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * few)
    try:
        found = run_checkin_visits(spark, *places)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * few)
        assert [tuple(r) for r in found.collect()] == [("a", "2022-03-01 10:00:00", "2022-03-01 10:00:00", 1)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    held = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(held) == few
