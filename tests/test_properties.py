"""Property tests: opening-hours durations against integer arithmetic."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from venue_analytics.functions.clock import (clock_minutes, duration_minutes, range_end,
                                             range_start)

digits = st.text(alphabet="0123456789", min_size=0, max_size=3)
clock = st.one_of(st.builds(lambda h, m: f"{h}:{m}", digits, digits),
                  st.sampled_from(["", "closed", " 9:0", "9:0 ", "9:00:00", "24:0", "-1:0"]))
ranges = st.lists(st.builds(lambda a, b, sep: f"{a}{sep}{b}", clock, clock,
                            st.sampled_from(["-", "-", "-", " - ", ""])), min_size=1, max_size=60)


def _minutes(text):
    if text is None or text.count(":") != 1:
        return None
    h, m = text.split(":")
    if not (h.isdigit() and m.isdigit() and 1 <= len(h) <= 2 and 1 <= len(m) <= 2):
        return None
    if int(h) > 23 or int(m) > 59:
        return None
    return int(h) * 60 + int(m)


def _expected(value, wrap):
    pieces = value.split("-")
    start = _minutes(pieces[0])
    end = _minutes(pieces[1]) if len(pieces) > 1 else None
    if start is None or end is None:
        return None
    if not wrap:
        return abs(end - start)
    forward = (end - start) % 1440
    return forward or 1440


@settings(max_examples=15, deadline=None)
@given(ranges)
def test_durations_match_integer_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    start = clock_minutes(range_start(F.col("v")))
    end = clock_minutes(range_end(F.col("v")))
    rows = df.select(duration_minutes(start, end), duration_minutes(start, end, True)).collect()
    for value, row in zip(values, rows):
        assert row[0] == _expected(value, False), value
        assert row[1] == _expected(value, True), value
