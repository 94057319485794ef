"""Opening-hours text: ``H:m-H:m`` ranges, unpadded 24-hour clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK = r"^(\d{1,2}):(\d{1,2})\z"


def clock_minutes(text: Column) -> Column:
    """Minutes after midnight of an ``H:m`` string, or NULL.

    One or two digits each, hour 0-23 and minute 0-59, nothing else (no
    spaces, no seconds). Parsing with a regular expression keeps the rule
    exact and never throws, whatever the ANSI setting.
    """
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minute = F.substring_index(text, ":", -1).try_cast("int")
    valid = F.regexp_like(text, F.lit(_CLOCK)) & (hour <= 23) & (minute <= 59)
    return F.when(F.coalesce(valid, F.lit(False)), hour * 60 + minute)


def range_start(value: Column) -> Column:
    """Piece 0 of the value split on ``-``."""
    return F.get(F.split(value, "-"), 0)


def range_end(value: Column) -> Column:
    """Piece 1 of the value split on ``-``; NULL when there is none."""
    return F.get(F.split(value, "-"), 1)


def format_clock(minutes: Column) -> Column:
    """Render minutes after midnight as padded ``HH:mm``."""
    return F.when(minutes.isNotNull(), F.concat(
        F.lpad((minutes / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
        F.lpad((minutes % 60).cast("string"), 2, "0")))


def duration_minutes(start: Column, end: Column, wrap_midnight: bool = False) -> Column:
    """Whole minutes open between two clock readings.

    By default the absolute difference, with no wrap at midnight (so
    ``22:0-2:0`` counts 20 hours, as the daily reports always have). With
    ``wrap_midnight`` the range runs forward past midnight and a range whose
    start equals its end counts a full day.
    """
    if not wrap_midnight:
        return F.abs(end - start)
    forward = (end - start + 1440) % 1440
    return F.when(forward == 0, F.lit(1440)).otherwise(forward)


def minutes_to_hours(minutes: Column) -> Column:
    """Exact division of whole minutes into hours, as a double."""
    return minutes.cast("double") / F.lit(60.0).cast("double")
