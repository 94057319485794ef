"""Packed lists: categories, elite years, friends and check-in times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_count(items: Column) -> Column:
    """Number of items of an array or map; 0 for NULL under either ANSI setting."""
    return F.when(items.isNull(), F.lit(0)).otherwise(F.size(items))


def category_list(categories: Column) -> Column:
    """Lower-case, then split on exactly ``', '``: no trimming or deduplication."""
    return F.split(F.lower(categories), ", ")


def category_set(categories: Column) -> Column:
    """Distinct trimmed, lower-cased category names, split on any comma.

    Tolerant of ``","`` joins and trailing separators; empty pieces dropped.
    """
    pieces = F.transform(F.split(categories, ","), lambda p: F.lower(F.trim(p)))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def elite_years(elite: Column) -> Column:
    """Split elite years on ``','`` after repairing a standalone ``20,20`` to ``2020``."""
    repaired = F.regexp_replace(elite, r"(?<![0-9])20,20(?![0-9])", "2020")
    return F.split(repaired, ",")


def friend_list(friends: Column) -> Column:
    """Friend ids split on ``', '``."""
    return F.split(friends, ", ")


def friend_count(friends: Column, ignore_placeholders: bool = False) -> Column:
    """Number of pieces of the friend list.

    By default ``'None'`` and ``''`` count one piece and NULL counts -1, the
    way the reports have always counted. With ``ignore_placeholders`` all three
    count zero.
    """
    pieces = F.size(friend_list(friends))
    if ignore_placeholders:
        placeholder = friends.isNull() | friends.isin("None", "")
        return F.when(placeholder, F.lit(0)).otherwise(pieces).cast("int")
    return F.when(friends.isNull(), F.lit(-1)).otherwise(pieces).cast("int")


def checkin_pieces(date: Column) -> Column:
    """Check-in times split on a comma followed by any whitespace."""
    return F.split(date, r",\s*")


def is_timestamp_text(text: Column) -> Column:
    """True when ``text`` is a valid ``yyyy-MM-dd HH:mm:ss`` time."""
    shaped = F.coalesce(F.regexp_like(text, F.lit(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")),
                        F.lit(False))
    parsed = text.try_cast("timestamp_ntz")
    return shaped & parsed.isNotNull()


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp without zone; NULL if invalid."""
    return F.when(is_timestamp_text(text), text.try_cast("timestamp_ntz"))
