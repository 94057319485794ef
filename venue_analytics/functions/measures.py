"""Vote and compliment totals, and the received rating value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from venue_analytics.sources.schemas import COMPLIMENT_COLUMNS


def votes_sent(useful: Column, funny: Column, cool: Column) -> Column:
    """``useful + funny + cool`` as a long; NULL if any is NULL."""
    return useful.cast("long") + funny.cast("long") + cool.cast("long")


def compliment_total(row_columns: list[str] | None = None) -> Column:
    """Sum of the eleven compliment counts as a long; NULL if any is NULL."""
    names = row_columns or COMPLIMENT_COLUMNS
    return reduce(lambda acc, c: acc + c, [F.col(n).cast("long") for n in names])


def rating_value_aggregates() -> list[Column]:
    """The four sums the rating value is built from, each skipping NULLs."""
    return [F.sum("cool").alias("_sum_cool"), F.sum("stars").alias("_sum_stars"),
            F.sum("useful").alias("_sum_useful"), F.sum("funny").alias("_sum_funny")]


def rating_value() -> Column:
    """``sum(cool) + sum(stars) + sum(useful) + sum(funny)``; NULL if any sum is NULL."""
    return (F.col("_sum_cool") + F.col("_sum_stars") + F.col("_sum_useful")
            + F.col("_sum_funny")).cast("double")
