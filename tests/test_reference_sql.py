"""Each query with reference SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import duckdb_rows, same_rows, spark_rows
from venue_analytics.catalog import QUERIES
from venue_analytics.plans import reference_sql, reference_sql_names

# Queries whose output order is part of the result.
ORDERED = {"top_users_by_friends", "top_users_by_friends_ignoring_placeholders",
           "top_businesses_by_checkins", "top_businesses_by_checkins_wrapped_hours",
           "top_businesses_by_reviews", "checkin_leaderboard", "most_useful_reviews",
           "write_report_csv"}


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    df = QUERIES[name](spark, root)
    names, expected = duckdb_rows(root, reference_sql(name))
    assert df.columns == names
    ok, why = same_rows(spark_rows(df), expected, ordered=name in ORDERED)
    assert ok, why
