"""Results keep every row at sizes with several partitions, and bad input has defined results."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from venue_analytics.functions.clock import clock_minutes
from venue_analytics.functions.lists import parse_timestamp
from venue_analytics.operators.graph import connected_components
from venue_analytics.operators.ranking import global_rank, rank_within_groups
from venue_analytics.operators.sketches import heavy_hitters
from venue_analytics.plans import reports
from venue_analytics.sources.exports import read_export


def test_global_rank_keeps_a_million_rows(spark):
    rows = (spark.range(1_000_000, numPartitions=12)
            .select(F.xxhash64("id").alias("score"), "id", F.concat(F.lit("x"), "id").alias("name"),
                    F.rand(3).alias("extra")))
    ranked = global_rank(rows, [F.col("score").desc(), F.col("id")])
    n, distinct, low, high = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"),
                                        F.max("rank")).first()
    assert (n, distinct, low, high) == (1_000_000, 1_000_000, 1, 1_000_000)


def test_rank_within_groups_keeps_every_row(spark):
    rows = spark.range(200_000, numPartitions=9).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("o"), F.rand(1).alias("extra"))
    ranked = rank_within_groups(rows, "g", "o")
    per_group = ranked.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("pos").alias("d"),
                                        F.max("pos").alias("m")).collect()
    assert sum(r["n"] for r in per_group) == 200_000
    assert all(r["n"] == r["d"] == r["m"] for r in per_group)


def test_unsettled_components_fail(spark):
    edges = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    with pytest.raises(RuntimeError):
        connected_components(spark.range(41), edges, max_rounds=1)


def test_json_lines_do_not_depend_on_the_columns_read(spark, tmp_path):
    # Lines made up for the test: blank, malformed and with a value of the wrong type.
    lines = [json.dumps({"review_id": "r1", "stars": 4}), "", "{broken",
             json.dumps({"review_id": "r2", "stars": "five"})]
    path = os.path.join(tmp_path, "review.json")
    with open(path, "w") as file:
        file.write("\n".join(lines) + "\n")
    whole = read_export(spark, path, "review")
    assert sorted(str(r["review_id"]) for r in whole.collect()) == ["None", "None", "None", "r1"]
    assert sorted(str(r[0]) for r in whole.select("review_id").collect()) == \
        ["None", "None", "None", "r1"]


def test_join_date_under_either_name(spark, tmp_path):
    path = os.path.join(tmp_path, "user.json")
    with open(path, "w") as file:
        file.write(json.dumps({"user_id": "a", "yelping_since": "2010-01-02 03:04:05"}) + "\n"
                   + json.dumps({"user_id": "b", "member_since": "2011-01-02 03:04:05"}) + "\n")
    found = {r["user_id"]: r["member_since"] for r in read_export(spark, path, "reviewer").collect()}
    assert found == {"a": "2010-01-02 03:04:05", "b": "2011-01-02 03:04:05"}


def test_clock_and_times_take_nothing_else(spark):
    assert spark.createDataFrame([("17:0\n",)], "t string").select(clock_minutes(F.col("t"))) \
        .first()[0] is None
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hour = spark.createDataFrame([("2021-03-14 02:30:00",)], "t string") \
            .select(F.hour(parse_timestamp(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == 2


def test_heavy_hitters_with_null_keys(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 500, None).when(F.col("id") < 800, "hot")
                                    .otherwise(F.col("id").cast("string")).alias("k"))
    found = heavy_hitters(rows, "k", share=0.2).collect()
    assert [(r["k"], r["rows"]) for r in found] == [("hot", 300)]


def test_report_folder_is_written_and_overwritten(spark, sf001, tmp_path):
    for _ in range(2):
        report = reports.top_users_by_friends(spark, sf001, k=5, output_root=str(tmp_path))
        assert report.count() == 5
    folder = os.path.join(tmp_path, f"{reports.USER_REPORT}.csv")
    assert os.path.exists(os.path.join(folder, "_SUCCESS"))
