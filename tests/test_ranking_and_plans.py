"""Ranking operators against brute force, and the shape of the report plans."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from venue_analytics.operators.ranking import global_rank, top_k_per_group
from venue_analytics.plans.job import build_reports
from venue_analytics.plans import reports


def test_global_rank_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(f"k{i:05d}", rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, n int").repartition(7)
    got = [tuple(r) for r in global_rank(df, [F.col("n").desc(), F.col("key").asc()]).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(k, n, i + 1) for i, (k, n) in enumerate(expected)]


def test_salted_top_k_per_group_is_exact(spark):
    rng = random.Random(9)
    # One group holds most rows, as a skewed key would.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 20)}", f"id{i}", rng.randint(0, 30))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, id string, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    plain = top_k_per_group(df, ["g"], order, 5).collect()
    salted = top_k_per_group(df, ["g"], order, 5, salt_column="id", salt_buckets=16).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, salted))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_take_top_k_without_python(spark, sf001):
    for report in build_reports(spark, sf001).values():
        plan = _plan(report)
        assert "TakeOrderedAndProject" in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_reports_skip_label_parsing_and_prune_columns(spark, sf001):
    plan = _plan(reports.top_businesses_by_checkins(spark, sf001))
    assert "from_json" not in plan
    schemas = [part.split("ReadSchema: ")[1].split(",", 0)[0] for part in plan.split("\n")
               if "ReadSchema: " in part]
    assert schemas and all("latitude" not in s and "postal_code" not in s for s in schemas)


def test_business_dimension_shuffles_once(spark, sf001):
    plan = _plan(reports.business_dimension(spark, sf001))
    assert plan.count("Exchange hashpartitioning") <= 1
    assert plan.count("FileScan parquet") == 1


def test_rank_within_groups(spark):
    from venue_analytics.operators.ranking import rank_within_groups
    rng = random.Random(3)
    rows = [("hot" if i % 3 else f"g{i % 7}", f"v{i:05d}") for i in range(2000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v string").repartition(5)
    got = sorted(tuple(r) for r in rank_within_groups(df, "g", "v").collect())
    expected = []
    for g in sorted({r[0] for r in rows}):
        for i, v in enumerate(sorted(r[1] for r in rows if r[0] == g)):
            expected.append((g, v, i + 1))
    assert got == sorted(expected)


def test_pagerank_round_shuffles_only_messages(spark, sf001):
    from venue_analytics.operators import graph as g
    from venue_analytics.sources.exports import load_table
    reviewer = load_table(spark, sf001, "reviewer")
    nodes, edges = g.member_nodes(reviewer), g.friend_edges(reviewer)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made = []
    arcs = g.both_directions(edges).select(F.col("node").alias("id"), "nbr", F.lit(0.5).alias("w"))
    links = g._bucketed_by_id(arcs, "links", buckets, made)
    ranks = g._bucketed_by_id(nodes.select("id", F.lit(0.1).alias("rank"), F.lit(0.0).alias("prev")),
                              "ranks", buckets, made)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(g.pagerank_round(links, ranks, 500, 0.85))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for name in made:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(nbr" in plan


def test_checkin_stats_summarise_lists_before_the_shuffle(spark, sf001):
    plan = _plan(reports.checkin_stats(spark, sf001))
    assert "Generate" not in plan and "explode" not in plan


def test_distinct_review_counts_spread_a_busy_business(spark, sf001):
    plan = _plan(reports.business_review_totals(spark, sf001))
    assert "hashpartitioning(business_id" in plan
    assert any("hashpartitioning(business_id" in line and "review_id" in line
               for line in plan.split("\n") if "Exchange" in line)


def _shuffles_above_pairs(df, made: str) -> int:
    """Shuffles between the result and the step that lists pairs in the column ``made``."""
    lines = _plan(df).split("\n")
    steps = [i for i, line in enumerate(lines) if "Generate explode(" in line and f"[{made}#" in line]
    assert steps
    return sum("Exchange" in line for line in lines[:steps[0]])


def test_two_hop_pairs_are_counted_without_a_shuffle(spark):
    from venue_analytics.operators import graph as g
    nodes = spark.range(40).select(F.col("id").cast("int").alias("id"))
    edges = nodes.where("id > 0").select(F.lit(0).alias("src"), F.col("id").alias("dst"))
    near = g._HotSplit(nodes, edges, 100).near
    assert _shuffles_above_pairs(near, "v") == 0
    # Each of the 39 others reaches 38 by the first node, besides the 78 edge ends.
    assert near.count() == 39 * 38 + 78


def _shuffles_before_count(df, keys: str, made: str) -> int:
    """Shuffles between the step that lists pairs in the column ``made`` and their count by ``keys``."""
    lines = _plan(df).split("\n")
    listed = next(i for i, line in enumerate(lines)
                  if "Generate explode(" in line and f"[{made}#" in line)
    counted = max(i for i, line in enumerate(lines[:listed])
                  if re.search(rf"keys=\[{keys}\], functions=\[count\(1\)\]", line))
    return sum("Exchange" in line for line in lines[counted:listed])


def test_reach_is_counted_where_the_paths_arrive(spark):
    from venue_analytics.operators import graph as g
    nodes = spark.createDataFrame([(f"m{i}",) for i in range(6)], "id string")
    edges = spark.createDataFrame([("m0", "m1"), ("m1", "m2"), ("m2", "m3"), ("m3", "m4")],
                                  "src string, dst string")
    reach = g.two_hop_reach(nodes, edges)
    assert _shuffles_before_count(reach, r"u#\d+", "v") == 0
    assert sorted(map(tuple, reach.collect())) == [
        ("m0", 1, 2), ("m1", 2, 3), ("m2", 2, 4), ("m3", 2, 3), ("m4", 1, 2), ("m5", 0, 0)]


def test_reach_lists_no_popular_neighbourhood_for_each_member(spark):
    from venue_analytics.operators import graph as g
    nodes = spark.range(43).select(F.col("id").cast("int").alias("id"))
    # 0 and 1 are friends of all from 3 on, 2 of the last three; 3 and 4 are friends.
    edges = (nodes.where("id > 2").select(F.explode(F.array(F.lit(0), F.lit(1))).alias("src"),
                                          F.col("id").alias("dst"))
             .union(nodes.where("id > 39").select(F.lit(2), "id"))
             .union(spark.createDataFrame([(3, 4)], "src int, dst int")))
    reach = g.two_hop_reach(nodes, edges, hot_degree=5)
    assert not re.search(r"explode\(hu#", _plan(reach))
    assert {tuple(r) for r in reach.where("id < 5").collect()} == {
        (0, 40, 42), (1, 40, 42), (2, 3, 5), (3, 3, 41), (4, 3, 41)}


def test_shared_authors_are_counted_where_the_pairs_arrive(spark):
    from venue_analytics.operators import graph as g
    rows = [(f"b{b}", f"u{u}") for b in range(4) for u in range(b, 6)]
    pairs = g.pair_overlap(spark.createDataFrame(rows, "b string, u string"), "b", "u", 4)
    assert _shuffles_before_count(pairs, r"x#\d+, y#\d+", "y") == 0
    assert sorted(map(tuple, pairs.collect())) == [("b0", "b1", 5, 5 / 6), ("b0", "b2", 4, 4 / 6),
                                                   ("b1", "b2", 4, 4 / 5)]
