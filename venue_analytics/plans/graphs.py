"""Graph measures over the friend graph and the author-business review graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venue_analytics.operators import graph as g
from venue_analytics.session import checkpoint_root
from venue_analytics.sources.exports import load_table


def _friend_graph(spark: SparkSession, root: str):
    checkpoint_root(spark)
    reviewer = load_table(spark, root, "reviewer").select("user_id", "friends")
    nodes = g.member_nodes(reviewer)
    edges = g.friend_edges(reviewer).checkpoint()
    return nodes, edges


def friend_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Members per friend count in the cleaned friend graph."""
    nodes, edges = _friend_graph(spark, root)
    return (g.degrees(nodes, edges).groupBy("degree")
            .agg(F.count(F.lit(1)).alias("members")))


def friend_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Each member's friend-graph component (least member id) and its size."""
    nodes, edges = _friend_graph(spark, root)
    labels = g.connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "component")
            .select(F.col("id").alias("user_id"), F.col("component").alias("component_id"), "size"))


def friend_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every member over the undirected friend graph."""
    nodes, edges = _friend_graph(spark, root)
    return g.pagerank(nodes, edges).select(F.col("id").alias("user_id"), "rank")


def friend_triangle_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per member: friends and friend triangles through it."""
    nodes, edges = _friend_graph(spark, root)
    return g.triangle_counts(nodes, edges).select(F.col("id").alias("user_id"), "degree",
                                                  "triangles")


def friend_suggestions(spark: SparkSession, root: str, k: int = 10,
                       hot_degree: int = g.HOT_KEY_ROWS) -> DataFrame:
    """Per member, up to ``k`` non-friends with the most friends in common."""
    nodes, edges = _friend_graph(spark, root)
    ranked = g.suggestions(nodes, edges, k, hot_degree)
    return ranked.select(F.col("id").alias("user_id"), "rank",
                         F.col("suggested").alias("suggested_id"), "mutual")


def friend_reach_two_hops(spark: SparkSession, root: str,
                          hot_degree: int = g.HOT_KEY_ROWS) -> DataFrame:
    """Per member: friends, and distinct members within two hops."""
    nodes, edges = _friend_graph(spark, root)
    return g.two_hop_reach(nodes, edges, hot_degree).select(F.col("id").alias("user_id"), "reach1",
                                                            "reach2")


def co_reviewed_business_pairs(spark: SparkSession, root: str, min_shared: int = 5) -> DataFrame:
    """Business pairs sharing at least ``min_shared`` authors, with Jaccard similarity."""
    review = load_table(spark, root, "review").select("user_id", "business_id")
    pairs = g.pair_overlap(review, "business_id", "user_id", min_shared)
    return pairs.select(F.col("a").alias("business_a"), F.col("b").alias("business_b"), "shared",
                        "jaccard")


def reviewer_business_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of the author-business review graph."""
    checkpoint_root(spark)
    review = load_table(spark, root, "review").select("user_id", "business_id")
    links = review.select(g.typed_node("user", "user_id").alias("u"),
                          g.typed_node("business", "business_id").alias("b")).distinct()
    edges = links.select(F.least("u", "b").alias("src"), F.greatest("u", "b").alias("dst"))
    nodes = (links.select(F.col("u").alias("id")).unionByName(links.select(F.col("b").alias("id")))
             .distinct())
    labels = g.connected_components(nodes, edges.checkpoint())
    kind = F.substring_index("id", ":", 1)
    return labels.select(kind.alias("node_type"),
                         F.expr("substring(id, length(substring_index(id, ':', 1)) + 2)")
                         .alias("node_id"),
                         F.col("component").alias("component_id"))
