"""Friend and review graphs as edge tables, and iterative graph measures on them.

Graphs are plain DataFrames: an undirected edge table ``(src, dst)`` with
``src < dst`` and a node table ``(id)``. Iterative algorithms materialise each
round with ``DataFrame.checkpoint`` into the session's checkpoint folder, which
cuts the lineage and lets a lost executor's work be recovered from the last
round rather than from the start.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venue_analytics.functions.lists import friend_list
from venue_analytics.operators.ranking import (global_rank, rank_within_groups,
                                               top_k_per_group)
from venue_analytics.session import checkpoint_root

# Per-key rows above which a join key is split over several tasks.
HOT_KEY_ROWS = 2000
# Pairs that one task counts in memory.
PAIRS_PER_TASK = 1 << 20


def friend_edges(reviewer: DataFrame) -> DataFrame:
    """Undirected friend edges between members, each once as ``(src, dst)`` with src < dst.

    Pieces ``'None'`` and ``''``, self-references and ids absent from the
    member export are dropped; an edge listed by both ends counts once.
    """
    members = reviewer.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("b"))
    listed = (reviewer.where(F.col("user_id").isNotNull())
              .select(F.col("user_id").alias("a"), F.explode(friend_list(F.col("friends"))).alias("b"))
              .where((F.col("a") != F.col("b")) & ~F.col("b").isin("None", "")))
    known = listed.join(members, "b", "left_semi")
    return (known.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct())


def member_nodes(reviewer: DataFrame) -> DataFrame:
    return reviewer.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """``(node, nbr)`` for every edge in both directions."""
    return (edges.select(F.col("src").alias("node"), F.col("dst").alias("nbr"))
            .unionByName(edges.select(F.col("dst").alias("node"), F.col("src").alias("nbr"))))


def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, degree)`` for every node, 0 for nodes without edges."""
    counted = both_directions(edges).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    return (nodes.join(counted.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree")))


def _bucketed_by_id(df: DataFrame, label: str, buckets: int, made: list[str]) -> DataFrame:
    """Write ``df`` as a table bucketed by ``id`` below the checkpoint root and read it back.

    Joins between tables bucketed the same way, and with shuffles into the same
    number of partitions, need no exchange, so a table written once is never
    shuffled again. The table's name is added to ``made`` for the caller to drop.
    """
    spark = df.sparkSession
    name = f"venue_{label}_{uuid.uuid4().hex[:12]}"
    (df.write.bucketBy(buckets, "id").sortBy("id").format("parquet")
     .option("path", f"{checkpoint_root(spark)}/{name}").saveAsTable(name))
    made.append(name)
    return spark.table(name)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component)``: the least node id of each node's connected component.

    Each round every node takes the least label among itself and its
    neighbours, then jumps to its label's own label (pointer jumping), which
    shortens long chains quickly. Labels only decrease and stay inside the
    component; when a round changes nothing every component carries its least
    id. A run that does not settle within ``max_rounds`` fails. The edges (keyed by the neighbour whose label they carry) and each
    round's labels are tables bucketed by id below the checkpoint root, so a
    round shuffles only the label messages and the pointer jumps, and each
    round's table cuts the lineage.
    """
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made: list[str] = []
    arcs = _bucketed_by_id(both_directions(edges).select(F.col("nbr").alias("id"), "node"),
                           "arcs", buckets, made)
    labels = _bucketed_by_id(nodes.select("id", F.col("id").alias("label")), "labels", buckets,
                             made)
    try:
        for _ in range(max_rounds):
            seen = (arcs.join(labels.withColumnRenamed("label", "nl"), "id")
                    .groupBy("node").agg(F.min("nl").alias("nl")))
            stepped = (labels.join(seen.withColumnRenamed("node", "id"), "id", "left")
                       .select("id", F.least("label", F.coalesce("nl", "label")).alias("label")))
            parent = stepped.select(F.col("id").alias("label"), F.col("label").alias("grand"))
            jumped = _bucketed_by_id(
                stepped.join(parent, "label", "left")
                .select("id", F.least("label", F.coalesce("grand", "label")).alias("label"))
                # One task writes each bucket, so a round leaves a file per bucket.
                .repartition(buckets, "id"), "labels", buckets, made)
            changed = (jumped.join(labels.withColumnRenamed("label", "old"), "id")
                       .where(F.col("label") != F.col("old")).limit(1).count())
            labels = jumped
            if changed == 0:
                break
        else:
            raise RuntimeError(f"components not settled after {max_rounds} rounds")
        final = spark.read.parquet(f"{checkpoint_root(spark)}/{made[-1]}")
    finally:
        for name in made:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    return final.withColumnRenamed("label", "component")


def pagerank_round(links: DataFrame, ranks: DataFrame, n: int, damping: float,
                   stretch: float = 1.0) -> DataFrame:
    """One round: ``(id, rank, prev)`` from edges ``(id, nbr, w)`` and the last ``(id, rank, prev)``.

    The step from the values before the last ones to the new ones is taken ``stretch`` times.

    Over tables bucketed by ``id``, the only exchange is the shuffle of the
    summed messages by receiving node.
    """
    received = (links.join(ranks.select("id", "rank"), "id")
                .groupBy("nbr").agg(F.sum(F.col("rank") * F.col("w")).alias("_in")))
    return (ranks.join(received.withColumnRenamed("nbr", "id"), "id", "left")
            .select("id",
                    (F.lit(stretch) * (F.lit(1.0 / n) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)))
                     + F.lit(1.0 - stretch) * F.col("prev")).alias("rank"),
                    F.col("rank").alias("prev")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             max_rounds: int = 300, check_every: int = 5) -> DataFrame:
    """``(id, rank)``: stationary PageRank over the undirected edges followed both ways.

    Each node passes ``damping * rank / degree`` to every neighbour; nodes
    without neighbours spread their rank evenly over all nodes; ranks sum to
    one. The teleport and the spread of dangling rank add the same amount to
    every node, so the fixed point is proportional to that of
    ``s = 1/n + damping * M s`` (M the walk over edges only): rounds iterate
    that, needing no global sum per round, and the result is normalised once.
    Since edges go both ways, M has real eigenvalues within [-1, 1], so
    Chebyshev's stretched steps settle in about a third of the rounds.

    The weighted edges and each round's values are written as tables bucketed
    by node id into ``spark.sql.shuffle.partitions`` buckets below the
    checkpoint root. A round then joins them without moving either; only the
    messages are shuffled, into partitions that line up with the buckets.
    Every round's table also cuts the lineage, so a lost executor costs at
    most one round. Rounds stop when the largest change relative to a value
    falls below ``tolerance`` (checked every ``check_every`` rounds).
    """
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made: list[str] = []
    arcs = both_directions(edges)
    out_degree = arcs.groupBy("node").agg(F.count(F.lit(1)).alias("_deg"))
    links = _bucketed_by_id(
        arcs.join(out_degree, "node")
        .select(F.col("node").alias("id"), "nbr", (1.0 / F.col("_deg")).alias("w")),
        "links", buckets, made)
    n = nodes.count()
    ranks = _bucketed_by_id(
        nodes.select("id", F.lit(1.0 / n).alias("rank"), F.lit(0.0).alias("prev")),
        "ranks", buckets, made)
    stretch = 1.0
    try:
        for round_no in range(1, max_rounds + 1):
            ranks = _bucketed_by_id(pagerank_round(links, ranks, n, damping, stretch), "ranks",
                                    buckets, made)
            stretch = 1 / (1 - damping ** 2 * (stretch / 4 if round_no > 1 else 0.5))
            if round_no % check_every == 0:
                change = ranks.agg(
                    F.max(F.abs(F.col("rank") - F.col("prev")) / F.abs("rank"))).first()[0]
                if change is None or change < tolerance:
                    break
        else:
            raise RuntimeError(f"ranks not settled after {max_rounds} rounds")
        final = spark.read.parquet(f"{checkpoint_root(spark)}/{made[-1]}")
    finally:
        # Drop the catalog entries this run made; the files stay in the checkpoint folder.
        for name in made:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    total = final.agg(F.sum("rank")).scalar()
    return final.select("id", (F.col("rank") / total).alias("rank"))


def in_order_of_ids(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(id, n)`` with each node's place in id order, and the edges between places.

    Places compare as the ids do and take a fraction of their room, which counts where the
    ends of many paths are shuffled.
    """
    places = global_rank(nodes, [F.col("id").asc()], "n")
    numbered = (edges.join(places.select(F.col("id").alias("src"), F.col("n").alias("_s")), "src")
                .join(places.select(F.col("id").alias("dst"), F.col("n").alias("_d")), "dst")
                .select(F.col("_s").alias("src"), F.col("_d").alias("dst")))
    return places, numbered.checkpoint()


def spread_lists(lists: DataFrame, key: str, pairs: int | None) -> DataFrame:
    """Deal rows holding ``pairs`` list entries in all by ``key``, about ``PAIRS_PER_TASK`` a task.

    Entries counted per ``key`` afterwards need no other shuffle, and the counts fit in memory.
    """
    least = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lists.repartition(max(least, -(-(pairs or 0) // PAIRS_PER_TASK)), key)


def triangle_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, degree, triangles)``: triangles through each node.

    Edges are oriented from the lower to the higher (degree, id); each triangle
    is then found exactly once, at its lowest node, as a pair of that node's
    out-neighbours that are joined themselves. A node's out-degree is at most
    about sqrt(2 * edges), so no node, however popular, yields more pairs than
    that bound squared.
    """
    deg = degrees(nodes, edges)
    ranked = (edges.join(deg.select(F.col("id").alias("src"), F.col("degree").alias("ds")), "src")
              .join(deg.select(F.col("id").alias("dst"), F.col("degree").alias("dd")), "dst"))
    src_key = F.struct(F.col("ds").alias("degree"), F.col("src").alias("id"))
    dst_key = F.struct(F.col("dd").alias("degree"), F.col("dst").alias("id"))
    forward = src_key < dst_key
    oriented = ranked.select(
        F.when(forward, F.col("src")).otherwise(F.col("dst")).alias("lo"),
        F.when(forward, F.col("dst")).otherwise(F.col("src")).alias("hi"),
        F.when(forward, dst_key).otherwise(src_key).alias("hi_key"))
    out = oriented.select(F.col("lo").alias("u"), F.col("hi").alias("nbr"), "hi_key")
    wedges = (out.alias("a").join(out.alias("b"), "u")
              .where(F.col("a.hi_key") < F.col("b.hi_key"))
              .select("u", F.col("a.nbr").alias("v"), F.col("b.nbr").alias("w")))
    closing = oriented.select(F.col("lo").alias("v"), F.col("hi").alias("w"))
    closed_pairs = (wedges.join(closing, ["v", "w"], "left_semi"))
    found = (closed_pairs.select(F.explode(F.array("u", "v", "w")).alias("id"))
             .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (deg.join(found, "id", "left")
            .select("id", "degree", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))


class _HotSplit:
    """Two-hop neighbourhoods, split by the degree of the middle node of the paths.

    Paths through a light node (degree <= ``hot_degree``) are enumerated: the
    node sends the list of its neighbours to each of them, so a path costs one
    number in one shuffle. A hot node's neighbourhood is never expanded into
    pairs; instead each node carries the sorted array of its hot neighbours,
    ``hots``, and sets through hot nodes are handled by membership tests
    against those arrays. Only pairs of two nodes with hot neighbours need them.

    ``near`` is ``(u, v, hot, paths)``: every other node within two hops of u by
    light nodes or an edge, whether both have hot neighbours, and the number of
    light paths, below 0 for neighbours.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame, hot_degree: int):
        self.arcs = both_directions(edges)
        self.deg = degrees(nodes, edges).checkpoint()
        hot = self.deg.where(F.col("degree") > hot_degree).select(F.col("id").alias("nbr"))
        self.hot_arcs = self.arcs.join(hot, "nbr", "left_semi")
        self.hots = (self.hot_arcs.groupBy("node")
                     .agg(F.array_sort(F.collect_list("nbr")).alias("hots")).checkpoint())
        self.light = F.col("degree") <= hot_degree

    @cached_property
    def light_paths(self) -> int | None:
        """Number of two-hop paths through light nodes, those back to their start included."""
        return self.deg.where(self.light).agg(F.sum(F.col("degree") * F.col("degree"))).first()[0]

    @cached_property
    def near(self) -> DataFrame:
        marks = self.deg.join(self.hots.select(F.col("node").alias("id"), F.lit(True).alias("_hot")),
                              "id", "left").select("id", "degree",
                                                   F.coalesce("_hot", F.lit(False)).alias("_hot"))
        ends = (self.arcs
                .join(marks.select(F.col("id").alias("node"), F.col("_hot").alias("node_hot"),
                                   "degree"), "node")
                .join(marks.select(F.col("id").alias("nbr"), F.col("_hot").alias("nbr_hot")), "nbr")
                .checkpoint())
        lists = (ends.where(self.light)
                 .groupBy(F.col("node").alias("mid"), "nbr_hot").agg(F.collect_list("nbr").alias("vs")))
        by_light = (ends.select(F.col("node").alias("u"), F.col("nbr").alias("mid"), "node_hot")
                    .join(lists, "mid")
                    .select("u", (F.col("node_hot") & F.col("nbr_hot")).alias("hot"), "vs",
                            F.lit(1).cast("long").alias("_paths")))
        direct = ends.select(F.col("node").alias("u"),
                             (F.col("node_hot") & F.col("nbr_hot")).alias("hot"),
                             F.array("nbr").alias("vs"), F.lit(-(1 << 40)).alias("_paths"))
        return (spread_lists(by_light.unionByName(direct), "u", self.light_paths)
                .select("u", "hot", F.explode("vs").alias("v"), "_paths")
                .where(F.col("u") != F.col("v"))
                .groupBy("u", "v", "hot").agg(F.sum("_paths").alias("paths")))

    def hots_of(self, column: str, name: str) -> DataFrame:
        return self.hots.select(F.col("node").alias(column), F.col("hots").alias(name))

    def near_by_hot(self) -> DataFrame:
        """The pairs of ``near`` whose nodes both have hot neighbours, with these: ``hu``, ``hv``."""
        return (self.near.where("hot").join(self.hots_of("u", "hu"), "u")
                .join(self.hots_of("v", "hv"), "v"))


def two_hop_reach(nodes: DataFrame, edges: DataFrame, hot_degree: int = HOT_KEY_ROWS) -> DataFrame:
    """``(id, reach1, reach2)``: neighbours, and distinct others within two hops.

    A node reaches all nodes that share a hot neighbour with it, and the others
    near it by edges and light nodes. Which nodes share a hot neighbour depends
    on their sets of hot neighbours only. Most nodes have one of a few sets, so
    these are counted and compared set by set, and no hot neighbourhood is
    listed for each of its members.
    """
    places, numbered = in_order_of_ids(nodes, edges)
    split = _HotSplit(places.select(F.col("n").alias("id")), numbered, hot_degree)
    sets = split.hots.groupBy("hots").agg(F.count(F.lit(1)).alias("_members")).checkpoint()
    by_hot = (sets.select(F.col("hots").alias("hu"), F.explode("hots").alias("h"))
              .join(sets.select(F.col("hots").alias("hv"), "_members", F.explode("hots").alias("h")), "h")
              # Two sets meet at each node that they share, and count at the first.
              .where(F.array_intersect("hu", "hv")[0] == F.col("h"))
              .groupBy("hu").agg((F.sum("_members") - 1).alias("_by_hot")))

    apart = ~F.coalesce(F.arrays_overlap("hu", "hv"), F.lit(False))
    ends = (split.arcs.join(split.deg.select(F.col("id").alias("node"), "degree"), "node")
            .join(split.hots_of("node", "hu"), "node", "left")
            .join(split.hots_of("nbr", "hv"), "nbr", "left"))
    lists = (ends.where(split.light).groupBy(F.col("node").alias("mid"), "hv")
             .agg(F.collect_list("nbr").alias("vs")))
    by_light = (ends.select(F.col("node").alias("u"), F.col("nbr").alias("mid"), "hu")
                .join(lists, "mid").where(apart).select("u", "vs"))
    direct = ends.where(apart).select(F.col("node").alias("u"), F.array("nbr").alias("vs"))
    near = (spread_lists(by_light.unionByName(direct), "u", split.light_paths)
            .select("u", F.explode("vs").alias("v")).where(F.col("u") != F.col("v")).distinct()
            .groupBy("u").agg(F.count(F.lit(1)).alias("_near")))
    return (split.deg.withColumnRenamed("id", "u").join(near, "u", "left")
            .join(split.hots_of("u", "hu"), "u", "left").join(by_hot, "hu", "left")
            .join(places.withColumnRenamed("n", "u"), "u")
            .select("id", F.col("degree").alias("reach1"),
                    (F.coalesce("_near", F.lit(0)) + F.coalesce("_by_hot", F.lit(0))).alias("reach2")))


def suggestions(nodes: DataFrame, edges: DataFrame, k: int,
                hot_degree: int = HOT_KEY_ROWS) -> DataFrame:
    """``(id, rank, suggested, mutual)``: each node's ``k`` best non-neighbours sharing a neighbour.

    ``mutual`` counts the shared neighbours; equal counts rank by id. Through
    light neighbours candidates are enumerated and scored exactly (light paths
    plus shared hot neighbours), and cut to the best ``k`` where they are
    counted. A node with a single hot neighbour h also scores 1 with every
    other neighbour of h that is not already a candidate or excluded; of those
    only the ``k`` smallest ids can rank, so it takes h's neighbours at
    positions up to ``k`` plus the number of excluded ones among them, found by
    range-partitioned positions rather than by pairing all of h's neighbours.
    Nodes with several hot neighbours expand them explicitly.
    """
    places, numbered = in_order_of_ids(nodes, edges)
    split = _HotSplit(places.select(F.col("n").alias("id")), numbered, hot_degree)
    best = [F.col("mutual").desc(), F.col("v").asc()]
    plain = top_k_per_group(split.near.where("NOT hot AND paths > 0")
                            .select("u", "v", F.col("paths").alias("mutual")), ["u"], best, k)
    close = (split.near_by_hot()
             .select("u", "v", "paths", F.size(F.array_intersect("hu", "hv")).alias("_shared"))
             .checkpoint())
    scored = close.where("paths > 0").select("u", "v", (F.col("paths") + F.col("_shared"))
                                             .alias("mutual"))
    # Nodes u may not be suggested to themselves, their neighbours or twice.
    taken = close.select("u", "v", "_shared").unionByName(
        split.hots.select(F.col("node").alias("u"), F.col("node").alias("v"),
                          F.size("hots").alias("_shared")))
    single = (split.hots_of("u", "hu").where(F.size("hu") == 1)
              .select("u", F.col("hu")[0].alias("h")))
    excluded_there = (taken.where("_shared > 0").join(single, "u")
                      .groupBy("u", "h").agg(F.count(F.lit(1)).alias("_ex")))
    wanted = (single.join(excluded_there, ["u", "h"], "left")
              .select("u", "h", F.explode(F.sequence(
                  F.lit(1).cast("long"),
                  (F.lit(k) + F.coalesce("_ex", F.lit(0))).cast("long"))).alias("pos")))
    positions = rank_within_groups(
        split.hot_arcs.select(F.col("nbr").alias("h"), F.col("node").alias("v")), "h", "v")
    via_single = (wanted.join(positions, ["h", "pos"]).select("u", "v")
                  .join(taken, ["u", "v"], "left_anti")
                  .select("u", "v", F.lit(1).cast("long").alias("mutual")))
    multi = (split.hots_of("u", "hu").where(F.size("hu") >= 2)
             .select("u", F.explode("hu").alias("h")))
    via_multi = (multi.join(split.hot_arcs.select(F.col("nbr").alias("h"), F.col("node").alias("v")),
                            "h")
                 .groupBy("u", "v").agg(F.count(F.lit(1)).alias("mutual"))
                 .join(taken, ["u", "v"], "left_anti"))
    ranked = top_k_per_group(plain.drop("rank").unionByName(scored).unionByName(via_single)
                             .unionByName(via_multi), ["u"], best, k, salt_column="v")
    return (ranked.join(places.withColumnRenamed("n", "u"), "u")
            .join(places.select(F.col("n").alias("v"), F.col("id").alias("suggested")), "v")
            .select("id", "rank", "suggested", "mutual"))


def pair_overlap(memberships: DataFrame, item: str, member: str, min_shared: int) -> DataFrame:
    """Pairs of items ``a < b`` sharing at least ``min_shared`` distinct members, with Jaccard.

    Items are numbered by size, smallest first. Each member sends every one of
    its items the list of those after it, so a pair costs one number in one
    shuffle and is counted at its smaller item; the largest items, which share
    members with most others, are sent next to nothing. A member with many
    items does so in several tasks.
    """
    links = memberships.select(F.col(item).alias("it"), F.col(member).alias("m")).distinct()
    sizes = links.where("it IS NOT NULL").groupBy("it").agg(F.count(F.lit(1)).alias("_n"))
    items = global_rank(sizes, [F.col("_n").asc(), F.col("it").asc()], "at")
    lists = (links.where("m IS NOT NULL").join(items, "it")
             .groupBy("m").agg(F.array_sort(F.collect_list("at")).alias("ats"),
                               F.count(F.lit(1)).alias("_k")).checkpoint())
    pairs = lists.agg(F.sum(F.col("_k") * (F.col("_k") - 1) / 2).cast("long")).first()[0]
    pieces = (lists.select("m", "ats", F.explode(F.sequence(
        F.lit(0), (F.col("_k") - 1).cast("int"), F.lit(HOT_KEY_ROWS))).alias("_from"))
        .repartition("m", "_from"))
    sent = (pieces.select("ats", "_from", F.posexplode(
        F.slice("ats", F.col("_from") + 1, F.lit(HOT_KEY_ROWS))).alias("_i", "x"))
        .select("x", F.slice("ats", F.col("_from") + F.col("_i") + 2, F.size("ats")).alias("ys")))
    shared = (spread_lists(sent, "x", pairs).select("x", F.explode("ys").alias("y"))
              .groupBy("x", "y").agg(F.count(F.lit(1)).alias("shared"))
              .where(F.col("shared") >= min_shared))
    both = (shared.join(items.select(F.col("at").alias("x"), F.col("it").alias("ix"),
                                     F.col("_n").alias("nx")), "x")
            .join(items.select(F.col("at").alias("y"), F.col("it").alias("iy"),
                               F.col("_n").alias("ny")), "y"))
    return both.select(F.least("ix", "iy").alias("a"), F.greatest("ix", "iy").alias("b"), "shared",
                       (F.col("shared") / (F.col("nx") + F.col("ny") - F.col("shared")))
                       .alias("jaccard"))


def typed_node(kind: str, column: str) -> Column:
    return F.concat(F.lit(f"{kind}:"), F.col(column))
