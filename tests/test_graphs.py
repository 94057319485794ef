"""Graph queries against plain-Python brute force over the same tables."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from venue_analytics.operators.graph import pagerank
from venue_analytics.plans import graphs

FOLDERS = ["sf0.01", "odd"]


def _friend_graph(root):
    rows = pq.read_table(f"{root}/reviewer.parquet", columns=["user_id", "friends"]).to_pylist()
    members = {r["user_id"] for r in rows if r["user_id"] is not None}
    adj = {m: set() for m in members}
    for r in rows:
        u = r["user_id"]
        if u is None or r["friends"] is None:
            continue
        for v in r["friends"].split(", "):
            if v != u and v not in ("None", "") and v in members:
                adj[u].add(v)
                adj[v].add(u)
    return adj


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, _friend_graph(root)


def test_degree_distribution(spark, case):
    root, adj = case
    expected = defaultdict(int)
    for nbrs in adj.values():
        expected[len(nbrs)] += 1
    got = {r["degree"]: r["members"] for r in graphs.friend_degree_distribution(spark, root).collect()}
    assert got == dict(expected)


def test_components(spark, case):
    root, adj = case
    component = {}
    for start in sorted(adj):
        if start in component:
            continue
        seen, stack = {start}, [start]
        while stack:
            for v in adj[stack.pop()]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        least = min(seen)
        for v in seen:
            component[v] = (least, len(seen))
    got = {r["user_id"]: (r["component_id"], r["size"])
           for r in graphs.friend_graph_components(spark, root).collect()}
    assert got == component


def test_triangles(spark, case):
    root, adj = case
    expected = {u: (len(n), sum(1 for a, b in itertools.combinations(sorted(n), 2) if b in adj[a]))
                for u, n in adj.items()}
    got = {r["user_id"]: (r["degree"], r["triangles"])
           for r in graphs.friend_triangle_counts(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("hot_degree", [2000, 3, 12])
def test_reach_two_hops(spark, case, hot_degree):
    root, adj = case
    expected = {}
    for u, n in adj.items():
        reach = set(n)
        for v in n:
            reach |= adj[v]
        reach.discard(u)
        expected[u] = (len(n), len(reach))
    got = {r["user_id"]: (r["reach1"], r["reach2"])
           for r in graphs.friend_reach_two_hops(spark, root, hot_degree=hot_degree).collect()}
    assert got == expected


@pytest.mark.parametrize("hot_degree", [2000, 3, 12])
def test_suggestions(spark, case, hot_degree):
    root, adj = case
    expected = []
    for u, n in adj.items():
        mutual = defaultdict(int)
        for w in n:
            for v in adj[w]:
                if v != u and v not in n:
                    mutual[v] += 1
        ranked = sorted(mutual.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        expected += [(u, i + 1, v, m) for i, (v, m) in enumerate(ranked)]
    got = [tuple(r) for r in graphs.friend_suggestions(spark, root, hot_degree=hot_degree).collect()]
    assert sorted(got) == sorted(expected)


def test_pagerank(spark, case):
    root, adj = case
    nodes = sorted(adj)
    n = len(nodes)
    rank = {u: 1.0 / n for u in nodes}
    for _ in range(1000):
        lost = sum(rank[u] for u in nodes if not adj[u])
        new = {u: 0.15 / n + 0.85 * lost / n for u in nodes}
        for u in nodes:
            for v in adj[u]:
                new[v] += 0.85 * rank[u] / len(adj[u])
        done = max(abs(new[u] - rank[u]) for u in nodes) < 1e-15
        rank = new
        if done:
            break
    got = {r["user_id"]: r["rank"] for r in graphs.friend_pagerank(spark, root).collect()}
    assert set(got) == set(rank)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for u in nodes:
        assert abs(got[u] - rank[u]) <= 1e-4 * rank[u]


def _review_links(root):
    rows = pq.read_table(f"{root}/review.parquet", columns=["user_id", "business_id"]).to_pylist()
    return {(r["user_id"], r["business_id"]) for r in rows}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("min_shared", [5, 1, 2])
def test_co_reviewed_pairs(spark, data_dir, folder, min_shared):
    root = f"{data_dir}/{folder}"
    authors = defaultdict(set)
    for u, b in _review_links(root):
        authors[b].add(u)
    by_user = defaultdict(set)
    for b, us in authors.items():
        for u in us:
            by_user[u].add(b)
    shared = defaultdict(int)
    for bs in by_user.values():
        for a, b in itertools.combinations(sorted(bs), 2):
            shared[(a, b)] += 1
    expected = {(a, b): (s, s / (len(authors[a]) + len(authors[b]) - s))
                for (a, b), s in shared.items() if s >= min_shared}
    got = {(r[0], r[1]): (r[2], r[3])
           for r in graphs.co_reviewed_business_pairs(spark, root, min_shared).collect()}
    assert set(got) == set(expected)
    for key, (s, j) in expected.items():
        assert got[key][0] == s and abs(got[key][1] - j) < 1e-12


@pytest.mark.parametrize("folder", FOLDERS)
def test_reviewer_business_components(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    adj = defaultdict(set)
    for u, b in _review_links(root):
        adj[f"user:{u}"].add(f"business:{b}")
        adj[f"business:{b}"].add(f"user:{u}")
    expected = {}
    for start in adj:
        if start in expected:
            continue
        seen, stack = {start}, [start]
        while stack:
            for v in adj[stack.pop()]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        least = min(seen)
        for v in seen:
            kind, _, node = v.partition(":")
            expected[v] = least
    got = {f"{r['node_type']}:{r['node_id']}": r["component_id"]
           for r in graphs.reviewer_business_components(spark, root).collect()}
    assert got == expected


def test_pagerank_settles_in_few_rounds(spark):
    # Two halves that only link to each other settle slowest by plain rounds.
    nodes = spark.createDataFrame([(f"n{i}",) for i in range(7)], "id string")
    edges = spark.createDataFrame([("n0", f"n{i}") for i in range(1, 6)], "src string, dst string")
    got = {r["id"]: r["rank"] for r in pagerank(nodes, edges, max_rounds=35).collect()}
    # The hub's value h and a leaf's l before scaling: h = 1 + 0.85 * 5 * l, l = 1 + 0.85 * h / 5.
    hub = (1 + 0.85 * 5) / (1 - 0.85 ** 2)
    leaf = 1 + 0.85 * hub / 5
    total = hub + 5 * leaf + 1
    assert abs(got["n0"] * total / hub - 1) < 1e-5 and abs(got["n3"] * total / leaf - 1) < 1e-5
    assert abs(got["n6"] * total - 1) < 1e-5
