"""Approximate summaries against exact answers computed in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from venue_analytics.plans import approximate

FOLDERS = ["sf0.01", "odd"]


def _rows(root, table, columns):
    return pq.read_table(f"{root}/{table}.parquet", columns=columns).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_reviewers(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    authors = defaultdict(set)
    for r in _rows(root, "review", ["business_id", "user_id"]):
        authors[r["business_id"]].add(r["user_id"])
    got = {r[0]: r[1] for r in approximate.approx_distinct_reviewers_per_business(spark, root).collect()}
    assert set(got) == set(authors)
    for b, us in authors.items():
        exact = len(us)
        assert abs(got[b] - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_business_profile(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    ids = [r["business_id"] for r in _rows(root, "business", ["business_id"])]
    exact = len({i for i in ids if i is not None})
    row = approximate.approx_business_profile(spark, root).first()
    assert row[0] == len(ids)
    assert abs(row[1] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = Counter(r["business_id"] for r in _rows(root, "review", ["business_id"]))
    n = sum(counts.values())
    got = {r[0]: (r[1], r[2]) for r in approximate.approx_heavy_hitter_businesses(spark, root).collect()}
    for b, c in counts.items():
        if b is not None and c >= 0.01 * n:
            assert b in got
    for b, (rows, share) in got.items():
        assert counts[b] >= 0.009 * n
        assert abs(rows - counts[b]) <= 0.001 * n
        assert abs(share - rows / n) < 1e-12


@pytest.mark.parametrize("folder", FOLDERS)
def test_star_quantiles(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    city = defaultdict(list)
    for r in _rows(root, "business", ["business_id", "city"]):
        if r["business_id"] is not None:
            city[r["business_id"]].append((r["city"] or "").strip(" ").lower()
                                          if r["city"] is not None else None)
    least = {b: min(c for c in cs if c is not None) for b, cs in city.items()
             if any(c is not None for c in cs)}
    seen, stars = set(), defaultdict(list)
    for r in _rows(root, "review", ["review_id", "business_id", "stars"]):
        if r["review_id"] in seen:
            continue
        seen.add(r["review_id"])
        if r["stars"] is not None and r["business_id"] in least:
            stars[least[r["business_id"]]].append(r["stars"])
    got = {r[0]: (r[1], r[2], r[3]) for r in approximate.approx_star_quantiles_by_city(spark, root).collect()}
    assert set(got) == set(stars)
    for c, values in stars.items():
        values.sort()
        n = len(values)
        assert got[c][0] == n
        for p, v in ((0.5, got[c][1]), (0.9, got[c][2])):
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    first = approximate.stratified_review_sample(spark, root, seed=3).collect()
    again = approximate.stratified_review_sample(spark, root, seed=3).collect()
    assert sorted(first) == sorted(again)
    ids = [r["review_id"] for r in first]
    assert len(ids) == len(set(ids))
    strata = Counter()
    seen = set()
    for r in _rows(root, "review", ["review_id", "stars"]):
        if r["review_id"] not in seen:
            seen.add(r["review_id"])
            strata[r["stars"]] += 1
    sampled = Counter(r["stars"] for r in first)
    for s, size in strata.items():
        sd = math.sqrt(size * 0.01 * 0.99)
        assert abs(sampled[s] - 0.01 * size) <= 4 * sd + 1e-9
