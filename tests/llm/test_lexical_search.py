"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from venue_analytics.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENT = "doc_id bigint, text string, score string, n int"
ITEM = "item_id string, text string, query string"


def ranked(docs, items, k):
    """Every item's best documents by the formula, one document at a time."""
    def terms(text):
        return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))

    docs = [(doc_id, terms(text)) for doc_id, text in docs]
    size = sum(1 for _, t in docs if t)
    total = sum(sum(t.values()) for _, t in docs)
    holders = Counter(word for _, t in docs for word in t)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, own in docs:
            length = 75 + 25 * sum(own.values()) * size // max(total, 1)
            score = sum(
                times * math.floor(1000 * math.log((2 * size + 2) / (2 * holders[word] + 1)))
                * (10**9 * own[word] // (1000 * own[word] + 12 * length))
                for word, times in terms(text).items() if own[word])
            if score:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score)
                 for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def compare(spark, docs, items, k=20):
    found = lexical_search.search(
        spark.createDataFrame([(*d, "x", 1) for d in docs], DOCUMENT),
        spark.createDataFrame([(*i, "x") for i in items], ITEM), k)
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranked(docs, items, k)


def test_equals_scoring_every_document(spark, monkeypatch):
    # Small trees and blocks, so that results of several are merged.
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 30)
    draw = random.Random(1)
    words = ["w%d" % i for i in range(60)] + ["Été", "東京", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(most):
        return " ".join(draw.choices(words, weights, k=draw.randint(1, most)))

    docs = [(i, text(60)) for i in range(900)] + [(i, "w5 w9 w9") for i in range(900, 1300)]
    compare(spark, docs, [(f"q{i}", text(12)) for i in range(25)], k=15)


def test_tree_opens_ranges_in_any_order_with_ties():
    import numpy as np
    draw = np.random.default_rng(5)
    rows, columns = draw.integers(0, 40, 9000), draw.integers(0, 3000, 9000)
    cells = np.unique((columns << 32) | rows)
    rows, columns = cells & 0xFFFFFFFF, cells >> 32
    impacts = draw.integers(1, 6, len(cells))
    tree = lexical_search.Treap(rows, columns, impacts)
    wanted, times = np.array([1, 7, 8, 39]), np.array([1, 2, 1, 3])
    totals = np.zeros(3000, np.int64)
    for row, n in zip(wanted, times):
        np.add.at(totals, columns[rows == row], n * impacts[rows == row])
    best = np.lexsort((np.arange(3000), -totals))[:50]
    found, scores = tree.best(wanted, times, 50)
    assert found.tolist() == best.tolist() and scores.tolist() == totals[best].tolist()


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "-- !"), (None, "plum pear"), (4, "plum pear"), (4, "plum pear"),
            (5, "plum " * 50_000), (6, "PLUM, fig"), (7, "nut"), (8, "nut oak")]
    items = [("a", "plum"), ("a", "plum"), (None, "fig fig FIG"), ("b", None), ("c", ""), ("d", "zzz")]
    compare(spark, docs, items)
    compare(spark, [], items)
    compare(spark, docs, [])
