"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations

from venue_analytics.llm import spelling_variants
from venue_analytics.llm.spelling_variants import word_counts


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(counts, margin=10):
    partners = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if near(a, b):
            partners[a].append(b)
            partners[b].append(a)
    form = {}
    for word, others in partners.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= margin * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(partners[w]), counts.get(form.get(w)))
                  for w, n in counts.items())


def compare(spark, counts):
    words = spark.createDataFrame([*counts.items()], "word string, n bigint")
    found = spelling_variants.spelling_variants(words)
    assert sorted(tuple(r) for r in found.collect()) == grouped(counts)


def test_equals_comparing_every_two_words(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "SLICE", 8)  # so that blocks are sliced
    monkeypatch.setattr(spelling_variants, "PILE", 64)
    monkeypatch.setattr(spelling_variants, "STRIP", 16)
    draw = random.Random(3)
    counts = {"".join(draw.choices("abé", k=draw.randint(1, 7))): draw.choice([1, 2, 20, 300, 4000])
              for _ in range(900)}
    compare(spark, counts)


def test_chains_long_words_and_anagrams(spark):
    long = "ab" * 3000
    compare(spark, {"letter": 5000, "lettre": 400, "leter": 400, "leterr": 30, "leterrr": 2, "a": 9,
                    "ab": 1, "ba": 1, "b": 90, long: 1, long + "c": 10, long[1:]: 3, "ÿÿÿ": 1,
                    "ÿ×ÿ": 50})
    empty = spark.createDataFrame([(None, 1), ("", 5)], "word string, n bigint")
    assert spelling_variants.spelling_variants(empty).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    docs = [(1, "Éclair éclair ECLAIR éclair", 0), (2, None, 0), (None, "", 0), (3, "x" * 9 + "1ab", 0),
            (3, "filler. " * 40_000 + "éclair", 0)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, word int")
    assert dict(word_counts(docs, 6).collect()) == {
        "Éclair": 1, "éclair": 3, "eclair": 1, "xxxxxxxxx": 1, "filler": 40_000}


def test_misspelt_words(spark):
    docs = spark.createDataFrame([(i, "lantern Lantern") for i in range(40)], "doc_id int, text string")
    want = Counter()
    for i in range(40):
        h = zlib.crc32(f"{i}:lantern".encode())
        want["lantern" if h % 3 else "lantern"[:h % 7] + "lantern"[h % 7 + 1:]] += 2
    assert dict(word_counts(docs, 6, slip=3).collect()) == want and len(want) > 2
