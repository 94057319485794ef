"""Secrets by place, and who has them. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from venue_analytics.llm.secret_scan import find_candidates, looks_random, scan_secrets, secret_digest

KEY = "AKIA" + "Q7" * 8
RANDOM = "k3Jx9QmZ2pLw8RtB5vNc"
DOCUMENT = "doc_id bigint, text string, source string, found int, row int, value string"


def scanned(spark, rows, copied_by=3):
    docs = spark.createDataFrame([(*r, 0, 0, "") for r in rows], DOCUMENT)
    return scan_secrets(docs, F.col("doc_id"), F.col("source"), copied_by)


def listed(spark, rows):
    return sorted(((r.doc_id, [(s.kind, s.start, s.end, s.repositories, s.owners, s.live)
                               for s in r.secrets]) for r in scanned(spark, rows).collect()), key=str)


def test_patterns():
    def kinds(text):
        return [(kind, start, end) for start, kind, end, _ in find_candidates(text)]

    assert kinds('é😀 Api_Key" = "abcdefgh";') == [(0, 3, 23)]
    assert kinds("password: short") == []
    # A match that is too short still uses up its text.
    assert kinds("token=secret=abcdefghij") == [(0, 0, 23)]
    assert kinds("token=a:secret=abcdefghij") == [(0, 8, 25)]
    assert kinds("xAKIA" + "Z" * 12 + " AKIA" + "Z" * 11) == [(1, 1, 17)]
    assert kinds("ab" * 16 + "g " + "ab" * 15) == [(2, 0, 32)]
    assert kinds("ſecret=abcdefghij") == []  # only the letters A to Z have two cases
    assert kinds(f"see {RANDOM}, and /usr/share/local/lib/python3/site") == [(3, 4, 24)]
    assert not looks_random("1234567890123456789012345") and not looks_random("a" * 30)


def test_copied_values_are_told_from_those_of_one_owner(spark):
    rows = [(i, f"use {RANDOM} {KEY}", "one") for i in range(4)]
    rows += [(i, f"{RANDOM[::-1]} {KEY}", f"site{i}") for i in range(4, 8)]
    found = dict(listed(spark, rows))
    assert found[0] == [("random", 4, 24, 4, 1, True), ("access", 25, 45, 8, 5, False)]
    assert found[4] == [("access", 21, 41, 8, 5, False)]


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (None, KEY, None), (3, KEY, None), (3, KEY, None),
            (4, "word " * 60_000 + KEY, "a")]
    found = listed(spark, rows)
    base = ("access", 0, 20, 3, 2, True)
    assert found == sorted([(1, []), (2, []), (None, [base]), (3, [base]), (3, [base]),
                            (4, [("access", 300_000, 300_020, 3, 2, True)])], key=str)
    assert scanned(spark, []).count() == 0


def test_digest(spark):
    text = f"token = {'0f' * 20} {RANDOM}"
    row = secret_digest(scanned(spark, [(1, text, "a")])).first()
    base = "assign:0:48,hex:8:48"
    assert row.spans == base + ",random:49:69"
    assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert (row.n_assign, row.n_access, row.n_hex, row.n_live) == (1, 0, 1, 3)
    row = secret_digest(scanned(spark, [(1, "", "a")])).first()
    assert row.spans == "" and row.base_sha256 == hashlib.sha256(b"").hexdigest()
