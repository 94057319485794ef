"""License notices in texts, found by MinHash bands over overlapping windows.

Windows slide over a text by half their length. Each band of a window is the least of its
shingles' hashes under one hash function; a window that shares a band with a notice
retrieves it, and the share of the notice's shingles that the window holds decides.
Windows are at most about four times as long as the notice they look for, so a window
that holds most of a notice shares at least a sixth of the union of shingles, and with
``BANDS`` bands at least one agrees with a chance of over 0.99999. Only windows that hold
a shingle of some notice are hashed at all; no other could share a band.

A window reports every notice it holds. Licenses word their notices alike, so one is passed
over where another explains all its shingles and is held more fully there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = 3
BANDS = 72
CONTAINED = 0.8


def _gnu(name: str, version: str) -> list[str]:
    return [f"This work is licensed under the GNU {name}, version {version}.",
            f"Licensed under the GNU {name}, version {version}.",
            f"under the terms of the GNU {name} as published by the Free Software Foundation, "
            f"either version {version} of the License"]


def _eclipse(version: str) -> list[str]:
    return [f"Licensed under the Eclipse Public License, version {version}.",
            "This program and the accompanying materials are made available under the terms of "
            f"the Eclipse Public License v{version}",
            "This program and the accompanying materials are made available under the terms of "
            f"the Eclipse Public License {version}"]


#: Public license notices, as they stand in documents and file headers.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without "
        "restriction",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
    ],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "EPL-1.0": _eclipse("1.0"),
    "EPL-2.0": _eclipse("2.0"),
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Licensed under the BSD License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
}


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    """Hashes of every run of ``SPAN`` words, in order; none if there are fewer words."""
    return F.when(F.size(words) >= SPAN, F.transform(
        F.sequence(F.lit(0), F.size(words) - SPAN),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SPAN)]))).otherwise(
        F.array().cast("array<bigint>"))


def _bands(shingles: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(
        F.transform(shingles, lambda s: F.xxhash64(s, band))))


def notice_table(spark: SparkSession, notices: dict[str, list[str]]) -> list[dict]:
    """The notices with their shingles and bands; one of fewer than ``SPAN`` words is refused."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    short = [t for _, t in rows if len(t.split()) < SPAN]
    if short:
        raise ValueError(f"notices of fewer than {SPAN} words: {short}")
    table = spark.createDataFrame(rows, "name string, text string")
    table = table.withColumn("shingles", _shingles(_words(F.col("text"))))
    return [r.asDict() for r in table.withColumn("bands", _bands(F.col("shingles"))).collect()]


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _found(shingles: Column, notices: list[dict], window: int) -> Column:
    """Matches of the notices that windows of ``window`` shingles look for."""
    known = sorted({s for n in notices for s in n["shingles"]})
    options = F.array(*[F.struct(F.lit(n["name"]).alias("name"), _longs(n["shingles"]).alias("s"),
                                 _longs(n["bands"]).alias("b")) for n in notices])
    places = F.sequence(F.lit(0), F.greatest(F.size(shingles) - 1, F.lit(0)), F.lit(window // 2))
    windows = F.filter(F.transform(places, lambda at: F.struct(
        at.alias("at"), F.slice(shingles, at + 1, window).alias("s"))),
        lambda w: F.exists(w["s"], lambda s: s.isin(known)))
    # A window can cut a notice just before the word that tells it from another, so
    # notices are compared on the window with half of each neighbour.
    hashed = F.transform(windows, lambda w: F.struct(
        w["at"].alias("at"), w["s"].alias("s"), _bands(w["s"]).alias("b"),
        F.slice(shingles, F.greatest(w["at"] - window // 2, F.lit(0)) + 1, 2 * window).alias("near")))

    def share(notice: Column, held: Column) -> Column:
        return F.size(F.array_intersect(notice["s"], held)) / F.size(F.array_distinct(notice["s"]))

    def held(w: Column) -> Column:
        retrieved = F.filter(options, lambda n: F.exists(
            F.arrays_zip(w["b"].alias("x"), n["b"].alias("y")), lambda z: z["x"] == z["y"])
            & (share(n, w["s"]) >= CONTAINED))
        own = F.filter(retrieved, lambda n: ~F.exists(options, lambda other: (
            share(other, w["near"]) > share(n, w["near"]))
            & (F.size(F.array_except(F.array_intersect(n["s"], w["near"]), other["s"])) == 0)))
        return F.transform(own, lambda n: F.struct(
            share(n, w["s"]).alias("contained"), n["name"].alias("license"),
            w["at"].alias("first_word")))

    return F.flatten(F.transform(hashed, held))


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """``doc_id, licenses, matches`` for every document, in one projection over its text.

    ``licenses`` lists the names found, each once. ``matches`` gives every notice
    of each window, its share of shingles found and the window's first word (overlapping
    windows can show one notice twice). Both are empty for NULL and empty
    texts and where there is no notice. Case and punctuation don't matter.
    """
    table = notice_table(docs.sparkSession, notices)
    by_window: dict[int, list[dict]] = {}
    for notice in table:
        window = 4
        while window // 2 + 1 < len(notice["shingles"]):
            window *= 2
        by_window.setdefault(window, []).append(notice)
    known = sorted({s for n in table for s in n["shingles"]})
    rows = docs.select("doc_id", _words(F.col("text")).alias("_words"))
    rows = rows.select("doc_id", _shingles(F.col("_words")).alias("_shingles"))
    s = F.col("_shingles")
    found = F.concat(*[_found(s, group, window) for window, group in by_window.items()])
    kind = "array<struct<contained:double,license:string,first_word:int>>"
    some = F.exists(s, lambda x: x.isin(known))
    return (rows.select("doc_id", F.when(some, found).otherwise(F.array()).cast(kind).alias("matches"))
            .select("doc_id", F.array_sort(F.array_distinct(F.col("matches.license")))
                    .alias("licenses"), "matches"))
