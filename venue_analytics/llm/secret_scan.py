"""Secrets in texts, told apart by who else has them.

Every text is searched for assignments of passwords and tokens, access keys, long runs of hex
digits and other strings that look random. A value that many owners have is an example that
people copy; one that few owners have may be in use. So the hashes of all values are counted
over the whole corpus: in how many repositories each stands, and of how many owners. Only hashes
are shuffled, never texts or values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.tables import ready_for_texts, saved

#: Patterns, their least length, and the group that holds the value. Each pattern takes whole
#: runs; shorter ones are dropped afterwards.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 8, 2),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 16, 0),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 32, 0),
    "random": (re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"), 20, 0),
}
KINDS = list(PATTERNS)
#: A value of this many owners is an example that people copy.
COPIED_BY = 3
_CLASSES = str.maketrans({c: k for k, group in {
    "a": "abcdefghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0": "0123456789",
}.items() for c in group} | dict.fromkeys("+/_-"))


def looks_random(value: str) -> bool:
    """Whether letters, capitals and digits alternate as in random strings, not as in names."""
    kinds = value.translate(_CLASSES)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return "0" in kinds and ("a" in kinds or "A" in kinds) and changes >= 0.3 * len(value)


def find_candidates(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, hash of the value)`` of all candidates, in order.

    Places count code points and ends are exclusive. Random strings count only where no
    other kind was found.
    """
    found = []
    for kind, (pattern, least, group) in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text):
            value = match[group]
            if len(value) < least:
                continue
            start, end = match.span()
            if KINDS[kind] == "random" and (not looks_random(value) or any(
                    s < end and start < e for s, _, e, _ in found)):
                continue
            digest = blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).digest()
            found.append((start, kind, end, int.from_bytes(digest, "little", signed=True)))
    return sorted(found)


def _candidates(texts: DataFrame) -> DataFrame:
    """``texts`` with its column ``text`` replaced by ``found``, the candidates of each text."""
    kept = [f for f in texts.schema if f.name != "text"]
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                      ("value", pa.int64())])
    names = [f.name for f in kept]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "kind", "end", "value"), c))
                      for c in find_candidates(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(found, pa.list_(span))],
                [*names, "found"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return texts.mapInArrow(search, fields + "found array<struct<start: bigint, kind: int, "
                                             "end: bigint, value: bigint>>")


def scan_secrets(docs: DataFrame, repository: Column, owner: Column,
                 copied_by: int = COPIED_BY) -> DataFrame:
    """``doc_id, secrets`` for every row of ``docs``.

    ``secrets`` lists ``start, end, kind, repositories, owners, live`` of all that was found in
    the whole text, in order. ``live`` is true if fewer than ``copied_by`` owners have the
    value. Random strings are listed only if they are live. A NULL or empty text has none; all
    rows without an owner (or repository) count as one. Repeated rows stay apart, and other
    columns of ``docs`` don't matter.
    """
    ready_for_texts(docs.sparkSession)
    found = saved(_candidates(docs.select(
        "doc_id", F.col("text"), F.xxhash64(repository).alias("repository"),
        F.xxhash64(owner).alias("owner"), F.monotonically_increasing_id().alias("row"))))
    spread = (found.select("repository", "owner", F.explode("found.value").alias("value"))
              .groupBy("value").agg(F.count_distinct("repository").alias("repositories"),
                                    F.count_distinct("owner").alias("owners")))
    # A copied example can be most of all candidates. Adaptive execution splits its side of
    # this join, since the other side has one row per value.
    judged = (found.select("row", F.explode("found").alias("at"))
              .select("row", "at", F.col("at.value").alias("value"))
              .join(spread, "value")
              .withColumn("live", F.col("owners") < copied_by)
              .where(F.col("live") | (F.col("at.kind") != KINDS.index("random"))))
    names = F.array(*map(F.lit, KINDS))
    listed = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "at.start", "at.kind", "at.end", "repositories", "owners", "live"))).alias("all"))
    secrets = F.transform("all", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.element_at(names, s["kind"] + 1).alias("kind"), s["repositories"].alias("repositories"),
        s["owners"].alias("owners"), s["live"].alias("live")))
    none = F.array().cast("array<struct<start: bigint, end: bigint, kind: string, "
                          "repositories: bigint, owners: bigint, live: boolean>>")
    return (found.select("row", "doc_id").join(listed, "row", "left")
            .select("doc_id", F.coalesce(secrets, none).alias("secrets")))


def secret_digest(scanned: DataFrame) -> DataFrame:
    """Counts per kind and the places of all secrets as text, for every scanned document.

    A place is ``kind:start:end``. ``base_sha256`` covers the assignments, access keys and hex
    strings, which are listed whoever has them.
    """
    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return scanned.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS if k != "random"),
        F.sha2(places(base).cast("binary"), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"))
