"""Near-duplicate texts by set sketches, confirmed on the full shingle sets.

Each text's shingle set is summarised by a SetSketch: registers holding the
exponentially spaced, truncated minimum of one hash per register. Registers of a
union are the register-wise maxima, and two registers agree with about the
probability of the sets' Jaccard similarity. Runs of registers (bands) key the
candidate search, the joint likelihood of two sketches estimates the similarity of a
candidate pair, and the exact shingle sets confirm every link.

Texts in one band bucket are not paired with each other. Each bucket is compared with
its most central text (the pivot), so a bucket of n texts makes n - 1 pairs. Since one
minus the Jaccard similarity is a metric, a text linked with a neighbour of the pivot
is itself within twice the allowed distance of the pivot. The texts in that ball which
the pivot does not link are compared with the ball's other texts in blocks, inside
tasks. Texts outside the ball have only their sketches compared with each other and with
those unlinked ones, again in blocks; pairs that look alike enough are then confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.shingles import jaccard, mix, shingle_hashes
from venue_analytics.llm.tables import components, ready_for_texts, written

REGISTERS = 144
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 2
#: Chance that a pair exactly at the threshold shares no band.
MISS = 2e-5
BLOCK_TEXTS = 1000
_XOR = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))
_TIMES = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64)) | np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of 64-bit hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(shingles), 2048):
        part = (shingles[None, low:low + 2048] ^ _XOR[:, None]) * _TIMES[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64) / RATE
    spaced = np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(BASE))
    return np.clip(spaced, 0, TOP + 1).astype(np.uint16)


_GRID = np.linspace(0, 1, 201)


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> float:
    """The similarity under which the two sketches' joint registers are likeliest."""
    u = size_a / (size_a + size_b)
    v = 1 - u
    larger, smaller = int((a > b).sum()), int((a < b).sum())

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log(1 - np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)

    grid = _GRID[_GRID <= min(u / v, v / u) + 1e-9]
    up, down = chance(u - v * grid), chance(v - u * grid)
    same = np.maximum(1 - up - down, 1e-12)
    likely = (larger * np.log(np.maximum(up, 1e-12)) + smaller * np.log(np.maximum(down, 1e-12))
              + (REGISTERS - larger - smaller) * np.log(same))
    return float(grid[int(likely.argmax())])


def band_rows(threshold: float) -> int:
    """The longest bands that miss a pair at the threshold with a chance below ``MISS``."""
    return max(r for r in range(1, 17)
               if r == 1 or (1 - threshold ** r) ** (REGISTERS // r) <= MISS)


def sketches(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """``(doc_id, n_shingles, key_a, key_b, sketch, bands)``; equal sets have equal keys."""
    rows = band_rows(threshold)
    bands = REGISTERS // rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text in batch.column("text"):
                s = shingle_hashes(text.as_py(), words)
                if not len(s):
                    out.append((0, 0, 0, None, None))
                    continue
                r = registers(s)
                keys = np.arange(1, bands + 1, dtype=np.uint64)
                for k in range(rows):
                    keys = mix(keys * np.uint64(31) + r[k:rows * bands:rows])
                out.append((len(s), int(s.sum().view(np.int64)),
                            int(mix(s).sum().view(np.int64)), r.tobytes(), keys.view(np.int64)))
            columns = list(zip(*out)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()),
                 pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.binary()), pa.array(columns[4], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "key_a", "key_b", "sketch", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, "
                "key_a bigint, key_b bigint, sketch binary, bands array<bigint>")


def _compared(pairs: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Pairs ``(p, id)`` with ``linked`` and ``near`` (within twice the allowed distance)."""
    ball = 2 * threshold - 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot_set = None, None
        for batch in batches:
            linked, near = [], []
            for row in batch.to_pylist():
                a, b = (np.frombuffer(row[k], np.uint16) for k in ("p_sketch", "sketch"))
                # Six standard errors below the ball: sure to be outside it.
                if estimated_jaccard(a, b, row["p_n"], row["n"]) < ball - 0.25:
                    linked.append(False)
                    near.append(False)
                    continue
                if row["p"] != last:
                    last, pivot_set = row["p"], shingle_hashes(row["p_text"], words)
                shared, union = jaccard(pivot_set, shingle_hashes(row["text"], words))
                linked.append(_reaches(shared, union, threshold))
                near.append(_reaches(shared, union, ball))
            yield pa.RecordBatch.from_arrays(
                [batch.column("p"), batch.column("id"), pa.array(linked, pa.bool_()),
                 pa.array(near, pa.bool_())], ["p", "id", "linked", "near"])

    kind = pairs.schema["id"].dataType.simpleString()
    pivots = texts.select(F.col("id").alias("p"), F.col("n").alias("p_n"),
                          F.col("sketch").alias("p_sketch"), F.col("text").alias("p_text"))
    return (pairs.join(texts, "id").join(pivots, "p")
            .select("p", "id", "n", "p_n", "sketch", "p_sketch", "text", "p_text")
            .mapInArrow(compare, f"p {kind}, id {kind}, linked boolean, near boolean"))


def _reaches(shared: int, union: int, threshold: float) -> bool:
    # Thresholds are whole thousandths, so the comparison is exact.
    return 1000 * shared >= round(1000 * threshold) * union


def _blocks(groups: DataFrame, key: str, open_: Column) -> DataFrame:
    """Rows dealt to pairs of blocks ``(x, y)`` of their group, so that open rows meet all rows.

    Blocks have about ``BLOCK_TEXTS`` rows, and no task holds a whole large group. Open rows have
    blocks of their own and the others never meet each other, so a large group with few open
    rows is dealt about once. Groups of one row, or without an open row, are left out.
    """
    opened, closed = F.col("open"), F.col("size") - F.col("open")
    sizes = (groups.groupBy(key).agg(F.count(F.lit(1)).alias("size"),
                                     F.count_if(open_).alias("open"))
             .where("open > 0 AND size > 1")
             .select(key, (F.col("size") <= BLOCK_TEXTS).alias("single"),
                     F.ceil(opened / BLOCK_TEXTS).cast("int").alias("open_blocks"),
                     F.ceil(closed / BLOCK_TEXTS).cast("int").alias("other_blocks")))
    asks, asked = F.col("open_blocks"), F.col("other_blocks")
    place = F.xxhash64("id")
    own = (F.when(F.col("single"), 0).when(open_, F.pmod(place, asks))
           .otherwise(asks + F.pmod(place, asked)).cast("int"))
    last = F.when(F.col("single"), 0).when(open_, asks + asked - 1).otherwise(asks - 1)
    return (groups.join(sizes, key).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
            .drop("single", "open_blocks", "other_blocks", "other"))


def _alike_sketches(rest: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(p, id)`` of a band's remaining texts whose registers agree often enough."""
    # Over four standard errors below the threshold.
    least = REGISTERS * (threshold - 0.15)

    def pair(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        ids, far = group["id"].to_numpy(), group["far"].to_numpy()
        rows = np.stack([np.frombuffer(s, np.uint16) for s in group["sketch"]])
        a, b = [], []
        for i in far.nonzero()[0]:
            alike = (rows == rows[i]).sum(axis=1) >= least
            alike[i] = False
            alike[:i] &= ~far[:i]
            found = alike.nonzero()[0]
            a.append(np.full(len(found), i))
            b.append(found)
        a, b = (np.concatenate(v) if v else np.zeros(0, int) for v in (a, b))
        return pd.DataFrame({"p": np.minimum(ids[a], ids[b]), "id": np.maximum(ids[a], ids[b])})

    kind = rest.schema["id"].dataType.simpleString()
    return (_blocks(rest, "band", F.col("far")).join(texts.select("id", "sketch"), "id")
            .groupBy("band", "x", "y").applyInPandas(pair, f"p {kind}, id {kind}").distinct())


def _links_in_balls(near: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Edges ``(a, b)`` joining the texts of each pivot's ball that links connect.

    Only balls with texts that the pivot does not link are looked at.
    """

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").reset_index(drop=True)
        sets = [shingle_hashes(t, words) for t in group["text"]]
        sizes = np.array([len(s) for s in sets])
        shared = _shared_counts(sets)
        whole = sizes[:, None] + sizes[None, :] - shared
        hit = 1000 * shared >= round(1000 * threshold) * whole
        joined = group["linked"].to_numpy().nonzero()[0]
        hit[joined[:1], joined] = hit[joined, joined[:1]] = True
        label = np.arange(len(sets))
        while True:
            least = np.where(hit, label[None, :], len(sets)).min(axis=1)
            lower = np.minimum(label, least)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        ids = group["id"].to_numpy()
        moved = label != np.arange(len(sets))
        return pd.DataFrame({"a": ids[label[moved]], "b": ids[moved]})

    kind = near.schema["id"].dataType.simpleString()
    return (_blocks(near, "p", ~F.col("linked")).join(texts.select("id", "text"), "id")
            .groupBy("p", "x", "y")
            .applyInPandas(link, f"a {kind}, b {kind}"))


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by products of 0/1 matrices over slices of the values."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, len(values), 8192):
        lo, hi = np.searchsorted(column, [low, low + 8192])
        part = np.zeros((len(sets), 8192), np.float32)
        part[owner[lo:hi], column[lo:hi] - low] = 1
        total += part @ part.T
    return total.astype(np.int64)


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles are at least ``threshold`` alike.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row: the size of the
    row's set, the least ``doc_id`` reachable over links, and whether the row is that
    document. A-Z count as a-z and words end at ASCII white space. A text with fewer
    words is one shingle; a NULL text or one without words has none and links with
    nothing. Rows that repeat a ``doc_id`` count as one document; rows without one have
    no component and are kept.
    """
    ready_for_texts(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketched = written(sketches(docs, words, threshold))
    filled = sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = filled.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("id"))
    leaders = (sketched.withColumnRenamed("doc_id", "id")
               .join(classes, ["id", "key_a", "key_b"], "left_semi"))

    banded = leaders.select("id", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = written(banded.join(crowded, "band"))
    central = shared.groupBy("id").agg(F.sum("size").alias("score"))
    texts = written(leaders.select("id", F.col("n_shingles").alias("n"), "sketch")
                  .join(central.select("id"), "id", "left_semi")
                  .join(docs.withColumnRenamed("doc_id", "id"), "id").dropDuplicates(["id"]))

    scored = shared.join(central, "id").select("band", "id", "score")
    pivots = (scored.groupBy("band").agg(F.max(F.struct("score", "id")).alias("best"))
              .select("band", F.col("best.id").alias("p")))
    placed = written(shared.select("band", "id").join(pivots, "band")
                     .where(F.col("id") != F.col("p")))
    first = written(_compared(placed.select("p", "id").distinct(), texts, words, threshold))
    rest = (placed.join(first, ["p", "id"]).where("NOT linked")
            .select("band", "id", (~F.col("near")).alias("far")))
    second = _compared(_alike_sketches(rest, texts, threshold), texts, words, threshold)
    linked = (first.unionByName(second).where("linked")
              .select(F.col("p").alias("a"), F.col("id").alias("b")))
    within = _links_in_balls(first.where("near").select("p", "id", "linked"), texts, words,
                             threshold)
    found = components(linked.unionByName(within))
    classes = (classes.join(found, "id", "left")
               .select("key_a", "key_b", F.coalesce("component", "id").alias("component_id")))
    return (sketched.join(classes, ["key_a", "key_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
