"""Shards of near-equal size by a k-d tree over the documents' metadata.

The tree splits its widest dimension at the weighted median of the documents' bytes,
again and again, until there is a leaf for every shard. Equal texts are one point and
stay together. Medians come from histograms that Spark sums up and that are refined
around the target, so only the split values reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.llm.tables import saved

#: Points heavier than this share of all bytes are placed one by one; at most its inverse.
HEAVY = 0.001
DIMENSIONS = ("_length", "_lang", "_source")
_VALUE_BITS, _TIE_BITS, _STEP_BITS = 20, 32, 13


def _coordinate(value: Column) -> Column:
    """A value in [0, 1) as an integer whose low bits, of the text's hash, break ties."""
    tie = F.col("key").bitwiseAND(F.lit((1 << _TIE_BITS) - 1))
    return F.shiftleft(F.floor(value * (1 << _VALUE_BITS)).cast("long"), _TIE_BITS).bitwiseOR(tie)


def _spread(name: str) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col(name).cast("string"), F.lit(""))),
                  F.lit(1 << 20)) / F.lit(float(1 << 20))


@dataclass
class _Node:
    """A part of the space: the condition for being in it and the room of its leaves."""

    inside: Column
    rooms: list[float]
    first: int


def _split_values(points: DataFrame, nodes: list[tuple[_Node, str, float]]) -> list[int]:
    """For every node, the value of its dimension that has the wanted weight at or below it."""
    bounds = [(0, target) for *_, target in nodes]
    for low_bits in range(_VALUE_BITS + _TIE_BITS - _STEP_BITS, -_STEP_BITS, -_STEP_BITS):
        low_bits = max(low_bits, 0)
        which, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
        for i, ((node, name, _), (base, _)) in enumerate(zip(nodes, bounds)):
            here = node.inside & F.col(name).between(base, base + (1 << (low_bits + _STEP_BITS)) - 1)
            which = F.when(here, i).otherwise(which)
            slot = F.when(here, F.shiftright(F.col(name) - base, low_bits)).otherwise(slot)
        sums = (points.select(which.alias("node"), slot.alias("slot"), "weight")
                .where("node IS NOT NULL").groupBy("node", "slot")
                .agg(F.sum("weight").alias("weight")))
        below = F.sum("weight").over(Window.partitionBy("node").orderBy("slot")) - F.col("weight")
        goal = F.lit(0.0)
        for i, (_, target) in enumerate(bounds):
            goal = F.when(F.col("node") == i, F.lit(float(target))).otherwise(goal)
        # Of each node, the last slot that begins below the wanted weight.
        found = (sums.withColumn("below", below).where((F.col("below") < goal) | (F.col("below") == 0))
                 .groupBy("node").agg(F.max(F.struct("slot", "below")).alias("at")).collect())
        for row in found:
            base, target = bounds[row["node"]]
            bounds[row["node"]] = (base + (row["at"]["slot"] << low_bits),
                                   target - row["at"]["below"])
        if not low_bits:
            break
    return [base for base, _ in bounds]


def _tree(points: DataFrame, rooms: list[float]) -> Column:
    """The shard of every light point, as one expression of its coordinates."""
    nodes, shard = [_Node(F.lit(True), rooms, 0)], F.lit(0)
    whole = points.agg(*[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).first()
    while any(len(n.rooms) > 1 for n in nodes):
        spans = points.agg(
            *[(F.max(F.when(n.inside, F.col(d))) - F.min(F.when(n.inside, F.col(d))))
              .alias(f"{i}{d}") for i, n in enumerate(nodes) for d in DIMENSIONS],
            *[F.sum(F.when(n.inside, F.col("weight")).otherwise(0)).alias(f"{i}")
              for i, n in enumerate(nodes)]).first()
        wanted = []
        for i, node in enumerate(nodes):
            widest = max(DIMENSIONS, key=lambda d: (spans[f"{i}{d}"] or 0) / (whole[d] or 1))
            half = node.rooms[:len(node.rooms) // 2]
            share = sum(half) / sum(node.rooms) if sum(node.rooms) else 0.5
            wanted.append((node, widest, share * (spans[f"{i}"] or 0)))
        below = []
        for (node, name, _), value in zip(wanted, _split_values(points, wanted)):
            half = len(node.rooms) // 2
            left = F.col(name) <= value
            below += [_Node(node.inside & left, node.rooms[:half], node.first),
                      _Node(node.inside & ~left, node.rooms[half:], node.first + half)]
        nodes = below
    for node in nodes:
        shard = F.when(node.inside, node.first).otherwise(shard)
    return shard


def _placed_first(heavy: list[int], light: float, shards: int) -> tuple[list[int], list[float]]:
    """A shard for every heavy point and the room left in each shard for the light ones."""
    loads, where = [0.0] * shards, []
    for weight in heavy:
        where.append(loads.index(min(loads)))
        loads[where[-1]] += weight
    level, open_ = 0.0, sorted(loads)
    for n in range(shards, 0, -1):  # fill up the n least loaded shards to one level
        level = (light + sum(open_[:n])) / n
        if level >= open_[n - 1]:
            break
    return where, [max(0.0, level - load) for load in loads]


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row.

    ``shards`` must be a power of two. A row's ``size`` is its text's UTF-8 bytes and one
    more; a NULL text counts as empty. Shards get near-equal sums of sizes (law
    ``bytes``), as far as equal texts, which share a shard, allow. ``slot`` numbers a
    shard's rows from 0 without gaps.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("the number of shards must be a power of two")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"),
        _spread("lang").alias("lang"), _spread("source").alias("source")))
    same = ["key", "text_crc32", "size"]
    points = rows.groupBy(*same).agg(F.sum("size").alias("weight"), F.min("lang").alias("lang"),
                                     F.min("source").alias("source"))
    points = saved(points.select(
        *same, "weight", _coordinate(F.least(F.log2("size") / 40, F.lit(0.999))).alias("_length"),
        _coordinate(F.col("lang")).alias("_lang"), _coordinate(F.col("source")).alias("_source")))
    total = points.agg(F.sum("weight")).first()[0] or 0
    heavy = (points.where(F.col("weight") > HEAVY * total)
             .orderBy(F.desc("weight"), "key").select("key", "weight").collect())
    where, rooms = _placed_first([r["weight"] for r in heavy],
                                 total - sum(r["weight"] for r in heavy), shards)
    light = points.where(F.col("weight") <= HEAVY * total)
    shard = _tree(light, rooms) if total else F.lit(0)
    if heavy:
        fixed = F.create_map(*[F.lit(x) for r, s in zip(heavy, where) for x in (r["key"], s)])
        shard = F.when(F.col("weight") > HEAVY * total, fixed[F.col("key")]).otherwise(shard)
    placed = saved(rows.join(points.select(*same, shard.cast("int").alias("shard")), same)
                   .select("doc_id", "size", "text_crc32", "shard",
                           F.pmod(F.xxhash64("doc_id", "key"), F.lit(4096)).alias("part")))

    # A shard's rows are numbered in 4096 parts, each starting after the ones before it.
    sizes = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("shard", "part", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")) - 1
    return (placed.withColumn("number", number).join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("number")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
