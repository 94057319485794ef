"""Packing documents into training sequences with a grouping genetic algorithm.

The genes of a solution are its sequences, each a group of pieces. A child takes one
parent's sequences, is given some of the fullest sequences of the other, loses its own
sequences that repeat a piece, and has the displaced pieces put back by best fit.

Pieces are dealt to islands of bounded size that evolve on their own, one group of a
Spark job each. After each epoch an island's sequences that are full enough are settled.
The pieces of the others migrate, still grouped, and evolve again with those of other
islands, so sequences that one island could not fill meet new pieces.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.tables import saved

ISLAND_PIECES = 4000
POPULATION = 6
GENERATIONS = 24
#: Share of a sequence that may stay empty when it settles, by epoch; all settle in the last.
SLACK = (0.0005, 0.002, 0.01, 1.0)


class Bins:
    """Groups of pieces, found by the room they have left."""

    def __init__(self, sizes: list[int], capacity: int) -> None:
        self.sizes, self.capacity = sizes, capacity
        self.by_room: dict[int, list[list[int]]] = {}
        self.rooms = 0  # bit r is set if some group has room r

    def add(self, group: list[int], room: int) -> None:
        self.by_room.setdefault(room, []).append(group)
        self.rooms |= 1 << room

    def best_fit(self, pieces: list[int]) -> None:
        """Put every piece where the least room stays, or in a group of its own."""
        for piece in pieces:
            size = self.sizes[piece]
            fitting = self.rooms >> size
            if not fitting:
                self.add([piece], self.capacity - size)
                continue
            left = (fitting & -fitting).bit_length() - 1
            groups = self.by_room[size + left]
            group = groups.pop()
            if not groups:
                self.rooms ^= 1 << (size + left)
            group.append(piece)
            self.add(group, left)

    def groups(self) -> list[list[int]]:
        return [g for groups in self.by_room.values() for g in groups]


def _fill(group: list[int], sizes: list[int]) -> int:
    return sum(map(sizes.__getitem__, group))


def _worth(groups: list[list[int]], sizes: list[int]) -> tuple[int, int]:
    """Fewer groups are better, then unevenly filled ones, which leave room together."""
    return -len(groups), sum(_fill(g, sizes) ** 2 for g in groups)


def _child(own: list[list[int]], other: list[list[int]], sizes: list[int], capacity: int,
           rng: random.Random) -> list[list[int]]:
    fullest = sorted(other, key=lambda g: _fill(g, sizes), reverse=True)[:max(1, len(other) // 2)]
    given = rng.sample(fullest, max(1, len(fullest) // 2))
    present = set().union(*given)
    bins, displaced = Bins(sizes, capacity), []
    for group in given:
        bins.add(list(group), capacity - _fill(group, sizes))
    for group in own:
        room = capacity - _fill(group, sizes)
        # Groups with room are opened now and then, so that their pieces can mix.
        if present.isdisjoint(group) and not (room > capacity // 500 and rng.random() < 0.5):
            bins.add(list(group), room)
        else:
            displaced += [p for p in group if p not in present]
    displaced.sort(key=lambda p: sizes[p] * rng.uniform(0.9, 1.0), reverse=True)
    bins.best_fit(displaced)
    return bins.groups()


def evolve(sizes: list[int], capacity: int, seed: int,
           settlers: list[list[int]] | None = None) -> list[list[int]]:
    """Group pieces of the given sizes into as few groups as found, none above ``capacity``.

    ``settlers`` is a grouping that came with the pieces and joins the first population.
    The search ends early at the least possible number of groups.
    """
    rng = random.Random(seed)
    order = sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)
    population = [settlers] if settlers else []
    while len(population) < POPULATION:
        bins = Bins(sizes, capacity)
        spread = 0.3 * (len(population) - bool(settlers)) / POPULATION
        bins.best_fit(sorted(order, key=lambda p: sizes[p] * rng.uniform(1 - spread, 1.0),
                             reverse=True))
        population.append(bins.groups())
    ranked = sorted(((_worth(g, sizes), i, g) for i, g in enumerate(population)), reverse=True)
    least = -(-sum(sizes) // capacity)
    for step in range(GENERATIONS):
        if len(ranked[0][2]) <= least:
            break
        one, two = rng.sample(ranked, 2)
        child = _child(max(one, two)[2], min(one, two)[2], sizes, capacity, rng)
        ranked.append((_worth(child, sizes), POPULATION + step, child))
        ranked = sorted(ranked, reverse=True)[:POPULATION]
    return ranked[0][2]


def _island(epoch: int, slack: float, capacity: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The task of one island: group its pieces and say which sequences settle."""

    def island(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "length"]).reset_index(drop=True)
        came = ([list(g) for g in rows.groupby("sequence_id").indices.values()]
                if epoch else None)
        groups = evolve(rows["length"].tolist(), capacity, int(key[0]), came)
        length = rows["length"].to_numpy()
        group, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        done = np.zeros(len(rows), bool)
        for number, members in enumerate(groups):
            ends = np.cumsum(length[members])
            group[members] = number
            offset[members] = ends - length[members]
            done[members] = slack >= 1 or ends[-1] >= capacity * (1 - slack)
        return rows.assign(sequence_id=((epoch * (1 << 36) + int(key[0])) << 20) + group,
                           offset=offset, settled=done)

    return island


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each stands among sequences.

    ``pieces`` has ``length`` (1 to ``capacity``) and a key ``doc_id, piece``, by which
    they are dealt out. Offsets run without gaps from 0 in each sequence.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    left = saved(pieces.select(*names, F.lit(-1).cast("long").alias("sequence_id")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema)
    settled = []
    for epoch, slack in enumerate(SLACK):
        count = left.count()
        if not count:
            break
        islands = -(-count // ISLAND_PIECES)
        # Migrating groups stay together: from the second epoch on, the group is dealt.
        dealt = F.xxhash64("doc_id", "piece") if not epoch else F.xxhash64("sequence_id")
        packed = saved(left.groupBy(F.pmod(dealt, F.lit(islands)).alias("island"))
                       .applyInPandas(_island(epoch, slack, capacity),
                                      f"{fields}, offset bigint, settled boolean"))
        settled.append(packed.where("settled").drop("settled"))
        left = packed.where("NOT settled").drop("settled", "offset")
    total = settled[0] if settled else left.withColumn("offset", F.lit(0).cast("long"))
    for part in settled[1:]:
        total = total.unionByName(part)
    return total
