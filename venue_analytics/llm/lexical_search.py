"""Ranked search: the documents that score highest for each of many queries.

The documents are indexed in ranges, each as a K2-treap: a quadtree over the grid of terms and
documents that stores only filled cells, with the greatest impact in each. A query follows its
terms' rows down the tree together. The greatest impacts of its cells add up to a bound on what
any document of a range can score, so the range with the highest bound is opened first, and the
search ends when no bound reaches the results it has. The results are exact.

Scores are whole numbers: a term's weight is the logarithm of its rarity, and its occurrences
count less the more there are and the longer the document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.tables import ready_for_texts, saved
from venue_analytics.operators.ranking import top_k_per_group

#: Distinct terms of the queries that are answered together; they are sent to all workers.
BLOCK_TERMS = 200_000
#: Filled cells of one tree, about 100 MB while it is built.
TREE_CELLS = 1_500_000
#: Ranges opened at a time.
STEP = 128
#: ASCII letters and digits belong to terms, as does all that isn't ASCII.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32
                    for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order; only A to Z are lower-cased."""
    return (text or b"").translate(_TERM_BYTES).split()


class Treap:
    """Filled cells of the grid (rows are terms, columns documents), level by level.

    At level ``l`` a cell covers ``2**l`` rows and columns. Keys hold the column above the row.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        order = np.argsort(keys := (columns << 32) | rows)
        keys, most = keys[order], impacts[order]
        self.levels = [(keys, most)]
        while keys[-1] >> 32 >= STEP:
            keys = ((keys >> 33) << 32) | ((keys & 0xFFFFFFFF) >> 1)
            order = np.argsort(keys, kind="stable")
            keys, most = keys[order], most[order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            keys, most = keys[first], np.maximum.reduceat(most, first)
            self.levels.append((keys, most))

    def bounds(self, level: int, columns: np.ndarray, rows: np.ndarray,
               times: np.ndarray) -> np.ndarray:
        """The sum over ``rows`` of each column's impact, ``times`` often."""
        keys, most = self.levels[level]
        wanted = (columns[:, None] << 32) | rows
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, most[at], 0) @ times

    def best(self, rows: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``k`` highest scores above 0, equal ones by column."""
        paths = []
        for level in range(len(self.levels)):
            cells, where = np.unique(rows >> level, return_inverse=True)
            paths.append((cells, np.bincount(where, times, len(cells)).astype(np.int64)))
        top = len(self.levels) - 1
        columns = np.arange((self.levels[top][0][-1] >> 32) + 1)
        none = np.zeros(0, np.int64)
        open_ = [(none, none)] * top + [(columns, self.bounds(top, columns, *paths[top]))]
        found, scores = none, none
        while any(len(c) for c, _ in open_):
            level = max(range(top + 1), key=lambda l: open_[l][1].max(initial=-1))
            columns, bounds = open_[level]
            # With k results, only a higher score or an equal one further left can enter.
            least, last = (scores[-1], found[-1]) if len(scores) == k else (1, np.inf)
            hopeful = (bounds > least) | ((bounds == least) & (columns << level < last))
            columns, bounds = columns[hopeful], bounds[hopeful]
            if level == 0 or not len(columns):
                open_[level] = none, none
                found, scores = np.append(found, columns), np.append(scores, bounds)
                order = np.lexsort((found, -scores))[:k]
                found, scores = found[order], scores[order]
                continue
            order = np.argsort(-bounds, kind="stable")
            first, rest = order[:STEP], order[STEP:]
            open_[level] = columns[rest], bounds[rest]
            below = (columns[first][:, None] * 2 + [0, 1]).ravel()
            more = self.bounds(level - 1, below, *paths[level - 1])
            open_[level - 1] = (np.append(open_[level - 1][0], below[more > 0]),
                                np.append(open_[level - 1][1], more[more > 0]))
        return found, scores


def postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, term, tf`` of every document with a term: its length, and its wanted terms."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, found = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms_of(text.as_py())
                lengths.append(len(words))
                found.append([i for i in map(number, words) if i is not None])
            sizes = np.array([len(f) for f in found], np.int64)
            keys, tf = np.unique((np.repeat(np.arange(len(found)), sizes) << 32)
                                 | np.concatenate([np.zeros(0, np.int64),
                                                   *(np.array(f, np.int64) for f in found)]),
                                 return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(found) + 1) << 32), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(keys & 0xFFFFFFFF, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(tf, pa.int32()))],
                ["doc_id", "n", "term", "tf"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(count, f"doc_id {kind}, n bigint, term array<int>, tf array<int>")
            .where("n > 0"))


def _search_block(docs: DataFrame, queries: list[tuple[int, object, Counter]], kind: str,
                  k: int) -> DataFrame:
    """The best ``k`` documents of every range of documents, for each of the queries."""
    names = sorted({t for _, _, terms in queries for t in terms})
    found = saved(postings(docs, {t: i for i, t in enumerate(names)}))
    size, total = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(found.select(F.explode("term").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * holders.get(i, 0) + 1)))
                        for i in range(len(names))], np.int64)
    # Rows of like weight stand together, so that a cell's greatest impact fits all of them.
    place = np.empty(len(names), np.int64)
    place[np.argsort(weights, kind="stable")] = np.arange(len(names))
    number = {t: int(place[i]) for i, t in enumerate(names)}
    wanted = [(q, np.array([number[t] for t in terms], np.int64),
               np.array(list(terms.values()), np.int64)) for q, _, terms in queries]
    shared = docs.sparkSession.sparkContext.broadcast((weights, place, wanted))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Treap]]:
        """Trees over as many documents as fit in one, and those documents' ids."""
        weights, place, _ = shared.value
        ids, rows, columns, impacts, cells = [], [], [], [], 0

        def tree() -> tuple[pa.Array, Treap]:
            return pa.concat_arrays(ids), Treap(*map(np.concatenate, (rows, columns, impacts)))

        for batch in batches:
            terms, tf = (batch.column(c).flatten().to_numpy().astype(np.int64)
                         for c in ("term", "tf"))
            sizes = batch.column("term").value_lengths().to_numpy()
            length = 75 + 25 * batch.column("n").to_numpy() * size // total
            impact = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(length, sizes)))
            at = np.repeat(np.arange(len(sizes)) + sum(map(len, ids)), sizes)
            some = impact > 0
            ids.append(batch.column("doc_id"))
            rows.append(place[terms[some]])
            columns.append(at[some])
            impacts.append(impact[some])
            cells += int(some.sum())
            if cells >= TREE_CELLS:
                yield tree()
                ids, rows, columns, impacts, cells = [], [], [], [], 0
        if cells:
            yield tree()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tree in trees(batches):
            for query, rows, times in shared.value[2]:
                columns, scores = tree.best(rows, times, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(columns), query)), ids.take(pa.array(columns)),
                     pa.array(scores)], ["query", "doc_id", "score"])

    # Documents of a range are in order, so equal scores can go by place.
    return (found.sortWithinPartitions(F.asc_nulls_last("doc_id"))
            .mapInArrow(search, f"query bigint, doc_id {kind}, score bigint"))


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item.

    All documents are ranked for every row of ``items``; equal scores go by ascending
    ``doc_id``, those without one last. Documents that score 0 are left out, so an item whose
    text is NULL, empty or holds no known term gives no rows. A repeated item gives its results
    again. Items are answered in blocks, each of at most ``BLOCK_TERMS`` distinct terms or one
    item; every block reads all documents.
    """
    spark = docs.sparkSession
    ready_for_texts(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    results = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {kind}, score bigint")

    def answers(block: list[tuple[int, object, Counter]]) -> DataFrame:
        names = spark.createDataFrame([(q, item) for q, item, _ in block],
                                      f"query bigint, item_id {item_type}")
        best = top_k_per_group(_search_block(docs, block, kind, k), ["query"], order, k)
        return best.join(names, "query").select("item_id", "rank", "doc_id", "score")

    block, terms = [], set()
    for query, item in enumerate(items.select("item_id", F.encode("text", "UTF-8").alias("text"))
                                 .toLocalIterator()):
        own = Counter(terms_of(item["text"]))
        if block and len(terms | own.keys()) > BLOCK_TERMS:
            results = results.unionByName(answers(block))
            block, terms = [], set()
        if own:
            block.append((query, item["item_id"], own))
            terms |= own.keys()
    return results.unionByName(answers(block)) if block else results
