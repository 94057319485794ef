"""Language identification by prediction by partial matching.

For every language a tree of byte contexts, up to four bytes deep, holds how often each
byte followed. The next byte costs the code length that the deepest matching context
gives it; a context that never saw the byte costs its escape probability and the next
shorter one is asked. The language whose frozen tree codes the whole text in the fewest
bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from venue_analytics.llm.grams import ORDER, BackoffModel, Scorer, count_grams, suffixes
from venue_analytics.llm.tables import ready_for_texts

UNDETERMINED = "und"
_LETTER = np.ones(256, bool)
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = False


def letters(text: str | None) -> np.ndarray:
    """A text's lower-cased letters as UTF-8, with one space for whatever stands between words."""
    raw = (text or "").lower().encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    inside = _LETTER[data]
    if len(data) and not inside.all():
        data = np.where(inside, data, np.uint8(32))
        gap = ~inside
        gap[1:] &= ~inside[:-1]
        gap[0] = not inside[0]
        data = data[~gap]
    return data if any(map(str.isalpha, text or "")) else data[:0]


def context_tree(grams: np.ndarray, counts: np.ndarray) -> BackoffModel:
    """Code lengths from counted grams: escape probabilities by the number of distinct
    bytes a context has seen (method C)."""
    seen, escape = {}, {}
    for k in range(ORDER, 0, -1):
        keys, at = np.unique(suffixes(grams, k), return_inverse=True)
        n = np.bincount(at, counts, len(keys))
        contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, distinct = np.bincount(of, n), np.bincount(of)
        seen[k] = keys, -np.log2(n / (total + distinct)[of])
        escape[k - 1] = contexts, -np.log2(distinct / (total + distinct))
    return BackoffModel(seen, escape)


def train(labelled: DataFrame, texts_per_language: int) -> dict[str, BackoffModel]:
    """A context tree for each language of ``labelled`` (``doc_id, text, lang``).

    About ``texts_per_language`` whole texts of each language are drawn by a hash of
    ``doc_id``, which bounds the trees; rows without text or language teach nothing.
    """
    ready_for_texts(labelled.sparkSession)
    labelled = (labelled.select("doc_id", "text", "lang")
                .where(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).toPandas()
    if not len(sizes):
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.itertuples(index=False)
                           for x in (lang, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = count_grams(letters(t) for t in texts)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    counted = (labelled.where(draw < share[F.col("lang")]).select("lang", "text")
               .mapInPandas(count, "lang string, gram bigint, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    trees = {}
    for lang in counted.column("lang").unique().to_pylist():
        rows = counted.filter(pc.equal(counted.column("lang"), lang))
        trees[lang] = context_tree(rows.column("gram").to_numpy().view(np.uint64),
                                   rows.column("n").to_numpy())
    return trees


def identify(docs: DataFrame, models: dict[str, BackoffModel],
             names: tuple[str, ...] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with a predicted language and its score, read off the whole text alone.

    The score is the winner's share of probability when all languages are equally
    likely beforehand. A text that is NULL or has no letter gets ``und`` and 0, as
    does every text if there are no models. ``names`` are the new columns; others
    of those names are replaced. With a third name, that column gets the bits a byte that
    the winner needs, which is high for texts in none of the languages, and NULL for ``und``.
    """
    ready_for_texts(docs.sparkSession)
    languages = sorted(models)
    shared = docs.sparkSession.sparkContext.broadcast([models[k] for k in languages])
    kept = docs.drop(*names)
    columns = kept.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        scorer = Scorer(lambda g: np.stack([t.costs(g) for t in trees], axis=1), len(trees))
        for batch in batches:
            texts = [letters(t.as_py()) for t in batch.column("text")]
            best, score, rate = [], [], []
            for text, bits in zip(texts, scorer.totals(texts) if trees else texts):
                known = bool(len(text) and trees)
                at = int(bits.argmin()) if known else 0
                best.append(languages[at] if known else UNDETERMINED)
                score.append(float(1 / np.exp2(np.maximum(bits[at] - bits, -1000)).sum())
                             if known else 0.0)
                rate.append(float(bits[at]) / len(text) if known else None)
            found = [pa.array(best, pa.string()), pa.array(score, pa.float64()),
                     pa.array(rate, pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), *found[:len(names)]], [*columns, *names])

    added = [StructField(n, t()) for n, t in zip(names, (StringType, DoubleType, DoubleType))]
    return kept.mapInArrow(predict, StructType([*kept.schema, *added]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from training: a third of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
