"""A quality filter: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model over bytes, with up to four
bytes of context. Counts, continuation counts, discounts and interpolation weights are
Spark aggregations and joins on the grams, spread by their hash. Documents are scored against one shard of the model at a time; a shard
holds a bounded number of grams, so each can be handed to every worker whatever the
size of the model.

Symbols, capitals, word lists and endless repetition read unlike trusted prose and cost
more bits a byte. Short texts scatter more widely than long ones, so a text's excess over
its language's median is weighted by the root of its length, and each language's
threshold is a quantile of that excess over trusted texts. These are a fifth of all trusted
texts, kept out of the model, since a model reads the texts it has counted more easily.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.grams import ORDER, BackoffModel, Scorer, count_grams
from venue_analytics.llm.tables import ready_for_texts, rows_with_ids, saved, written

#: Grams and contexts handed to the workers at once, about 50 MB.
SHARD_ROWS = 3_000_000
#: How far beyond the quantile of trusted texts a text's excess may lie. The excess of clean
#: texts scatters by about one, and a quantile of few texts lies below that of many.
MARGIN = 3.0


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _counts(texts: DataFrame) -> DataFrame:
    """``(gram, n)`` of every run of five bytes in all the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, n = count_grams(text_bytes(t.as_py()) for b in batches for t in b.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)],
                                         ["gram", "n"])

    return (texts.select("text").mapInArrow(count, "gram bigint, n bigint")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _context() -> Column:
    return F.shiftright("gram", 8)


def kneser_ney(texts: DataFrame) -> DataFrame:
    """The model as rows ``(length, gram, seen, bits)``.

    ``seen`` rows give the bits of a gram's last byte, the others those of backing off
    from a context of ``length`` bytes. Below the highest order a gram counts the
    distinct bytes that stand before it.
    """
    counts = {ORDER: saved(_counts(texts))}
    for k in range(ORDER - 1, 0, -1):
        counts[k] = saved(counts[k + 1].groupBy(
            F.col("gram").bitwiseAND(F.lit((1 << (8 * k)) - 1)).alias("gram"))
            .agg(F.count(F.lit(1)).alias("n")))
    rows, lower = [], None
    for k in range(1, ORDER + 1):
        once, twice, thrice, more = (counts[k].agg(*[F.count_if(F.col("n") == i)
                                                     for i in (1, 2, 3, 4)]).first())
        y = once / (once + 2 * twice) if once + twice else 0.5
        # Discounts of counts 1, 2 and more; small tables can leave one undefined.
        d = [min(max(v, 0.1), i - 0.05) for i, v in enumerate(
            (1 - 2 * y * twice / once if once else 0.5,
             2 - 3 * y * thrice / twice if twice else 1.0,
             3 - 4 * y * more / thrice if thrice else 1.5), 1)]
        taken = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        contexts = (counts[k].groupBy(_context().alias("context"))
                    .agg(F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("left")))
        probability = (counts[k].withColumn("context", _context()).join(contexts, "context")
                       .withColumn("p", (F.col("n") - taken) / F.col("total")))
        if lower is None:
            probability = probability.withColumn("p", F.col("p") + F.col("left") / 256)
        else:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << (8 * (k - 1))) - 1))
            probability = (probability.withColumn("short", shorter)
                           .join(lower.select(F.col("gram").alias("short"),
                                              F.col("p").alias("q")), "short")
                           .withColumn("p", F.col("p") + F.col("left") * F.col("q")))
        lower = saved(probability.select("gram", "p"))
        rows.append(lower.select(F.lit(k).alias("length"), "gram", F.lit(True).alias("seen"),
                                 (-F.log2("p")).alias("bits")))
        rows.append(contexts.select(F.lit(k - 1).alias("length"), F.col("context").alias("gram"),
                                    F.lit(False).alias("seen"), (-F.log2("left")).alias("bits")))
    return saved(reduce(DataFrame.unionByName, rows))


def _backoff_model(rows: DataFrame) -> BackoffModel:
    """The rows of one shard on the driver, as flat arrays to keep its memory low."""
    found = rows.select(F.when(F.col("seen"), F.col("length")).otherwise(-F.col("length") - 1)
                        .cast("tinyint").alias("kind"), "gram", F.col("bits").cast("float")).toArrow()
    kind, gram, bits = (found.column(c).to_numpy() for c in ("kind", "gram", "bits"))
    seen, escape = {}, {}
    for k in range(ORDER + 1):
        for table, code in ((seen, k), (escape, -k - 1)):
            at = (kind == code).nonzero()[0]
            at = at[np.argsort(gram[at])]
            if len(at):
                table[k] = gram[at].view(np.uint64), bits[at]
    return BackoffModel(seen, escape)


def bits_of_texts(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``docs`` columns ``doc_id, lang, n_bytes`` and the ``bits`` of every whole text.

    Grams are dealt to shards by the two bytes before the last, which a gram shares with
    all the grams and contexts that scoring it can need, but for the shortest; every
    shard has those. With several shards every row is numbered, so that its parts are
    added up and equal rows stay apart.
    """
    # An odd number, so that both bytes decide.
    shards = min(-(-model.count() // SHARD_ROWS) or 1, 1 << 16) | 1
    spark = docs.sparkSession
    docs = docs.select("doc_id", "lang", "text", F.monotonically_increasing_id().alias("row"))
    if shards > 1:
        docs = written(docs)
    before_last = (F.when(F.col("seen"), F.shiftright("gram", 8)).otherwise(F.col("gram"))
                   .bitwiseAND(F.lit(0xFFFF)))
    everywhere = F.col("length") <= F.when(F.col("seen"), 2).otherwise(1)
    parts = []
    for shard in range(shards):
        rows = model.where(everywhere | (before_last % shards == shard))
        shared = spark.sparkContext.broadcast(_backoff_model(rows))

        def score(batches: Iterator[pa.RecordBatch], shard: int = shard,
                  shared=shared) -> Iterator[pa.RecordBatch]:
            def costs(grams: np.ndarray) -> np.ndarray:
                own = (grams >> np.uint64(8)) % np.uint64(1 << 16) % np.uint64(shards) == shard
                bits = np.zeros((len(grams), 1))
                bits[own, 0] = shared.value.costs(grams[own])
                return bits

            scorer = Scorer(costs, 1)
            for batch in batches:
                texts = [text_bytes(t.as_py()) for t in batch.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("doc_id"), batch.column("lang"),
                     pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([float(b[0]) for b in scorer.totals(texts)], pa.float64())],
                    ["row", "doc_id", "lang", "n_bytes", "bits"])

        kind = docs.schema["doc_id"].dataType.simpleString()
        parts.append(docs.mapInArrow(
            score, f"row bigint, doc_id {kind}, lang string, n_bytes bigint, bits double"))
    scored = reduce(DataFrame.unionByName, parts)
    if len(parts) > 1:
        scored = (scored.groupBy("row", "doc_id", "lang", "n_bytes")
                  .agg(F.sum("bits").alias("bits")))
    return scored.drop("row")


def judge(docs: DataFrame, trusted: DataFrame, quantile: float = 0.998) -> DataFrame:
    """``doc_id, lang, perplexity, excess, kept`` for every row of ``docs``.

    ``trusted`` holds the ``doc_id`` of trusted documents. ``perplexity`` is per byte.
    A text is kept if its excess is at most ``MARGIN`` above its language's ``quantile``
    over trusted texts, or above that of all trusted texts if its language has none. An empty or NULL text has no perplexity and is not kept. Without trusted
    texts everything else is kept.
    """
    ready_for_texts(docs.sparkSession)
    docs = docs.select("doc_id", "lang", "text")
    trusted = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    judges = F.pmod(F.xxhash64("doc_id", F.lit("judge")), F.lit(5)) == 0
    model = kneser_ney(rows_with_ids(docs.where("text IS NOT NULL"), trusted.where(~judges)))
    scored = saved(bits_of_texts(docs, model))
    known = scored.join(trusted.where(judges), "doc_id", "left_semi").where("n_bytes > 0")
    rate = F.col("bits") / F.col("n_bytes")
    # Documents count alike, so a few very long ones don't decide the median.
    usual = _with_total(known, F.percentile_approx(rate, F.lit(0.5), F.lit(10000)).alias("median"))
    excess = (rate - F.col("median")) * F.sqrt("n_bytes")
    limits = _with_total(_beside(known, usual).withColumn("excess", excess),
                         F.percentile_approx("excess", F.lit(quantile), F.lit(10000))
                         .alias("limit"))
    judged = _beside(_beside(scored, usual), limits)
    inside = F.coalesce(excess <= F.col("limit") + MARGIN, F.lit(True))
    return judged.select(
        "doc_id", "lang", F.when(F.col("n_bytes") > 0, F.pow(F.lit(2.0), rate)).alias("perplexity"),
        F.when(F.col("n_bytes") > 0, excess).alias("excess"),
        ((F.col("n_bytes") > 0) & inside).alias("kept"))


def _with_total(rows: DataFrame, figure: Column) -> DataFrame:
    """``figure`` by language, and over all rows where ``every`` is true."""
    return saved(rows.groupBy("lang").agg(figure).withColumn("every", F.lit(False))
                 .unionByName(rows.groupBy().agg(figure).select(
                     F.lit(None).cast("string").alias("lang"), "*", F.lit(True).alias("every"))))


def _beside(rows: DataFrame, figures: DataFrame) -> DataFrame:
    """Each row with its language's figure, or the one over all if it has none."""
    name = (set(figures.columns) - {"lang", "every"}).pop()
    own = figures.where("NOT every AND lang IS NOT NULL").select("lang", F.col(name).alias("_own"))
    every = figures.where("every").select(F.col(name).alias("_all"))
    return (rows.join(F.broadcast(own), "lang", "left").join(F.broadcast(every), how="left")
            .withColumn(name, F.coalesce("_own", "_all")).drop("_own", "_all"))
