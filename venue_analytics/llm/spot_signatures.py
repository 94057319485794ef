"""Document fingerprints made of spot signatures.

Common words such as articles and forms of "to be" are spread over any prose but rare in
menus and lists. Each one anchors a signature: the chain of the next content words. A
fingerprint is the sorted bag of a text's signatures, and two fingerprints are as alike
as the Jaccard similarity of their bags. Bags are compared only if their sizes allow the
wanted similarity.

Texts without common words still get signatures: the start of a text is an anchor, and
so is every eighth content word since the last anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.shingles import NON_LETTERS, jaccard, mix, word_hashes
from venue_analytics.llm.tables import ready_for_texts

CHAIN = 3
REACH = 8
#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be by for from in is it of on that the this to was with
als auf das dem den der die ein eine im in ist mit nicht sich sie und von zu
au aux avec dans de des du elle en est et il la le les par pas pour que qui sur un une
al como con de del el en es esta las lo los no para por que se su un una y
"""
_COMMON = np.unique(word_hashes(COMMON_WORDS, NON_LETTERS))


def signatures(text: str | None) -> np.ndarray:
    """The sorted 32-bit signatures of a text; the repeats of a signature are told apart."""
    words = word_hashes(text, NON_LETTERS)
    if not len(words):
        return np.zeros(0, np.uint32)
    at = np.minimum(np.searchsorted(_COMMON, words), len(_COMMON) - 1)
    common = _COMMON[at] == words
    content = words[~common]
    if not len(content):
        content = words  # nothing but common words: chain these
        common = np.zeros(len(words), bool)
    # The content word that each anchor's chain starts with.
    after = (np.cumsum(~common) - (~common))[common]
    place = np.arange(len(content))
    last = np.zeros(len(content), np.int64)
    last[after[after < len(content)]] = after[after < len(content)]
    since = place - np.maximum.accumulate(last)
    starts = np.unique(np.concatenate([after[after < len(content)],
                                       (since % REACH == 0).nonzero()[0]]))
    padded = np.concatenate([content, np.zeros(CHAIN - 1, np.uint64)])
    chain = np.zeros(len(starts), np.uint64)
    for k in range(CHAIN):
        chain = mix(chain * np.uint64(31) + padded[starts + k])
    chain.sort()
    first = np.ones(len(chain), bool)
    first[1:] = chain[1:] != chain[:-1]
    run = np.arange(len(chain))
    repeat = run - np.maximum.accumulate(np.where(first, run, 0))
    return np.unique((mix(chain + repeat.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32))


def fingerprint(bag: np.ndarray) -> str:
    """The bag as text, eight hexadecimal digits a signature."""
    return bag.astype(">u4").tobytes().hex()


def bag_of(fingerprint_text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint_text), ">u4").astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two bags, or 0 if their sizes rule out ``least``.

    Two empty bags are alike.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    shared, union = jaccard(a, b)
    return shared / union


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` in ranges of ascending ``doc_id``, each range followed by the next row.

    Adds ``part``, the range, and ``extra``, true for the row that only follows. The last
    range is followed by the first row. Ranges are cut at quantiles of ``doc_id``, so
    only these bounds pass through the driver.
    """
    spark = docs.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))) * 2
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)
                    .alias("cuts")).first()["cuts"] if parts > 1 else []
    cuts = sorted(set(cuts or []))
    part = F.lit(0)
    if cuts:
        at = F.array_position(F.transform(F.array(*map(F.lit, cuts)), lambda c: c >= F.col("doc_id")),
                              F.lit(True)).cast("int")
        part = (F.when(F.col("doc_id").isNull(), 0).when(at > 0, at - 1)
                .otherwise(F.lit(len(cuts))))
    ids = docs.where("doc_id IS NOT NULL").select("doc_id", part.alias("part")).groupBy("part").agg(F.min("doc_id").alias("id"))
    firsts = sorted((r["part"], r["id"]) for r in ids.collect())
    follows = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    before = F.lit(None).cast("int")
    if follows:
        pairs = F.create_map(*[F.lit(x) for pair in follows.items() for x in pair])
        before = pairs[F.col("doc_id")]
    own = F.struct(part.alias("part"), F.lit(False).alias("extra"))
    other = F.struct(before.alias("part"), F.lit(True).alias("extra"))
    return (docs.withColumn("_in", F.explode(F.when(before.isNull(), F.array(own))
                                             .otherwise(F.array(own, other))))
            .select("*", "_in.part", "_in.extra").drop("_in"))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprints(docs: DataFrame) -> DataFrame:
    """A fingerprint of every whole text and of an edited copy, and how alike they are.

    ``docs`` has ``doc_id`` and ``text``; NULL texts count as empty. Rows without a
    ``doc_id`` come first, and if nothing follows the last of them it counts as followed
    by an empty text. The edited copy ends in the start of the next document's text
    (by ``doc_id``; the first follows the last). Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    ready_for_texts(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    ranged = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    ordered = (ranged.repartition("part")
               .sortWithinPartitions("part", "extra", "doc_id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
                 pa.float64()]
        held = None

        def row(text: str, bag: np.ndarray) -> tuple:
            copy = edited(held[1], text)
            copied = signatures(copy)
            sha = hashlib.sha256(copy.encode("utf-8", "surrogatepass")).hexdigest()
            return (held[0], len(held[1]), sha, fingerprint(held[3]), fingerprint(copied),
                    likeness(held[3], copied), likeness(held[3], bag))

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              names)

        for batch in batches:
            types[0] = batch.column("doc_id").type
            rows = []
            for doc, text, part, extra in zip(*(batch.column(c).to_pylist() for c in
                                                ("doc_id", "text", "part", "extra"))):
                bag = signatures(text)
                if held:
                    rows.append(row(text, bag) if held[2] == part else row("", signatures("")))
                held = None if extra else (doc, text, part, bag)
            yield table(rows)
        if held:
            yield table([row("", signatures(""))])

    return ordered.select("doc_id", "text", "part", "extra").mapInArrow(
        compare, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
