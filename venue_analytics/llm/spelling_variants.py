"""Spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Two such words have almost the same letter counts: as vectors these lie at most two apart
(squared). The distances of many words at once are one matrix product, ``|a|^2 + |b|^2 - 2ab``.
Only words in the same block are multiplied. One edit leaves the first or the last half of a
word as it was, so blocks share a length, give or take one, and one of these halves. Pairs that
are near enough by counts are then compared letter by letter, so the result is exact.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.tables import ready_for_texts, written

#: Words counted in a task before they are handed on.
COUNTED_WORDS = 400_000
#: Words of a block that are compared in one task; larger blocks are sliced.
SLICE = 1024
#: Words multiplied at once, and with how many others at a time.
PILE, STRIP = 1024, 512
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The column of each letter in the matrix of counts; the last one is for places after the end.
_LETTER = np.full(256, 90)
_LETTER[ord("a"):ord("z") + 1] = range(26)
_LETTER[0xC0:] = range(26, 90)


def word_counts(docs: DataFrame, shortest: int, slip: int | None = None) -> DataFrame:
    """``word, n``: runs of Latin letters with ``shortest`` letters or more, A to Z lower-cased.

    With ``slip``, some words are misspelt on purpose, which gives known variants to look for:
    with h the CRC-32 of ``<doc_id>:<word>``, the word loses its letter number h modulo its
    length if ``slip`` divides h.
    """
    letters = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()

        def batch_of_words() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()),
                                                pa.array(words.values(), pa.int64())], ["word", "n"])
            words.clear()
            return found

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                found = letters.findall((text.as_py() or b"").translate(_LOWER).decode("utf-8", "replace"))
                if slip is None:
                    words.update(found)
                    continue
                start = zlib.crc32(f"{doc_id.as_py()}:".encode())
                for word, n in Counter(found).items():
                    h = zlib.crc32(word.encode(), start)
                    if h % slip == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < shortest:
                            continue
                    words[word] += n
            if len(words) > COUNTED_WORDS:
                yield batch_of_words()
        yield batch_of_words()

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _blocks(words: DataFrame) -> DataFrame:
    """Every word in each of its blocks: ``length, block, tail, slice, word, n``.

    A block of length m holds words of m and of m - 1 letters with the same first
    ``(m - 1) / 2`` letters or, if ``tail``, the same last letters, as many as remain without
    these and one more. A large block is cut into slices, and every two slices meet in a block
    of their own; only there ``slice`` isn't NULL.
    """
    letters = F.char_length("word")
    m, head = F.col("length"), F.expr("(length - 1) div 2")
    tail = m - 1 - head
    keyed = (words.select("word", "n", F.explode(F.array(letters, letters + 1)).alias("length"))
             .withColumn("tail", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("block", F.xxhash64(m, "tail", F.when(F.col("tail"), F.substring(
                 "word", -tail, tail)).otherwise(F.substring("word", F.lit(1), head)))))
    large = (keyed.groupBy("block").count().where(F.col("count") > 2 * SLICE)
             .select("block", F.ceil(F.col("count") / SLICE).cast("int").alias("slices")))
    split = keyed.join(large, "block", "left")
    own = F.pmod(F.xxhash64("word", F.lit("slice")), F.col("slices")).cast("int")
    pieces = (split.where("slices IS NOT NULL").withColumn("slice", own)
              .withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
              .withColumn("block", F.xxhash64("block", F.least("slice", "other"),
                                              F.greatest("slice", "other")))
              .withColumn("slice", F.when(F.col("slice") != F.col("other"), F.col("slice"))))
    columns = ["length", "block", "tail", "slice", "word", "n"]
    return (split.where("slices IS NULL").withColumn("slice", F.lit(None).cast("int"))
            .select(columns).unionByName(pieces.select(columns)))


def near_pairs(words: list[str], m: int, blocks: np.ndarray, tails: np.ndarray,
               slices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places ``a, b`` of words of the same block that are one edit apart, ``a`` of ``m`` letters.

    Every such pair is given once over all blocks: blocks of words that end alike leave out
    pairs that also begin alike, and where slices meet (``slices`` from 0), those of one slice.
    """
    codes = np.array(words, f"<U{m}").view(np.uint32).reshape(-1, m)
    full = codes[:, -1] > 0
    places = np.arange(len(words))[:, None] * 91 + _LETTER[codes]
    counts = np.bincount(places.ravel(), minlength=91 * len(words)).reshape(-1, 91)[:, :90]
    counts = counts.astype(np.float32 if m < 2000 else np.float64)  # exact sums
    norms = (counts ** 2).sum(1)
    pairs = []
    for low in range(0, len(words), STRIP):
        strip = slice(low, low + STRIP)
        apart = norms[strip, None] + norms - 2 * counts[strip] @ counts.T
        a, b = np.nonzero((apart <= 2) & (blocks[strip, None] == blocks))
        pairs.append((a + low, b))
    a, b = map(np.concatenate, zip(*pairs))
    kept = full[a] & (~full[b] | (a < b)) & ((slices[a] < 0) | (slices[a] != slices[b]))
    a, b = a[kept], b[kept]
    same = codes[a] == codes[b]
    before = np.logical_and.accumulate(same, 1).sum(1)
    after = np.logical_and.accumulate((codes[a, 1:] == codes[b, :-1])[:, ::-1], 1).sum(1)
    near = np.where(full[b], same.sum(1) == m - 1, before + after >= m - 1)
    near &= ~tails[a] | (before < (m - 1) // 2)
    return a[near], b[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words of each word, from rows sorted by length and block."""
    def pairs(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lengths, blocks = rows.column("length").to_numpy(), rows.column("block").to_numpy()
        starts = np.flatnonzero(np.diff(lengths, prepend=-1) | np.diff(blocks, prepend=blocks[0] - 1))
        ends = np.append(starts[1:], len(lengths))
        low = 0
        while low < len(starts):
            # Whole blocks of one length, as many as fit in a pile, one at least.
            high = low + 1
            while (high < len(starts) and lengths[starts[high]] == lengths[starts[low]]
                   and ends[high] - starts[low] <= PILE):
                high += 1
            pile = rows.slice(starts[low], ends[high - 1] - starts[low])
            low = high
            if pile.num_rows == 1:
                continue
            word, n = pile.column("word"), pile.column("n")
            a, b = near_pairs(word.to_pylist(), int(pile.column("length")[0].as_py()),
                              pile.column("block").to_numpy(),
                              pile.column("tail").to_numpy(zero_copy_only=False),
                              pile.column("slice").fill_null(-1).to_numpy())
            one, other = pa.array(np.append(a, b)), pa.array(np.append(b, a))
            yield pa.RecordBatch.from_arrays([word.take(one), word.take(other), n.take(other)],
                                             ["word", "near", "near_n"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last block of a batch may go on in the next one, so it is held back.
        blocks = batch.column("block").to_numpy()
        cut = len(blocks) - int(np.argmax(blocks[::-1] != blocks[-1]))
        if (blocks == blocks[-1]).all():
            cut = 0
        if held and (cut or held[-1].column("block")[-1].as_py() != blocks[0]):
            whole = held + ([batch.slice(0, cut)] if cut else [])
            yield from pairs(pa.Table.from_batches(whole).combine_chunks().to_batches()[0])
            held = []
        elif cut:
            yield from pairs(batch.slice(0, cut))
        held.append(batch.slice(cut))
    if held:
        yield from pairs(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def spelling_variants(words: DataFrame, margin: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``).

    ``words`` holds each word once, with its count. ``n_near`` counts the words that are one
    edit away. ``form`` is the most frequent of them (equal ones: the first in code-point
    order) if it is ``margin`` times as frequent as the word; else it is NULL. ``root`` is where
    forms lead in the end, the word itself if it has none. NULL and empty words are left out.
    """
    ready_for_texts(words.sparkSession)
    words = written(words.select("word", "n").where("word <> ''"))
    rows = (_blocks(words).repartition("length", "block").sortWithinPartitions("length", "block"))
    found = (rows.mapInArrow(_compare, "word string, near string, near_n bigint")
             .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                  F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top")))
    form_n = -F.col("top.less")
    forms = written(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form_n >= margin * F.col("n"), F.struct(F.col("top.near").alias("word"),
                                                       form_n.alias("n"))).alias("form")))
    # Each round doubles the steps taken along the forms; counts grow with every step.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form.word").alias("root"))
    while True:
        roots = written(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if not roots.join(further, "root", "left_semi").limit(1).count():
            break
        roots = (roots.join(further, "root", "left")
                 .select("word", F.coalesce("further", "root").alias("root")))
    return (forms.join(roots, "word", "left")
            .select("word", F.col("form.word").alias("form"),
                    F.coalesce("root", "word").alias("root"), "n", "n_near",
                    F.col("form.n").alias("form_n")))
