"""Documents as token ids, cut into pieces no longer than a training sequence."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from venue_analytics.llm.tables import ready_for_texts

END_OF_TEXT = 0
WORD_END = "</w>"
_OTHER, _SPACE, _LETTER, _DIGIT, _SYMBOL = range(5)


def _classes() -> np.ndarray:
    """The class of each byte of lower-case Latin text; ``_OTHER`` needs a closer look."""
    table = np.full(256, _OTHER, np.uint8)
    table[33:127] = _SYMBOL
    table[48:58] = _DIGIT
    table[97:123] = _LETTER
    table[[32, 9, 10, 11, 12, 13]] = _SPACE
    table[128:192] = table[0xC3:0xCA] = _LETTER  # letters up to U+024F take two bytes
    table[ord("'")] = _OTHER
    return table


_CLASS = _classes()
_NOT_PLAIN = re.compile("[\u0130\u00d7\u00f7]|<\\|")


def marked_words(text: str) -> str | None:
    """The lower-case words of a plain Latin text, each ended by a line break.

    A word is a run of letters, a run of symbols or one digit. None if the text has
    apostrophes or characters that take more than lower-casing.
    """
    if _NOT_PLAIN.search(text):
        return None
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    kind = _CLASS[data]
    if not kind.all():
        return None
    shown = kind != _SPACE
    ends = shown.copy()
    ends[:-1] &= (kind[1:] != kind[:-1]) | (kind[:-1] == _DIGIT)
    place = np.cumsum(shown.astype(np.int64) + ends)
    out = np.full(int(place[-1]) if len(place) else 0, 10, np.uint8)
    out[(place - 1 - ends)[shown]] = data[shown]
    return out.tobytes().decode()


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids of whole texts under a lower-casing byte-pair tokenizer with word ends.

    Plain Latin texts, the bulk of most corpora, go through the same merges as ranks, with
    a line break as the mark of a word's end, which takes a fraction of the time; the
    tokenizer itself takes all other texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        byte = _byte_characters()
        special = {t["content"] for t in rules["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token.removesuffix(WORD_END)))
                 + b"\n" * token.endswith(WORD_END): number
                 for token, number in rules["model"]["vocab"].items() if token not in special}
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks,
                                        special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        words = marked_words(text)
        if words is None:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            found = self.merges.encode_ordinary(words)
        return np.array(found, np.uint32)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, longest: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every piece of every document.

    A document is the ids of its whole text (none if NULL) and an id 0 that ends it. Only
    documents of more than ``longest`` ids are cut, each piece but the last being that
    long. ``tokenizer_file`` defines a lower-casing word tokenizer; it is read here and
    travels with the tasks.
    """
    ready_for_texts(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for at, text in enumerate(batch.column("text")):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(END_OF_TEXT))
                for k, low in enumerate(range(0, len(ids), longest)):
                    part = ids[low:low + longest]
                    row.append(at)
                    piece.append(k)
                    start.append(low)
                    length.append(len(part))
                    crc.append(zlib.crc32(part.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(c, pa.int64()) for c in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")
