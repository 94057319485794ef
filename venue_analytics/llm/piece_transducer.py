"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer reads characters and writes piece ids. It is compiled from a byte-pair
model: the normaliser marks spaces and the start of the text, every piece is a path, and a
character that no piece covers is written as its bytes. Its states remember the last
piece, and a piece costs nothing after one that the model's merges would leave beside it
and infinitely much after any other. Composed with a text, the path of least total weight
is then the one sequence of pieces that the merges produce.

Between two characters that stand side by side in no piece all paths pass through one
state. Texts are cut there and the shortest path of each part is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from venue_analytics.llm.tables import ready_for_texts

SPACE = "▁"
BYTE_PAIR = 2
REMEMBERED = 500_000


def _fields(message: bytes) -> dict[int, int | bytes]:
    """The last value of each field of a protocol buffer message."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            found[key >> 3] = number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        found[key >> 3] = message[at:at + size]
        at += size
    return found


class _Paths(dict):
    """The ids of each rough part of a text, as the bytes of 32-bit integers."""

    def __init__(self, path: Callable[[str], tuple[int, ...]]) -> None:
        super().__init__()
        self.path = path

    def __missing__(self, rough: str) -> bytes:
        self[rough] = ids = np.array(self.path(rough), np.int32).tobytes()
        return ids


class PieceTransducer:
    """The transducer of a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        library = SentencePieceProcessor(model_proto=model)
        settings = _fields(model)
        trained, normaliser = _fields(settings[2]), _fields(settings[3])
        if trained.get(3, 1) != BYTE_PAIR or normaliser.get(2) or normaliser.get(4, 1):
            raise ValueError("only byte-pair models that keep the text as it is are supported")
        self.marks_start = bool(normaliser.get(3, 1))
        self.names = [library.id_to_piece(i) for i in range(library.vocab_size())]
        self.byte = {int(self.names[i][1:-1], 16): i for i in range(len(self.names))
                     if library.is_byte(i)}
        self.pieces = {name: i for i, name in enumerate(self.names)
                       if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self.score = [library.get_score(i) for i in range(len(self.names))]
        # Every ending of a piece, with the piece's id if it is one itself.
        self.tails = {name[k:]: -1 for name in self.pieces for k in range(len(name))} | self.pieces
        self.beside = {a + b for name in self.pieces for a, b in zip(name, name[1:])}
        alone = {c for name in self.pieces if len(name) > 1 for c in name}
        # A first cut by pattern: before a space that follows something else, and around
        # white space that no longer piece holds.
        breaks = "".join(c for c in "\n\t\r" if c not in alone)
        self.rough = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" + f"|[{breaks}]" * bool(breaks))
        if any(SPACE in name.lstrip(SPACE) for name in self.pieces):
            self.rough = re.compile("(?s).+")
        self.paths = _Paths(self._path)
        # The bytes that each id stands for, spaces decoded.
        self.written = pa.array([bytes([int(name[1:-1], 16)]) if library.is_byte(i) else
                                 name.replace(SPACE, " ").encode()
                                 for i, name in enumerate(self.names)], pa.binary())
        self.parts: dict[str, tuple[int, ...]] = {}
        self.free: dict[tuple[int, int], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """What the model's merges leave of a few characters."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(-self.score[self.pieces[a + b]], i) for i, (a, b) in
                      enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not joined:
                break
            _, i = min(joined)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _is_free(self, last: int, piece: int) -> bool:
        """Whether ``piece`` costs nothing after ``last`` (-1 at the start)."""
        before = [self.names[last]] if last >= 0 else []
        name = self.names[piece]
        known = self._merged("".join(before) + name) == [*before, name]
        self.free[last, piece] = known
        return known

    def _shortest_path(self, text: str) -> tuple[int, ...]:
        if len(text) == 1 and text not in self.pieces:
            return tuple(self.byte[b] for b in text.encode("utf-8", "surrogatepass"))
        if text in self.pieces and self._is_free(-1, self.pieces[text]):
            return (self.pieces[text],)
        # The last piece and where it starts on the free path to each position.
        last, start = [-1], [0]
        tails, free = self.tails, self.free
        for end in range(1, len(text) + 1):
            options, low = [], end - 1
            while low >= 0:
                piece = tails.get(text[low:end])
                if piece is None:
                    break
                if piece >= 0:
                    options.append((low, piece))
                low -= 1
            for low, piece in reversed(options):
                known = free.get((last[low], piece))
                if known or known is None and self._is_free(last[low], piece):
                    break
            last.append(piece)
            start.append(low)
        path, at = [], len(text)
        while at:
            path.append(last[at])
            at = start[at]
        return tuple(reversed(path))

    def _path(self, rough: str) -> tuple[int, ...]:
        path: tuple[int, ...] = ()
        low = 0
        for at in range(1, len(rough) + 1):
            if at == len(rough) or rough[at - 1:at + 1] not in self.beside:
                part = rough[low:at]
                found = self.parts.get(part)
                if found is None:
                    found = self.parts[part] = self._shortest_path(part)
                path += found
                low = at
        return path

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if not text:
            return np.zeros(0, np.int32)
        if max(len(self.paths), len(self.parts)) > REMEMBERED:
            self.paths.clear()
            self.parts.clear()
        if len(self.free) > 10 * REMEMBERED:
            self.free.clear()
        rough = self.rough.findall(SPACE * self.marks_start + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.paths.__getitem__, rough)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 show as replacement characters."""
        found = self.written.take(pa.array(ids, pa.int32()))
        text = b"".join(found.to_pylist()) if found.offset else found.buffers()[2].to_pybytes()
        text = text.decode("utf-8", "replace")
        return text[1:] if self.marks_start and text[:1] == " " else text


@lru_cache(maxsize=2)
def _transducer(model: bytes) -> PieceTransducer:
    return PieceTransducer(model)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_ids, ids, restored`` for every whole text.

    ``restored`` says whether decoding the ids gives the text again. A NULL or empty text
    has no ids. The file is read here and travels with the tasks.
    """
    ready_for_texts(docs.sparkSession)
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model.value)
        for batch in batches:
            ids, restored = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                found = transducer.encode(text)
                restored.append(transducer.decode(found) == text)
                ids.append(found)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            joined = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(joined)),
                 pa.array(restored, pa.bool_())], ["doc_id", "n_ids", "ids", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_ids int, ids array<int>, restored boolean")
