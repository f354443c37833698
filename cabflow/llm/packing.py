"""Pack tokenized documents into training sequences of a fixed length with little padding.

Each partition is packed on its own in one pass, with a fixed number of open windows. A piece of
a document goes to the window that it fills best. When it fits none, its head tops up the fullest
window, which is emitted, and the rest is placed anew. At the end of a partition the open windows
are merged: their pieces run on into full windows, and the last window is split into sequences
whose lengths are powers of two, which need no padding. No token is moved between machines.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cabflow.llm.word_tokens import encoder

#: A gap up to this length stays as padding instead of cutting a document to fill it.
SMALL_GAP = 8

PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    """Ids ``start`` to ``start + len(ids)`` of document number ``row``."""

    row: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.row, self.start, self.ids[:length], self.doc_tokens),
            Piece(self.row, self.start + length, self.ids[length:], self.doc_tokens),
        )


class Packer:
    """Open windows of one partition; ``add`` and ``finish`` return the windows they close."""

    def __init__(self, length: int, open_windows: int):
        if length < 1 or open_windows < 1:
            raise ValueError("length and open_windows must be at least 1")
        self.length = length
        self.free = [length] * open_windows
        self.windows: list[list[Piece]] = [[] for _ in range(open_windows)]

    def _close(self, i: int) -> list[Piece]:
        closed, self.windows[i], self.free[i] = self.windows[i], [], self.length
        return closed

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.length:
            full, piece = piece.cut(self.length)
            yield [full]
        while size := len(piece.ids):
            fitting = [(free, i) for i, free in enumerate(self.free) if free >= size]
            if fitting:
                i = min(fitting)[1]
                self.windows[i].append(piece)
                self.free[i] -= size
                if self.free[i] == 0:
                    yield self._close(i)
                return
            free, i = min((free, i) for i, free in enumerate(self.free))
            if free > SMALL_GAP:
                head, piece = piece.cut(free)
                self.windows[i].append(head)
            yield self._close(i)

    def finish(self) -> Iterator[list[Piece]]:
        """Merge what the open windows hold; only powers of two are shorter than a window."""
        left = deque(piece for window in self.windows for piece in window)
        total = sum(len(piece.ids) for piece in left)
        while total:
            size = room = self.length if total >= self.length else 1 << (total.bit_length() - 1)
            sequence = []
            while room:
                piece = left.popleft()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    left.appendleft(rest)
                sequence.append(piece)
                room -= len(piece.ids)
            total -= size
            yield sequence


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    open_windows: int = 32,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """One row for each piece of a document, with the columns ``keep`` (all but the text by default).

    Added: ``start`` (ids of the document before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens`` (the document's ids, ``end_id`` included),
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps from 0). Input columns with
    these names are replaced. A null or empty text has ``end_id`` alone. Rows that repeat are
    packed as often as they occur. No rows give no pieces.
    """
    names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kept = [c for c in (keep or [c for c in docs.columns if c != text]) if c.lower() not in names]
    rows = docs.select(*(docs[c] for c in kept), docs[text].alias("__text"))
    schema = rows.select(*kept).schema
    for field in docs.sparkSession.createDataFrame([], PIECE_SCHEMA).schema:
        schema = schema.add(field)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer).ids, Packer(length, open_windows)
        first_id, emitted = TaskContext.get().partitionId() << 33, 0
        waiting: dict[int, list] = {}  # the kept columns of documents with ids in open windows

        def table(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal emitted
            values: list[list] = [[] for _ in schema]
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    size = len(piece.ids)
                    row = waiting[piece.row]
                    new = [piece.start, size, piece.ids.tobytes(), piece.doc_tokens, first_id + emitted, offset]
                    for column, value in zip(values, [*row, *new]):
                        column.append(value)
                    offset += size
                emitted += 1
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=schema.names)

        number = 0
        types: list[pa.DataType] = []
        for batch in batches:
            types = [*batch.schema.types[:-1], pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            closed = []
            for i in range(batch.num_rows):
                ids = np.frombuffer(encode(batch.column(len(kept))[i].as_py()) + end, "<u4")
                waiting[number] = [batch.column(k)[i].as_py() for k in range(len(kept))]
                for sequence in packer.add(Piece(number, 0, ids, len(ids))):
                    closed.append(sequence)
                number += 1
                if len(closed) >= 256 or i == batch.num_rows - 1:
                    yield table(closed)
                    closed = []
                    open_rows = {piece.row for window in packer.windows for piece in window}
                    waiting = {row: waiting[row] for row in open_rows}
        if number:
            yield table(list(packer.finish()))

    return rows.mapInArrow(run, schema)
