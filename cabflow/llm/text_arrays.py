"""Vectorised text work inside Spark tasks: Arrow batches in, numpy arrays out.

``map_text`` adds columns computed from a text column to every row of a DataFrame. Batches are
cut into pieces of about a megabyte of text, so a task's memory follows the piece (or one
document, if that is longer) and not the partition.

Words are runs of bytes other than space and the control characters tab to carriage return.
A word's 64-bit hash is a polynomial over its bytes, taken from running sums, so that all words
of a piece are hashed in a few numpy calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = np.full(256, 0x20, np.uint8)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0 .. base**(length-1) modulo 2**64; kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        factors = np.full(max(length, PIECE_BYTES + 4096), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(33))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each span; equal bytes give equal hashes wherever they lie."""
    if not len(starts):
        return np.empty(0, np.uint64)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=running[1:])
    raw = (running[ends] - running[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """The texts of some rows as one run of UTF-8 bytes, each followed by a line end.

    ``starts`` holds where each row's text begins, with the total length as last entry. A null
    text is like an empty one.
    """

    data: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[1:] = ~_SPACE[self.data]
        edges = np.diff(inside)
        return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)

    @cached_property
    def word_rows(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.word_spans[0], "right") - 1

    @cached_property
    def words_per_row(self) -> np.ndarray:
        return np.bincount(self.word_rows, minlength=self.rows)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        return span_hashes(_LOWER[self.data] if lower else self.data, *self.word_spans)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value a byte over each row."""
        running = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return running[self.starts[1:]] - running[self.starts[:-1]]


def texts_of(column: pa.Array) -> Texts:
    column = pc.fill_null(column.cast(pa.large_string()), "")
    joined = pc.binary_join_element_wise(column, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, offsets - offsets[0])


def plain(texts: Texts) -> Texts:
    """The texts in lower case, with a space for every ASCII character but letters and digits."""
    return Texts(_PLAIN[texts.data], texts.starts)


def strings(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Strings that lie in ``data`` one after the other, given where each begins and the last one ends."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def span_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """data[start:end] of each span as a string."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    places = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return strings(offsets, data[places])


def windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a row, and the index of its first word."""
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = len(hashes) - width + 1
    combined = hashes[:count].copy()
    for i in range(1, width):
        combined = combined * np.uint64(_BASE) + hashes[i : i + count]
    first = np.flatnonzero(rows[:count] == rows[width - 1 :])
    return mix(combined[first]), first


def pieces(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``PIECE_BYTES`` of text and at least one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(lengths)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def map_text(
    docs: DataFrame, text: str, added: str, compute: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None
) -> DataFrame:
    """Add the columns ``added`` (a DDL string), computed from column ``text`` piece by piece.

    ``keep`` names the input columns to return, all by default. An input column with the name of
    an added one is replaced. ``compute`` gets a piece's texts and returns one array per added
    column.
    """
    new = _parse_datatype_string(added)
    names = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    source = "__text"
    rows = docs.select(*(docs[c] for c in kept), docs[text].alias(source))
    schema = StructType([*(StructField(f.name, f.dataType, True) for f in rows.schema[:-1]), *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, source):
            columns = piece.columns[:-1] + compute(piece.column(source))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema])

    return rows.mapInArrow(run, schema)
