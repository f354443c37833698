"""Store a corpus as token ids in document order, about 1.3 bytes an id, and read it back.

The files are Parquet; each row is a block of about a million ids that can be decoded alone:

* ``ranks``: the block's distinct ids, most frequent first (ties: smaller id first), as unsigned
  32-bit integers. Ids are stored as their position in this list, so frequent ids are short.
* ``controls``: two bits an id, four ids a byte, lowest bits first: bytes used less one.
* ``payload``: the positions' bytes, lowest first, without leading zero bytes.
* ``doc_ids``, ``lengths``: the documents of the block, each of them whole, and their numbers of ids.
* ``part``, ``block``: order of the blocks; ``start``: ids of the part before the block.

Documents are range-partitioned and sorted by id before they are tokenized, so every part is
written by one task and a lost task only repeats its own range.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.word_tokens import encoder

BLOCK_IDS = 1 << 20
#: Ids below this are counted in an array as long as the largest of them.
COUNTED_IDS = 1 << 22

FILE_SCHEMA = (
    "part long, block long, start long, doc_ids array<long>, lengths array<long>, "
    "ranks binary, controls binary, payload binary"
)

#: Bytes used by each of the four ids that a control byte describes.
_LENGTHS = (((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1).astype(np.uint8)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranks, controls, payload) of unsigned 32-bit ids."""
    if len(ids) and int(ids.max()) < COUNTED_IDS:
        # Ids of a vocabulary are small numbers, which are counted and looked up without sorting them all.
        index, counts = ids, np.bincount(ids)
        distinct = np.flatnonzero(counts)
        counts = counts[distinct]
    else:
        distinct, index, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    ranks = distinct[order]
    position = np.empty(int(index.max()) + 1 if len(index) else 0, np.uint32)
    position[ranks if index is ids else order] = np.arange(len(order), dtype=np.uint32)
    values = position[index]
    used = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = used - 1
    controls = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    starts = np.cumsum(used, dtype=np.int64) - used
    payload = np.empty(int(used.sum(dtype=np.int64)), np.uint8)
    payload[starts] = values.astype(np.uint8)
    for byte in range(1, int(used.max(initial=0))):
        has = np.flatnonzero(used > byte)
        payload[starts[has] + byte] = (values[has] >> np.uint32(8 * byte)).astype(np.uint8)
    return ranks.astype("<u4").tobytes(), controls.astype(np.uint8).tobytes(), payload.tobytes()


def decode_ids(ranks: bytes, controls: bytes, payload: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that ``encode_ids`` stored."""
    used = _LENGTHS[np.frombuffer(controls, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(used, dtype=np.int64) - used
    data = np.frombuffer(payload, np.uint8)
    values = data[starts].astype(np.uint32)
    for byte in range(1, int(used.max(initial=0))):
        has = np.flatnonzero(used > byte)
        values[has] |= data[starts[has] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.frombuffer(ranks, "<u4")[values]


def _blocks(docs: Iterator[tuple[int, bytes]]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Whole documents, gathered until a block has ``BLOCK_IDS`` ids."""
    doc_ids: list[int] = []
    parts: list[bytes] = []
    size = 0
    for doc_id, ids in docs:
        doc_ids.append(doc_id)
        parts.append(ids)
        size += len(ids) // 4
        if size >= BLOCK_IDS:
            yield doc_ids, parts
            doc_ids, parts, size = [], [], 0
    if doc_ids:
        yield doc_ids, parts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenize ``text`` of every row, append ``end_id`` and write the files under the new folder ``path``.

    Rows are in ascending order of ``doc_id``, those without one first; rows that share an id are
    ordered by the hash of their text, so however many they are, they spread over the files. A null
    text counts as empty. No rows give files without blocks.
    """
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        part, start = TaskContext.get().partitionId(), 0
        documents = (
            (row_id.as_py(), encode(value.as_py()) + end)
            for batch in batches
            for row_id, value in zip(batch.column(0), batch.column(1))
        )
        for block, (doc_ids, parts) in enumerate(_blocks(documents)):
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = [part, block, start, doc_ids, [len(p) // 4 for p in parts], *encode_ids(ids)]
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)], names=names)
            start += len(ids)

    names = ["part", "block", "start", "doc_ids", "lengths", "ranks", "controls", "payload"]
    kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.binary()] * 3
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    ``ids_crc32`` is taken over the decoded ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each file written, so this window stays small.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, doc_ids, lengths, ranks, controls, payload = (column[i].as_py() for column in batch.columns)
                ends = np.cumsum(lengths)
                data = memoryview(decode_ids(ranks, controls, payload, int(ends[-1])).astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths)]
                columns = [[part] * len(doc_ids), doc_ids, start + ends - lengths, lengths, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["part", "doc_id", "start_in_part", "n_tokens", "ids_crc32"]
    columns = ["part", "start", "doc_ids", "lengths", "ranks", "controls", "payload"]
    decoded = blocks.select(*columns).mapInArrow(run, ", ".join(f"{name} long" for name in names))
    return decoded.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32"
    )
