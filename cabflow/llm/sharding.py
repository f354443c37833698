"""Deal a corpus into shards of nearly equal bytes by range-partitioning on sampled splitters.

1. Every row gets a key, the hash of its text, so that equal texts lie side by side.
2. A sample of the keys is drawn in which a row counts by its size. Its quantiles are the
   boundaries of many more ranges than shards. A key that fills several quantiles by itself
   becomes a range of its own.
3. All rows are counted by range. A range well over its share is subdivided: by key, or, if it is
   one key, by row, so a text with very many copies spreads over shards.
4. The ranges go to the shards, heaviest first, each to the lightest shard so far.

Everything runs as DataFrame operations; the driver sees the sampled keys and one row for each
range, both bounded by the parameters.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.stored import stored

#: Sampled keys for each range; their number is bounded by this times the ranges.
SAMPLES_PER_RANGE = 30
#: A range of several keys with more bytes than this times its share is subdivided by key.
OVERFULL = 1.5
#: The copies of one text stay together up to this part of a shard's bytes.
LARGEST_GROUP = 0.5
#: Ranges for each shard; more of them make the shards more alike.
RANGES_PER_SHARD = 32
#: Bytes that a row counts besides its text.
ROW_BYTES = 8


def _numbers(values: list[int]) -> Column:
    """A constant array of longs."""
    return F.expr(f"cast(array({', '.join(f'{v}L' for v in values)}) as array<bigint>)")


def _splitters(keyed: DataFrame, ranges: int, total: int) -> list[int]:
    """Quantile boundaries of a size-weighted sample of the keys; a heavy key occurs repeatedly."""
    expected = F.col("size") * F.lit(SAMPLES_PER_RANGE * ranges / max(total, 1))
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # A row with k expected draws is drawn k times, with the fraction rounded at random.
    draws = keyed.select("key", F.floor(expected + chance).cast("long").alias("draws")).where("draws > 0")
    sample = draws.groupBy("key").agg(F.sum("draws").alias("draws"))
    quantiles = F.expr(f"array({', '.join(f'{i / ranges}D' for i in range(1, ranges))})")
    return [int(v) for v in sample.select(F.percentile("key", quantiles, F.col("draws"))).first()[0] or []]


def _range_number(key: Column, boundaries: list[int], heavy: list[int]) -> Column:
    """Twice the number of boundaries at or below ``key``, plus 1 if the key has a range of its own.

    Two short searches, over every n-th boundary and then between two of those, replace a long one.
    """
    if not boundaries:
        return F.lit(0)
    width = max(1, int(len(boundaries) ** 0.5))
    blocks = [boundaries[i : i + width] for i in range(0, len(boundaries), width)]
    block = F.size(F.filter(_numbers([b[0] for b in blocks]), lambda b: b <= key))
    rest = F.expr(f"array({', '.join('array(' + ', '.join(f'{v}L' for v in b) + ')' for b in blocks)})")
    inner = F.size(F.filter(F.element_at(rest, F.greatest(block, F.lit(1))), lambda b: b <= key))
    below = F.when(block == 0, 0).otherwise((block - 1) * width + inner)
    return below * 2 + F.array_contains(_numbers(heavy), key).cast("int")


def _deal(sizes: list[tuple[int, int, int]], shards: int) -> tuple[dict[int, int], dict[int, int]]:
    """Shard and first slot of each (piece, bytes, rows): heaviest first, to the lightest shard."""
    load = [(0, shard) for shard in range(shards)]
    slots = [0] * shards
    shard_of, first_slot = {}, {}
    for piece, size, rows in sorted(sizes, key=lambda x: (-x[1], x[0])):
        filled, shard = heapq.heappop(load)
        heapq.heappush(load, (filled + size, shard))
        shard_of[piece], first_slot[piece] = shard, slots[shard]
        slots[shard] += rows
    return shard_of, first_slot


def shard(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns doc_id, size, text_crc32, shard (from 0) and slot (from 0 in each shard, no gaps).

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``. Equal texts share a shard unless their
    copies outweigh ``LARGEST_GROUP`` of it. A null text has no bytes and the checksum of an empty one. Rows with
    the same id and text may swap slots. No rows give no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    value = F.coalesce(docs[text], F.lit(""))
    keyed = stored(
        docs.select(
            docs[doc_id].alias("doc_id"),
            (F.octet_length(value) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(value.cast("binary")).alias("text_crc32"),
            # 52 bits, so that quantiles, which are doubles, hold keys exactly.
            F.shiftright(F.xxhash64(value), 12).alias("key"),
        ),
        "shard_keys",
    )
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    found = _splitters(keyed, ranges, total)
    boundaries = sorted(set(found))
    heavy = [b for b in boundaries if found.count(b) > 1]
    ranged = keyed.withColumn("range", _range_number(F.col("key"), boundaries, heavy).cast("int"))

    share = total / ranges
    cuts = [1] * (2 * len(boundaries) + 2)
    for row in ranged.groupBy("range").agg(F.sum("size").alias("size")).collect():
        most = LARGEST_GROUP * total / shards if row.range % 2 else OVERFULL * share
        if row.size > most:
            cuts[row.range] = int(-(-row.size // (most if row.range % 2 else share)))
    first_piece = [sum(cuts[:i]) for i in range(len(cuts))]
    spread = F.when(F.col("range") % 2 == 1, F.xxhash64("doc_id", "key")).otherwise(F.xxhash64("key"))
    at = F.col("range") + 1
    pieces = ranged.withColumn(
        "piece", F.element_at(_numbers(first_piece), at) + F.pmod(spread, F.element_at(_numbers(cuts), at))
    )

    sizes = [tuple(r) for r in pieces.groupBy("piece").agg(F.sum("size"), F.count("*")).collect()]
    shard_of, first_slot = _deal(sizes, shards)
    numbers = range(sum(cuts))
    place = (F.col("piece") + 1).cast("int")
    within = F.row_number().over(Window.partitionBy("piece").orderBy("key", "doc_id", "size"))
    return pieces.select(
        "doc_id",
        "size",
        "text_crc32",
        F.element_at(_numbers([shard_of.get(p, 0) for p in numbers]), place).cast("int").alias("shard"),
        (F.element_at(_numbers([first_slot.get(p, 0) for p in numbers]), place) + within - 1).alias("slot"),
    )
