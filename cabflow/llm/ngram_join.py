"""Link documents whose sets of word n-grams have a high Jaccard similarity, and group them.

1. Documents with equal sets become one member with a number of copies.
2. Members that may be similar meet in a block. MinHash bands, as many as it takes to miss a pair
   at the threshold less than once in a billion, give the candidate links, and the blocks are
   their connected components. Blocks too large for a task are cut into tiles, and every pair of
   tiles is joined, so no member has a limit on its partners.
3. Each block is joined exactly on a prefix tree. Its members' n-grams are put in one global
   order, most frequent first, and n-grams that occur in the same members are taken as one with a
   weight. The tree holds these sequences; walking down it adds up overlaps with all other members
   once for everything below, and a branch is left as soon as the lengths that remain can't bring
   any other member to the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.components import connected_components
from cabflow.llm.stored import stored
from cabflow.llm.text_arrays import Texts, map_text, mix, texts_of, windows

#: Chance to miss a pair exactly at the threshold.
MISS = 1e-9
BAND_ROWS = 4
#: N-grams joined at once in a task, about; a larger block is cut into tiles.
TILE_NGRAMS = 1_000_000


def ngram_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct n-gram; a text with fewer words has its whole sequence as one."""
    hashes, rows = texts.word_hashes(lower=True), texts.word_rows
    found, first = windows(hashes, rows, width)
    grams, owners = [found], [rows[first]]
    for short in range(1, width):
        found, first = windows(hashes, rows, short)
        whole = texts.words_per_row[rows[first]] == short
        grams.append(mix(found[whole] + np.uint64(short)))
        owners.append(rows[first][whole])
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], grams[new]


def _bands(similarity: float) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - similarity**BAND_ROWS)) if similarity < 1 else 1


def _sketch(docs: DataFrame, width: int, similarity: float, doc_id: str, text: str) -> DataFrame:
    """Columns doc_id, n_shingles, set (a fingerprint of the whole set) and bands."""
    bands = _bands(similarity)
    draws = np.random.default_rng(7).integers(1, 2**63, bands * BAND_ROWS, dtype=np.uint64) | np.uint64(1)

    def measure(column: pa.Array) -> list[pa.Array]:
        owners, grams = ngram_sets(texts_of(column), width)
        counts = np.bincount(owners, minlength=len(column))
        filled = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[filled]
        sets: list = [None] * len(column)
        keys: list = [None] * len(column)
        if len(filled):
            prints = [np.add.reduceat(mix(grams + np.uint64(salt)), starts).astype("<u8") for salt in (1, 2)]
            band = np.zeros((bands, len(filled)), np.uint64)
            for i, factor in enumerate(draws):
                smallest = np.minimum.reduceat((grams * factor) >> np.uint64(20), starts)
                band[i // BAND_ROWS] = mix(band[i // BAND_ROWS] + smallest + np.uint64(i))
            for k, row in enumerate(filled):
                sets[row] = prints[0][k].tobytes() + prints[1][k].tobytes()
                keys[row] = band[:, k].view(np.int64)
        return [pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return map_text(rows, "text", "n_shingles long, set binary, bands array<long>", measure, ["doc_id"])


class Block:
    """Some members' n-gram sets, and those of them that are similar."""

    def __init__(self, owners: np.ndarray, grams: np.ndarray, sides: np.ndarray, crossed: bool, percent: int):
        """``crossed``: compare members of different sides only, else all with each other."""
        self.percent, self.sides, self.crossed = percent, sides, crossed
        self.sizes = np.bincount(owners, minlength=len(sides))
        order = np.argsort(grams, kind="stable")
        owners, grams = owners[order], grams[order]
        starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        counts = np.diff(np.append(starts, len(grams)))
        shared = counts > 1
        starts, counts = starts[shared], counts[shared]
        # N-grams of exactly the same members become one weighted gram.
        if len(starts):
            marks = np.concatenate(([np.uint64(0)], np.cumsum(mix(owners.astype(np.uint64) + np.uint64(9)), dtype=np.uint64)))
            prints = marks[starts + counts] - marks[starts]
            _, first, weights = np.unique(prints, return_index=True, return_counts=True)
            rank = np.lexsort((prints[first], -counts[first]))
            first, self.weights = first[rank], weights[rank]
        else:
            first, self.weights = np.empty(0, np.int64), np.empty(0, np.int64)
        self.members = [owners[starts[g] : starts[g] + counts[g]] for g in first]
        lengths = np.array([len(m) for m in self.members], np.int64)
        everyone = np.concatenate(self.members) if self.members else np.empty(0, np.int64)
        gram = np.repeat(np.arange(len(first)), lengths)
        by_member = np.argsort(everyone, kind="stable")
        cuts = np.cumsum(np.bincount(everyone, minlength=len(sides)))[:-1]
        #: Each member's weighted grams in global order.
        self.sequences = np.split(gram[by_member], cuts)

    def similar(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each member with all members similar to it."""
        count = len(self.sides)
        rest = [np.append(np.cumsum(self.weights[s][::-1])[::-1], 0) for s in self.sequences]
        order = sorted(range(count), key=lambda i: self.sequences[i].tolist())
        overlap = np.zeros(count, np.int64)
        # Members below a node are a run of ``order``; (first, end, depth, gram to take back on leaving).
        todo: list[tuple[int, int, int, int]] = [(0, count, 0, -1)]
        while todo:
            first, end, depth, leave = todo.pop()
            if first < 0:
                overlap[self.members[leave]] -= self.weights[leave]
                continue
            if leave >= 0:
                overlap[self.members[leave]] += self.weights[leave]
                todo.append((-1, -1, -1, leave))
            below = order[first:end]
            if self._hopeless(below, overlap, max(int(rest[i][depth]) for i in below)):
                continue
            if len(below) == 1:
                yield from self._finish(below[0], depth, overlap)
                continue
            at = first
            while at < end:
                sequence = self.sequences[order[at]]
                if len(sequence) == depth:
                    yield from self._finish(order[at], depth, overlap)
                    at += 1
                    continue
                gram, stop = sequence[depth], at + 1
                while stop < end and self.sequences[order[stop]][depth] == gram:
                    stop += 1
                todo.append((at, stop, depth + 1, int(gram)))
                at = stop

    def _hopeless(self, below: list[int], overlap: np.ndarray, remaining: int) -> bool:
        """Whether no pair of a member below and any other can reach the threshold."""
        smallest = min(int(self.sizes[i]) for i in below)
        most = np.minimum(overlap + remaining, self.sizes)
        possible = (100 + self.percent) * most >= self.percent * (self.sizes + smallest)
        if len(below) == 1:
            possible[below[0]] = False
        return not possible.any()

    def _finish(self, member: int, depth: int, overlap: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Add the rest of one member's grams and compare it with all others."""
        total = overlap
        grams = self.sequences[member][depth:]
        if len(grams):
            parts = [self.members[g] for g in grams]
            weights = np.repeat(self.weights[grams], [len(p) for p in parts])
            total = overlap + np.bincount(np.concatenate(parts), weights, len(overlap)).astype(np.int64)
        close = (total > 0) & (100 * total >= self.percent * (self.sizes + self.sizes[member] - total))
        close[member] = False
        if self.crossed:
            close &= self.sides != self.sides[member]
        if close.any():
            yield member, np.flatnonzero(close)


def _join_blocks(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Columns a, b (b: smallest member of a's group within the tile pair) and links, for linked members."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Rows of one key, which follow each other, as one table."""
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                key = keys[start].tolist()
                if held and key != last:
                    yield pa.Table.from_batches(held)
                    held = []
                last = key
                held.append(batch.slice(start, end - start))
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            ids, copies = table.column("member").to_numpy(), table.column("copies").to_numpy()
            owners, grams = ngram_sets(texts_of(table.column("text").combine_chunks()), width)
            crossed = table.column("low")[0] != table.column("high")[0]
            block = Block(owners, grams, table.column("tile").to_numpy(), crossed, percent)
            group, links = ids.copy(), np.zeros(len(ids), np.int64)
            for member, close in block.similar():
                links[member] = copies[close].sum()
                labels = np.unique(np.append(group[close], group[member]))
                if len(labels) > 1:
                    group[np.isin(group, labels)] = labels[0]
            linked = np.flatnonzero(links)
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids, group, links)], names=["a", "b", "links"])

    dealt = members.repartition("block", "low", "high").sortWithinPartitions("block", "low", "high")
    return dealt.select("block", "low", "high", "tile", "member", "copies", "text").mapInArrow(run, "a long, b long, links long")


def link_documents(
    docs: DataFrame, width: int = 4, percent: int = 85, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row a document: doc_id, n_shingles, component_id and n_links.

    Two documents are linked when their sets' intersection is at least ``percent`` hundredths of
    the union. ``component_id`` is the smallest id reachable over links, the document's own id
    included; ``n_links`` counts the documents linked with it directly. Case (ASCII) is ignored.
    Documents without words, null texts among them, have an empty set and no links. Ids are whole
    numbers and unique; a row without an id can't be a group's smallest and keeps a null group if
    nothing else is like it.
    """
    sketches = stored(_sketch(docs, width, percent / 100, doc_id, text), "ngram_sketches")
    members = sketches.where("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("member"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    members = stored(members, "ngram_members")
    keys = members.where("member is not null").select("member", F.explode("bands").alias("band"))
    leaders = keys.groupBy("band").agg(F.min("member").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = keys.join(leaders, "band").select(F.col("member").alias("a"), F.col("leader").alias("b"))
    blocks = connected_components(candidates).withColumnRenamed("node", "member").withColumnRenamed("component", "block")

    sized = stored(blocks.join(members.select("member", "copies", "n"), "member"), "ngram_blocks")
    tiles = sized.groupBy("block").agg(F.ceil(F.sum("n") / TILE_NGRAMS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("member"), F.col("tiles")).cast("int")
    placed = sized.join(tiles, "block").withColumn("tile", tile)
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "member", "copies", "block", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    )
    texts = docs.select(docs[doc_id].cast("long").alias("member"), docs[text].alias("text"))
    # Candidates grow with the corpus, so both sides are dealt out by id at every size.
    links = stored(_join_blocks(texts.join(pairs.hint("merge"), "member"), width, percent), "ngram_links")

    groups = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("member")).agg(F.sum("links").alias("links"))
    found = members.select("set", "member", "copies").join(groups.withColumnRenamed("node", "member"), "member", "left")
    found = found.join(counts, "member", "left").select(
        "set", F.coalesce("component", "member").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return sketches.select("doc_id", "n_shingles", "set").join(found, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """One row of ``docs`` from each group of linked documents, with its columns as they are.

    Rows are told apart by number, so ids don't matter: of repeated rows one stays, and a row
    without an id, or with the id of another, stays if its text is the first of its group. Texts
    without words are in no group and stay.
    """
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered_documents")
    first = link_documents(numbered, width, percent, "__row", text).where("doc_id = component_id").select(F.col("doc_id").alias("__row"))
    return numbered.join(first, "__row", "left_semi").drop("__row")
