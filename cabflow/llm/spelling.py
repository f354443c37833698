"""Find spelling variants: words that one edit separates from a much more frequent word.

1. Every text's words are counted: runs of Latin letters, accented ones included, with A-Z in lower
   case. Only words of a minimum length and count are compared.
2. Of two words one edit apart, either the first or the second half is the same in both. So words
   meet in blocks by length and half, each with the words one letter longer. Large blocks are cut
   into tiles and every pair of tiles is compared.
3. Within a block, a product of the matrix of letter counts with itself gives the squared distance
   of every two words. One edit changes it by two at most; the few pairs that remain are compared
   letter by letter. No pairs are shuffled: each block reports a word's number of near words and
   the most frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.stored import stored
from cabflow.llm.text_arrays import Texts, pieces, span_strings, texts_of

SHORTEST = 5
FEWEST = 3
#: A word's form is at least this many times as frequent as the word.
RATIO = 2
#: Words of a block compared in one task, and bytes of them.
TILE_WORDS = 4096
TILE_BYTES = 32 << 20
#: Rows of a matrix product.
STRIPE = 256

_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
#: Lead byte of U+00C0 to U+00FF in UTF-8.
_ACCENTED = 0xC3


def letter_runs(texts: Texts) -> Texts:
    """The texts with everything but letters up to U+00FF replaced by spaces, in lower case (ASCII)."""
    data = _LETTER[texts.data]
    lead = np.flatnonzero(texts.data == _ACCENTED)
    data[lead] = _ACCENTED
    data[lead + 1] = texts.data[lead + 1]
    return Texts(data, texts.starts)


def count_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Columns word and n: how often each word of ``shortest`` or more letters occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = letter_runs(texts_of(piece.column("text")))
            starts, ends = texts.word_spans
            accents = np.concatenate(([0], np.cumsum(texts.data == _ACCENTED)))
            long = ends - starts - (accents[ends] - accents[starts]) >= shortest
            _, first, counts = np.unique(texts.word_hashes()[long], return_index=True, return_counts=True)
            words = span_strings(texts.data, starts[long][first], ends[long][first])
            yield pa.RecordBatch.from_arrays([words, pa.array(counts, pa.int64())], names=["word", "n"])

    counted = docs.select(docs[text].alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _in_blocks(words: DataFrame) -> DataFrame:
    """Each word of ``words`` (word, n) once for every block and pair of tiles it belongs to."""
    size = F.char_length("word")
    roles = F.explode(F.array(*(F.struct((size - longer).alias("size"), F.lit(bool(longer)).alias("longer")) for longer in (0, 1))))
    rows = words.select("word", "n", roles.alias("r")).select("word", "n", "r.*").where(F.col("size") > 0)
    half = F.floor(F.col("size") / 2).cast("int")
    parts = F.array(F.left("word", half), F.right("word", F.col("size") - half))
    rows = rows.select("word", "n", "size", "longer", F.posexplode(parts).alias("side", "part"))
    rows = rows.withColumn("block", F.xxhash64("size", "side", "part")).drop("part")
    fit = F.greatest(F.least(F.lit(TILE_WORDS), F.lit(TILE_BYTES) / F.col("size")), F.lit(1))
    # Only blocks with a word of the block's own length have anything to compare.
    counts = rows.groupBy("block").agg(F.count("*").alias("words"), F.min("longer").alias("only_longer"), F.ceil(F.count("*") / F.min(fit)).cast("int").alias("tiles"))
    rows = rows.join(counts.where("words > 1 and not only_longer").select("block", "tiles"), "block")
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    low, high = F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    return rows.select("size", "side", "block", low, high, "tile", "longer", "n", F.encode("word", "ISO-8859-1").alias("word"))


class Letters:
    """Some words as rows of letters (one byte each), aligned at their beginnings and at their ends."""

    def __init__(self, words: pa.Array):
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.lengths = np.diff(offsets)
        width = int(self.lengths.max()) + 1
        places = np.arange(width)
        self.left = np.zeros((len(words), width), np.uint8)
        self.left[places < self.lengths[:, None]] = data
        self.right = np.zeros((len(words), width), np.uint8)
        self.right[places >= width - self.lengths[:, None]] = data
        rows = np.repeat(np.arange(len(words)), self.lengths)
        # Accented letters share 8 columns, which can only bring words closer.
        column = np.where(data < 128, data & 31, 32 + (data & 7)).astype(np.int64)
        counts = np.bincount(rows * 40 + column, minlength=len(words) * 40).reshape(-1, 40)
        # Products stay exact: float32 holds whole numbers up to 2**24.
        self.counts = counts.astype(np.float32 if width < 2000 else np.float64)
        self.norms = (self.counts**2).sum(1)

    def within_two(self, rows: slice, columns: slice) -> np.ndarray:
        """Whether the letter counts of each word of ``rows`` and of ``columns`` are at most two apart, squared."""
        products = self.counts[rows] @ self.counts[columns].T
        return self.norms[rows, None] + self.norms[columns] - 2 * products <= 2

    def same_start(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.left[a] != self.left[b]).argmax(1)

    def one_edit(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether one edit separates different words, given how many letters they share at the start."""
        end = (self.right[a] != self.right[b])[:, ::-1].argmax(1)
        return start + end >= np.maximum(self.lengths[a], self.lengths[b]) - 1


def near_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of each pair of words one edit apart that the rows' blocks have to report."""
    letters = Letters(table.column("word").combine_chunks())
    size, side, block, low, high, tile, longer = (table.column(i).to_numpy() for i in range(7))
    changes = (block[1:] != block[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    group = np.concatenate(([0], np.cumsum(changes)))
    ends = np.searchsorted(group, group, "right")
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for top in range(0, len(group), STRIPE):
        bottom = min(top + STRIPE, len(group))
        for left in range(top, ends[bottom - 1], STRIPE):
            right = min(left + STRIPE, ends[bottom - 1])
            a, b = np.nonzero(letters.within_two(slice(top, bottom), slice(left, right)))
            a, b = a + top, b + left
            fit = (a < b) & (group[a] == group[b]) & ~(longer[a] & longer[b]) & ((low[a] == high[a]) | (tile[a] != tile[b]))
            a, b = a[fit], b[fit]
            start = letters.same_start(a, b)
            # Words that share both halves' keys are reported by the block of the first half.
            fit = (start >= size[a] // 2) == (side[a] == 0)
            fit &= letters.one_edit(a, b, start)
            found.append((a[fit], b[fit]))
    a, b = (np.concatenate(x) for x in zip(*found))
    return a, b


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of sorted rows, several small ones together."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3, 4)], axis=1)
        sizes = batch.column(0).to_numpy()
        first = 0
        new = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        if held:
            last = [held[-1].column(i)[-1].as_py() for i in (2, 3, 4)]
            if keys[0].tolist() != last:
                new = np.concatenate(([0], new))
        for cut in new.tolist():
            if rows + cut - first >= min(STRIPE, TILE_BYTES // int(sizes[cut])):
                held.append(batch.slice(first, cut - first))
                yield pa.Table.from_batches(held)
                held, rows, first = [], 0, cut
        held.append(batch.slice(first))
        rows += len(batch) - first
    if held:
        yield pa.Table.from_batches(held)


def near_words(words: DataFrame) -> DataFrame:
    """For each word of ``words`` (word, n) with another one edit away: word, n_near, form, form_n.

    ``form`` is the most frequent near word, of equals the first in code-point order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _slabs(batches):
            a, b = near_pairs(table)
            if not len(a):
                continue
            a, b = np.concatenate((a, b)), np.concatenate((b, a))
            n, word = table.column("n").to_numpy(), table.column("word").combine_chunks()
            order = np.lexsort((np.array(word.to_pylist(), "S"), -n))
            rank = np.empty(len(n), np.int64)
            rank[order] = np.arange(len(n))
            best = np.full(len(n), len(n))
            np.minimum.at(best, a, rank[b])
            counts = np.bincount(a, minlength=len(n))
            rows = np.flatnonzero(counts)
            form = order[best[rows]]
            columns = [word.take(pa.array(rows)), pa.array(counts[rows]), word.take(pa.array(form)), pa.array(n[form])]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "form", "form_n"])

    keys = ["size", "side", "block", "low", "high"]
    dealt = _in_blocks(words).repartition("block", "low", "high").sortWithinPartitions(*keys)
    found = dealt.mapInArrow(run, "word binary, n_near long, form binary, form_n long")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form")).alias("best"))
    return found.select(
        F.decode("word", "ISO-8859-1").alias("word"), "n_near", F.decode("best.form", "ISO-8859-1").alias("form"), (-F.col("best.minus_n")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Columns word and root for rows of word and form: where following the forms ends.

    Each step doubles the number of forms followed; frequencies double along them, so they are few.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling_links")
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling_links")
        if longer.where("next is not null").isEmpty():
            return links
        links = longer.drop("next")


def group_spellings(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST, ratio: int = RATIO) -> DataFrame:
    """One row for each word of at least ``shortest`` letters that occurs ``fewest`` times in all texts.

    Columns: word; form, the most frequent word one edit away if it occurs ``ratio`` times as often,
    else null; root, where following forms from word to word ends; n, the word's occurrences; n_near,
    the number of words one edit away; form_n. Of equally frequent forms the first in code-point order
    counts. Null and empty texts hold no words; repeated rows count as often as they occur.
    """
    words = stored(count_words(docs, text, shortest).where(F.col("n") >= fewest), "spelling_words")
    near = words.join(near_words(words), "word", "left")
    much = F.col("form_n") >= ratio * F.col("n")
    found = stored(
        near.select("word", F.when(much, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(much, F.col("form_n")).alias("form_n")),
        "spelling_forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
