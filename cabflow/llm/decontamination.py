"""Find test items, exact or edited, inside documents.

An item of n words may be changed by up to k word edits. Cut into k + 1 pieces, it keeps at least
one of them unchanged, so exact hits of pieces lead to every place worth checking. There the
smallest number of edits is computed with Myers' bit-parallel method, in which one machine
operation on a long integer advances the comparison with all words of the item at once.

Words are compared in lower case (ASCII) and without punctuation. In scripts written without spaces
(Chinese, Japanese, Thai, Lao, Burmese, Khmer) every character counts as a word. Test sets of any size are
searched in blocks of bounded size, each in its own pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from cabflow.llm.text_arrays import Texts, map_text, plain, texts_of, windows

#: Word edits allowed, as a share of an item's words, rounded down.
ERROR_SHARE = 0.2
#: Items with fewer words are only found unchanged.
EDITED_WORDS = 8
#: Items with fewer words occur by chance and are not searched.
FEWEST_WORDS = 3
#: Items searched in one pass; they are sent to every executor.
ITEMS_PER_PASS = 20_000


def _characters_apart(texts: Texts) -> Texts:
    """The texts with spaces around each character of a script that is written without them.

    East Asian punctuation becomes spaces. All these characters take three bytes in UTF-8.
    """
    data = texts.data
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[lead < len(data) - 2]
    if not len(lead):
        return texts
    code = (data[lead] & 0x0F).astype(np.int64) << 12 | (data[lead + 1] & 0x3F).astype(np.int64) << 6 | data[lead + 2] & 0x3F
    code[data[lead] >= 0xF0] = 0

    def within(*ranges: tuple[int, int]) -> np.ndarray:
        return np.any([(code >= low) & (code <= high) for low, high in ranges], axis=0)

    marks = lead[within((0x3000, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20))]
    alone = lead[within((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF))]
    if not len(marks) + len(alone):
        return texts
    data = data.copy()
    data[marks[:, None] + np.arange(3)] = 0x20
    gaps = np.union1d(alone, alone + 3)
    return Texts(np.insert(data, gaps, 0x20), texts.starts + np.searchsorted(gaps, texts.starts))


def _comparable(column: pa.Array) -> Texts:
    return plain(_characters_apart(texts_of(column)))


def edits(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest edits between ``item`` and any run of ``words``, and where the first such run ends."""
    size = len(item)
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = every, 0, size
    best, end = size, 0
    for position, word in enumerate(words.tolist(), 1):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(diagonal | up) & every
        right_down = up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up = right_up << 1 & every
        right_down = right_down << 1 & every
        up = right_down | ~(diagonal | right_up) & every
        down = right_up & diagonal
        if distance < best:
            best, end = distance, position
    return best, end


class Items:
    """Word hashes of some test items, and the pieces that lead to them, by piece length."""

    def __init__(self, ids: list, texts: list[str], error_share: float):
        column = _comparable(pa.array(texts, pa.string()))
        hashes = column.word_hashes()
        cuts = np.concatenate(([0], np.cumsum(column.words_per_row)))
        self.ids, self.words, self.budgets = [], [], []
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for row, item in enumerate(ids):
            words = hashes[cuts[row] : cuts[row + 1]]
            if len(words) < FEWEST_WORDS:
                continue
            budget = int(error_share * len(words)) if len(words) >= EDITED_WORDS else 0
            width = len(words) // (budget + 1)
            for piece in range(budget + 1):
                start = piece * width
                key = int(windows(words[start : start + width], np.zeros(width, np.int64), width)[0][0])
                pieces.setdefault(width, []).append((key, len(self.ids), start))
            self.ids.append(item)
            self.words.append(words)
            self.budgets.append(budget)
        self.pieces = {}
        for width, found in pieces.items():
            found.sort()
            keys, items, starts = zip(*found)
            self.pieces[width] = np.array(keys, np.uint64), np.array(items), np.array(starts)

    def find(self, texts: Texts) -> Iterator[tuple[int, int, int, int]]:
        """(row, item number, edits, word of the row at which the passage ends) for each item in a row."""
        hashes, rows = texts.word_hashes(), texts.word_rows
        cuts = np.concatenate(([0], np.cumsum(texts.words_per_row)))
        places = []
        for width, (keys, items, starts) in self.pieces.items():
            found, first = windows(hashes, rows, width)
            low, high = np.searchsorted(keys, found, "left"), np.searchsorted(keys, found, "right")
            hit = np.flatnonzero(high > low)
            repeats = (high - low)[hit]
            piece = np.repeat(low[hit], repeats) + np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
            at = np.repeat(first[hit], repeats)
            places.append(np.stack([rows[at], items[piece], at - starts[piece]], axis=1))
        if not places:
            return
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for row, item, start in np.unique(np.concatenate(places), axis=0).tolist():
            budget, words = self.budgets[item], self.words[item]
            if best.get((row, item), (1, 0))[0] == 0:
                continue
            low = max(start - budget, cuts[row])
            count, end = edits(words, hashes[low : min(start + len(words) + budget, cuts[row + 1])])
            if count <= budget and count < best.get((row, item), (budget + 1, 0))[0]:
                best[row, item] = count, int(low - cuts[row]) + end
        for (row, item), (count, end) in sorted(best.items()):
            yield row, item, count, end


def _blocks(items: DataFrame, item_id: str, text: str, error_share: float) -> Iterator[Items]:
    rows = items.select(items[item_id], items[text]).dropna().toLocalIterator()
    while block := list(islice(rows, ITEMS_PER_PASS)):
        yield Items([r[0] for r in block], [r[1] for r in block], error_share)


def _matched(docs: DataFrame, items: Items, kind: str, text: str, keep: list[str] | None) -> DataFrame:
    added = f"passages array<struct<item: {kind}, words: int, edits: int, end_word: int>>"
    passage_type = to_arrow_type(_parse_datatype_string(added)[0].dataType)

    def measure(column: pa.Array) -> list[pa.Array]:
        found: list[list] = [[] for _ in range(len(column))]
        for row, item, count, end in items.find(_comparable(column)):
            found[row].append({"item": items.ids[item], "words": len(items.words[item]), "edits": count, "end_word": end})
        return [pa.array(found, passage_type)]

    return map_text(docs, text, added, measure, keep)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    error_share: float = ERROR_SHARE,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row for each document and test item found in it, at the place with the fewest edits.

    Columns: doc_id, item_id, item_words, edits and end_word (words of the document up to the
    passage's end). Null texts hold nothing and items without an id or text, or with fewer than
    ``FEWEST_WORDS`` words, are not searched; those with fewer than ``EDITED_WORDS`` are only found unchanged. Of
    places with equally few edits the first counts. Repeated rows are reported as often as they occur.
    """
    kind = items.schema[item_id].dataType.simpleString()
    texts = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    found = [
        _matched(texts, block, kind, "text", ["doc_id"]).select("doc_id", F.explode("passages").alias("p"))
        for block in _blocks(items, item_id, item_text, error_share)
    ] or [_matched(texts.limit(0), Items([], [], error_share), kind, "text", ["doc_id"]).select("doc_id", F.explode("passages").alias("p"))]
    columns = ["doc_id", "p.item as item_id", "p.words as item_words", "p.edits", "p.end_word"]
    return reduce(DataFrame.unionAll, found).selectExpr(*columns)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with their columns as they are."""
    kind = items.schema[item_id].dataType.simpleString()
    for block in _blocks(items, item_id, item_text, error_share):
        packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[text].alias("text"))
        docs = _matched(packed, block, kind, "text", ["row"]).where(F.size("passages") == 0).select("row.*")
    return docs
