"""Count the pieces into which a unigram tokenizer splits whole texts, without building them.

An Aho-Corasick automaton finds every vocabulary piece that ends at each character; dynamic
programming keeps the best score up to there and the number of pieces on that path. Ties go the
tokenizer's way: the piece that starts first wins. Words, each with all spaces before it, are counted
apart and remembered, unless the vocabulary has pieces that go on from one word to the next.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cabflow.llm.text_arrays import map_text

#: Stands for a space, and begins every word.
SPACE = "▁"
#: A character outside the vocabulary scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words kept at hand; as many older ones are kept beside them until the next change.
REMEMBERED_WORDS = 300_000
LONGEST_REMEMBERED = 40

_counters: dict[str, PieceCounter] = {}


def unigram_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with their log-probabilities.

    A unigram file holds these itself. A file of ranked merges has whole numbers for scores, the
    ranks; it is turned into a unigram vocabulary by Zipf's law. Control pieces and pieces for
    single bytes are left out.
    """
    model = SentencePieceProcessor(model_file=path)
    numbers = [
        i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    scores = [model.get_score(i) for i in numbers]
    if all(score.is_integer() for score in scores):
        scores = [-math.log(rank + 2) for rank in range(len(numbers))]
    return [(model.id_to_piece(i), score) for i, score in zip(numbers, scores)]


class PieceCounter(dict):
    """Maps a word, with a ``SPACE`` for each space before it, to its number of pieces.

    A run of characters outside the vocabulary is one piece.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.older: dict[str, int] = {}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        #: Whether no piece, and no run of unknown characters, can reach from one word into the next.
        self.words_apart = SPACE in self.automaton and not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in vocabulary)

    def __missing__(self, word: str) -> int:
        count = self.older.get(word)
        if count is None:
            count = self._count(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = count
        return count

    def _count(self, word: str) -> int:
        size = len(word)
        scores, counts, in_unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        done = 0

        def close(end: int) -> None:
            """Settle position ``end``, given the best piece that ends there."""
            if not single:
                score = scores[end - 1] + self.unknown
                if best_start < 0 or score > best:
                    scores[end], in_unknown[end] = score, True
                    counts[end] = counts[end - 1] + (not in_unknown[end - 1])
                    return
            scores[end], counts[end] = best, counts[best_start] + 1

        best, best_start, single = 0.0, -1, False
        for last, (length, value) in self.automaton.iter(word):
            while done < last:
                done += 1
                close(done)
                best, best_start, single = 0.0, -1, False
            start = last + 1 - length
            score = value + scores[start]
            if best_start < 0 or score > best:
                best, best_start = score, start
            single |= length == 1
        while done < size:
            done += 1
            close(done)
            best, best_start, single = 0.0, -1, False
        return counts[size]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text; none for a null or empty one."""
        if not text:
            return 0
        if not self.words_apart:
            return self._count(SPACE + text.replace(" ", SPACE))
        # Cut before every space, then join again the spaces of a run.
        words = (SPACE + text.replace(" ", " " + SPACE)).replace(SPACE + " ", SPACE).split(" ")
        return sum(map(self.__getitem__, words))


def _counter(path: str) -> PieceCounter:
    if path not in _counters:
        _counters[path] = PieceCounter(unigram_vocabulary(path))
    return _counters[path]


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, the pieces of each whole text under the SentencePiece file ``vocabulary``.

    Every worker must be able to read the file. A null or empty text has no pieces. An input
    column called n_tokens is replaced.
    """

    def measure(column: pa.Array) -> list[pa.Array]:
        count = _counter(vocabulary).count
        return [pa.array(np.fromiter((count(t) for t in column.to_pylist()), np.int64, len(column)))]

    return map_text(docs, text, "n_tokens long", measure, keep)
