"""Counts that describe the texture of a text: kinds of characters, common words, repetition."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cabflow.llm.text_arrays import Texts, mix, span_hashes, texts_of, windows

#: Frequent function words of English, Spanish, French and German.
COMMON_WORDS = (
    "the of and to in is that it for was with as be on are by this from a "
    "de la que el en y los se del las por un una con no para es lo "
    "le et les des du est pour qui dans par sur au plus ne pas "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als"
).split()

#: ASCII characters by kind; ``other`` holds the rest of Unicode. Digits count with the small
#: letters, as telephone numbers and dates say nothing about the quality of the prose around them.
CHARACTER_CLASSES = ("lower", "upper", "punctuation", "symbol", "space", "other")

_CLASS = np.full(256, 5, np.uint8)
_CLASS[:128] = 3
_CLASS[97:123] = 0
_CLASS[48:58] = 0
_CLASS[65:91] = 1
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 2
_CLASS[[0x20, *range(0x09, 0x0E)]] = 4
_LATER_BYTE = (np.arange(256) & 0xC0) == 0x80
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_SPACE = _CLASS == 4


def _hash_of(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


_COMMON = np.sort(np.array([_hash_of(w) for w in COMMON_WORDS], np.uint64))


def keyed(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within a row."""
    return mix(hashes + mix(rows.astype(np.uint64) + np.uint64(1)))


def _occurrences(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs."""
    _, index, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[index]


@dataclass
class Profile:
    """One entry a row in every array."""

    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    repeated_lines: np.ndarray
    repeated_words: np.ndarray
    #: Characters of each of ``CHARACTER_CLASSES``.
    classes: np.ndarray
    #: Occurrences of each common word, and of all others in the last column.
    common: np.ndarray


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the row."""
    ends = np.flatnonzero(texts.data == 0x0A)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    first_words = texts.word_spans[0]
    has_word = np.searchsorted(first_words, ends) > np.searchsorted(first_words, starts)
    starts, ends = starts[has_word], ends[has_word]
    rows = np.searchsorted(texts.starts, starts, "right") - 1
    distinct = np.unique(keyed(span_hashes(texts.data, starts, ends), rows), return_index=True)[1]
    return np.bincount(rows, minlength=texts.rows) - np.bincount(rows[distinct], minlength=texts.rows)


def _repeated_words(texts: Texts, width: int) -> np.ndarray:
    """Words in runs of ``width`` words that occur twice or more in the row, the first included."""
    rows = texts.word_rows
    keys, first = windows(texts.word_hashes(), rows, width)
    cover = np.zeros(len(rows) + width + 1, np.int64)
    again = first[_occurrences(keyed(keys, rows[first])) > 1]
    np.add.at(cover, again, 1)
    np.add.at(cover, again + width, -1)
    inside = np.cumsum(cover)[: len(rows)] > 0
    return np.bincount(rows[inside], minlength=texts.rows)


def profile(column, repeat_width: int = 5, common: np.ndarray = _COMMON) -> Profile:
    """Profile of each text of an Arrow column; a null text is like an empty one.

    ``common`` holds the hashes of the words to count one by one, in ascending order.
    """
    texts = texts_of(column)
    rows, data = texts.rows, texts.data
    space = _SPACE[data]
    lengths = np.diff(texts.starts)
    byte_rows = np.repeat(np.arange(rows), lengths)
    characters = ~_LATER_BYTE[data]
    kinds = len(CHARACTER_CLASSES)
    classes = np.bincount((byte_rows * kinds + _CLASS[data])[characters], minlength=rows * kinds).reshape(rows, kinds)
    classes[:, 4] -= 1  # the line end after each text
    hashes = texts.word_hashes(lower=True)
    at = np.searchsorted(common, hashes)
    at = np.where(np.append(common, np.uint64(0))[at] == hashes, at, len(common))
    width = len(common) + 1
    return Profile(
        words=texts.words_per_row,
        word_chars=texts.row_sums(characters & ~space),
        symbols=texts.row_sums(_SYMBOL[data]),
        repeated_lines=_repeated_lines(texts),
        repeated_words=_repeated_words(texts, repeat_width),
        classes=classes,
        common=np.bincount(texts.word_rows * width + at, minlength=rows * width).reshape(rows, width),
    )
