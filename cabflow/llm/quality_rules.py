"""Reject texts whose mix of characters or common words strays from their language's usual one.

The references are learned from the corpus, over all documents that pass the base rules: for each language
the median share of every character class, the words that most of its documents hold, and the mean share of each
of them. A document needs to fit one language in both, so its own need not be known. How far
common words may stray is learned for each language, too, from how far its documents usually do. A
language needs a number of documents for a reference, so that a few odd labels make none. Short texts are too
noisy to judge; minimum lengths guard each comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.text_arrays import map_text, pieces, texts_of
from cabflow.llm.text_profile import CHARACTER_CLASSES, Profile, keyed, profile


@dataclass(frozen=True)
class Rules:
    """Limits; distances are Jensen-Shannon distances between 0 and 1."""

    fewest_words: int = 10
    #: Most words in repeated runs of five words, as a percentage.
    most_repeated: int = 20
    #: Fewest words for a document to help shape its language's reference.
    reference_words: int = 50
    #: Fewest such documents for a language to have a reference.
    reference_documents: int = 20
    character_distance: float = 0.17
    character_words: int = 20
    #: A language's common words: the most widespread ones, each in at least this share of its documents.
    most_common: int = 40
    common_share: float = 0.2
    #: Common words may stray this much further than this share of their language's documents. The
    #: share leaves room for unsound documents among them.
    common_usual: float = 0.75
    common_margin: float = 0.1
    common_words: int = 200


@dataclass(frozen=True)
class References:
    """One entry a language: shares of the character classes and of the common words, and how far the latter may stray."""

    characters: np.ndarray
    #: Hashes of the common words of all languages, ascending, and which of them are each language's.
    words: np.ndarray
    places: list[np.ndarray]
    #: Shares of a language's common words, and of all other words in the last column.
    common: list[np.ndarray]
    common_limits: np.ndarray

    def character_distances(self, p: Profile) -> np.ndarray:
        """Distance of each text (columns) from each language (rows)."""
        shares = _shares(p.classes)
        return np.array([distance(shares, one) for one in self.characters])

    def common_distances(self, p: Profile) -> np.ndarray:
        """The same for common words; ``p`` counts ``words``."""
        found = []
        for places, usual in zip(self.places, self.common):
            own = p.common[:, places]
            found.append(distance(_shares(np.column_stack((own, p.words - own.sum(1)))), usual))
        return np.array(found)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def _base_failed(p: Profile, rules: Rules) -> np.ndarray:
    return (p.words < rules.fewest_words) | (100 * p.repeated_words > rules.most_repeated * p.words)


def _shapes_reference(p: Profile, rules: Rules) -> np.ndarray:
    return ~_base_failed(p, rules) & (p.words >= rules.reference_words)


def learn_references(docs: DataFrame, rules: Rules = Rules(), text: str = "text", language: str = "lang") -> References:
    """Measure every language of ``docs`` that has enough documents; rows without a language are left out.

    Without such a language there are no references, and ``judge`` applies the base rules alone.
    """
    docs = docs.select(docs[language].cast("string").alias("language"), docs[text].alias("text")).where("language is not null")

    def measure(column: pa.Array) -> list[pa.Array]:
        p = profile(column)
        return [pa.array(_shapes_reference(p, rules)), pa.array(list(_shares(p.classes)), pa.list_(pa.float64()))]

    shares = map_text(docs, "text", "usable boolean, characters array<double>", measure, ["language"])
    medians = [F.percentile_approx(F.col("characters")[i], 0.5).alias(f"c{i}") for i in range(len(CHARACTER_CLASSES))]
    measured = shares.where("usable").groupBy("language").agg(F.count("*").alias("documents"), *medians)
    rows = measured.where(F.col("documents") >= rules.reference_documents).orderBy("language").collect()
    if not rows:
        return References(np.empty((0, len(medians))), np.empty(0, np.uint64), [], [], np.empty(0))
    documents = {row.language: row.documents for row in rows}
    docs = docs.where(F.col("language").isin(list(documents)))
    known = {one: [] for one in documents}
    for row in _widespread_words(docs, rules).collect():
        if row.documents >= rules.common_share * documents[row.language]:
            known[row.language].append((row.word % 2**64, row.share / documents[row.language]))
    words = np.unique(np.array([word for own in known.values() for word, _ in own], np.uint64))
    places = [np.searchsorted(words, np.array([word for word, _ in own], np.uint64)) for own in known.values()]
    common = [np.array([share for _, share in own] + [max(0.0, 1 - sum(share for _, share in own))]) for own in known.values()]
    characters = _shares(np.array([row[2:] for row in rows], float))
    references = References(characters, words, places, common, np.ones(len(rows)))
    return References(characters, words, places, common, _common_limits(docs, list(documents), references, rules))


def _widespread_words(docs: DataFrame, rules: Rules) -> DataFrame:
    """The words (hashes) in most documents of each language, with their documents and the sum of their shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts, languages = texts_of(piece.column("text")), piece.column("language").dictionary_encode()
            usable = _shapes_reference(profile(piece.column("text")), rules)[texts.word_rows]
            hashes, rows = texts.word_hashes(lower=True)[usable], texts.word_rows[usable]
            _, first, times = np.unique(keyed(hashes, rows), return_index=True, return_counts=True)
            hashes, rows = hashes[first], rows[first]
            codes = languages.indices.to_numpy(zero_copy_only=False)[rows]
            _, first, place, documents = np.unique(keyed(hashes, codes), return_index=True, return_inverse=True, return_counts=True)
            shares = np.bincount(place, times / texts.words_per_row[rows], len(first))
            columns = [languages.dictionary.take(pa.array(codes[first])), pa.array(hashes[first].view(np.int64)), pa.array(documents), pa.array(shares)]
            yield pa.RecordBatch.from_arrays(columns, names=["language", "word", "documents", "share"])

    counts = docs.mapInArrow(run, "language string, word long, documents long, share double")
    words = counts.groupBy("language", "word").agg(F.sum("documents").alias("documents"), F.sum("share").alias("share"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("documents"), "word"))
    return words.withColumn("rank", rank).where(F.col("rank") <= rules.most_common)


def _common_limits(docs: DataFrame, languages: list[str], references: References, rules: Rules) -> np.ndarray:
    """How far common words may stray from each language's reference.

    Measured on documents long enough to be judged; a language without any takes all that shaped its reference.
    """

    def measure(column: pa.Array) -> list[pa.Array]:
        p = profile(column, common=references.words)
        usable = _shapes_reference(p, rules) & (references.character_distances(p).min(0) <= rules.character_distance)
        distances = pa.array(list(references.common_distances(p).T), pa.list_(pa.float64()))
        return [pa.array(usable), pa.array(p.words >= rules.common_words), distances]

    strays = map_text(docs, "text", "usable boolean, judged boolean, distances array<double>", measure, ["language"])
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("language")).cast("int")
    own = strays.where("usable").select("language", "judged", F.element_at("distances", place).alias("own"))
    usual = [F.percentile_approx(d, rules.common_usual) for d in (F.when(F.col("judged"), F.col("own")), F.col("own"))]
    found = {row.language: row.usual for row in own.groupBy("language").agg(F.coalesce(*usual).alias("usual")).collect()}
    # Without a document of ordinary characters nothing is known of a language's common words.
    return np.array([found.get(one, 1.0) for one in languages]) + rules.common_margin


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, along the last axis."""
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(-1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


def judge(docs: DataFrame, references: References, rules: Rules = Rules(), text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts and the verdict to every row.

    Added: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    character_distance and common_distance (to the nearest reference; null without any) and kept. Input columns with
    these names are replaced. A null text is judged like an empty one: rejected for its length.
    """

    def measure(column: pa.Array) -> list[pa.Array]:
        p = profile(column, common=references.words)
        failed = _base_failed(p, rules)
        kept, distances = ~failed, [pa.nulls(len(failed), pa.float64())] * 2
        if len(references.characters):
            characters, common = references.character_distances(p), references.common_distances(p)
            fits = (characters <= rules.character_distance) | (p.words < rules.character_words)
            fits &= (common <= references.common_limits[:, None]) | (p.words < rules.common_words)
            kept &= fits.any(0)
            distances = [pa.array(characters.min(0)), pa.array(common.min(0))]
        counts = [p.words, p.word_chars, p.symbols, p.repeated_lines, p.repeated_words]
        return [*(pa.array(c, pa.int64()) for c in counts), pa.array(failed), *distances, pa.array(kept)]

    added = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, character_distance double, common_distance double, kept boolean"
    )
    return map_text(docs, text, added, measure, keep)


def keep_sound(docs: DataFrame, references: References, rules: Rules = Rules(), text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are."""
    columns = [docs[c] for c in docs.columns]
    packed = docs.select(F.struct(*columns).alias("row"), docs[text].alias("text"))
    return judge(packed, references, rules, "text", ["row"]).where("kept").select("row.*")
