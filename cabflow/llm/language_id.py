"""Tell the language of a text from the averaged embeddings of its subwords.

Subwords are runs of three and four bytes within a word, its borders included, hashed into a
table of embeddings. Their mean goes through a linear layer and softmax. Both are trained by
stochastic gradient descent on a bounded sample. On a held-back part of the sample the softmax is
then calibrated by a temperature, and a limit is set below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.samples import sample_ids
from cabflow.llm.text_arrays import Texts, map_text, texts_of

#: Documents of each language that a model is fitted on, at most.
SAMPLE = 500
BUCKETS = 1 << 14
DIMENSIONS = 16
#: Share of the accepted predictions that shall be right on the held-back part.
PRECISION = 0.99

UNKNOWN = "und"

_LETTERS = np.zeros(256, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every subword; everything but letters is a border between words."""
    values = _LETTERS[texts.data]
    inner = values != 0
    rows = np.repeat(np.arange(texts.rows), np.diff(texts.starts))
    found_rows, buckets = [], []
    for size in (3, 4):
        count = len(values) - size + 1
        if count <= 0:
            continue
        whole = rows[:count] == rows[size - 1 :]
        for i in range(1, size - 1):
            whole &= inner[i : i + count]
        at = np.flatnonzero(whole)
        code = np.full(len(at), size, np.uint32)
        for i in range(size):
            code = code * np.uint32(257) + values[at + i]
        buckets.append((code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
        found_rows.append(rows[at])
    if not buckets:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(found_rows), np.concatenate(buckets).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds what a subword adds to the mean before softmax, by bucket and language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    limit: float

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its probability."""
        if not self.languages:
            return np.zeros(texts.rows, np.int64), np.zeros(texts.rows)
        rows, buckets = subwords(texts)
        sums = np.stack([np.bincount(rows, column[buckets], texts.rows) for column in self.table.T], axis=1)
        counts = np.maximum(np.bincount(rows, minlength=texts.rows), 1)
        chances = _softmax(sums / counts[:, None] + self.bias)
        return chances.argmax(1), chances.max(1)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(counts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], seed: int = 0) -> LanguageModel:
    """Train on sparse subword counts (buckets, counts), one pair a document."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(counts))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = draw.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)

    def means(chosen: np.ndarray) -> np.ndarray:
        x = np.zeros((len(chosen), BUCKETS), np.float32)
        for row, i in zip(x, chosen):
            row[counts[i][0]] = counts[i][1] / max(counts[i][1].sum(), 1)
        return x

    rounds, batch = 20, 32
    for epoch in range(rounds):
        rate = 20.0 * (1 - epoch / rounds)
        for start in range(0, len(train), batch):
            chosen = train[start : start + batch]
            x = means(chosen)
            hidden = x @ embeddings
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error /= len(chosen)
            step = x.T @ (error @ weights.T)
            weights -= rate / 20 * hidden.T @ error
            bias -= rate / 200 * error.sum(0)
            embeddings -= rate * step
            train = train if start + batch < len(train) else draw.permutation(train)
    table = embeddings @ weights
    if not len(held):
        return LanguageModel(languages, table, bias, 0.0)
    scores = np.concatenate([means(held[i : i + 256]) @ table for i in range(0, len(held), 256)]) + bias
    rows = np.arange(len(held))
    loss = {t: -np.log(_softmax(scores * t)[rows, labels[held]] + 1e-12).mean() for t in 2.0 ** np.arange(-3, 3.5, 0.5)}
    sharpness = min(loss, key=loss.get)
    chances = _softmax(scores * sharpness)
    best = np.sort(chances.max(1))[::-1]
    right = (chances.argmax(1) == labels[held])[np.argsort(-chances.max(1), kind="stable")]
    precise = np.flatnonzero(np.cumsum(right) / (rows + 1) >= PRECISION)
    limit = float(best[precise[-1]]) if len(precise) else 1.0
    return LanguageModel(languages, table * sharpness, bias * sharpness, limit)


def learn_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn the languages named in ``docs`` from at most ``SAMPLE`` documents of each.

    When no document names one, the model knows none and every text is ``und``.
    """
    known = docs.where(docs[text].isNotNull())
    chosen = sample_ids(known, language, doc_id, SAMPLE)
    texts = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).join(F.broadcast(chosen), "doc_id")

    def measure(column: pa.Array) -> list[pa.Array]:
        rows, buckets = subwords(texts_of(column))
        keys, counts = np.unique(rows * BUCKETS + buckets, return_counts=True)
        cuts = np.searchsorted(keys, np.arange(len(column) + 1) * BUCKETS)
        parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        return [
            pa.array([(keys[p] % BUCKETS).astype("<u2").tobytes() for p in parts], pa.binary()),
            pa.array([counts[p].astype("<u4").tobytes() for p in parts], pa.binary()),
        ]

    rows = map_text(texts, "text", "buckets binary, counts binary", measure, ["doc_id", "label"]).orderBy("doc_id").collect()
    rows = [r for r in rows if r["buckets"]]
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 0.0)
    languages = sorted({r["label"] for r in rows})
    counts = [(np.frombuffer(r["buckets"], "<u2").astype(np.int64), np.frombuffer(r["counts"], "<u4")) for r in rows]
    return fit(counts, np.array([languages.index(r["label"]) for r in rows]), languages)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its calibrated probability) and ``accepted`` to every row.

    A null text and one without any letter get ``und`` with score 0, not accepted. Input columns
    with the names of the added ones are replaced.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def measure(column: pa.Array) -> list[pa.Array]:
        texts = texts_of(column)
        best, chance = model.predict(texts)
        plain = texts.row_sums((_LETTERS[texts.data] != 0) & (texts.data < 128)) > 0
        for i in np.flatnonzero(~plain):
            if not any(map(str.isalpha, column[int(i)].as_py() or "")):
                best[i], chance[i] = len(names) - 1, 0.0
        return [pa.array(names[best], pa.string()), pa.array(chance, pa.float64()), pa.array((chance >= model.limit) & (chance > 0))]

    return map_text(docs, text, "lang_pred string, score double, accepted boolean", measure, keep)
