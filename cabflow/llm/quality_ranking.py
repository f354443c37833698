"""Score documents for quality with a Bradley-Terry model learned from preference pairs.

A good document is preferred to a bad one with probability sigmoid(score difference). The score
is linear in the features of a text, so the model is a logistic regression on feature differences.
The cut between good and bad is the quantile of the scores at the labels' share of bad documents.
All labelled documents count in both; they stay in Spark, and only sums over them reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.stored import stored
from cabflow.llm.text_arrays import map_text
from cabflow.llm.text_profile import profile

#: Preference pairs to learn from, at least. Each document of the more frequent label is in two or more.
PAIRS = 20_000
#: Documents that are paired with each other, about.
BLOCK = 20_000


def features(column: pa.Array) -> np.ndarray:
    """One row a text: shares of characters, common words and repetition, and the length."""
    p = profile(column, 5)
    words = np.maximum(p.words, 1)[:, None]
    shares = p.classes / np.maximum(p.classes.sum(1, keepdims=True), 1)
    counts = np.stack([p.common[:, :-1].sum(1), p.repeated_words, p.repeated_lines, p.symbols], axis=1)
    return np.hstack([shares, np.minimum(counts / words, 1), np.log1p(p.words)[:, None]])


@dataclass(frozen=True)
class Ranking:
    """score = sigmoid((features - mean) / scale @ weights - cut)"""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((x - self.mean) / self.scale @ self.weights - self.cut, -500, 500)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel(), pa.float64()))


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure``, which turns some of the vectors ``x`` into one, over all ``rows``; tasks return sums alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [measure(_matrix(batch.column(0))) for batch in batches if batch.num_rows]
        if sums:
            yield pa.RecordBatch.from_arrays([_lists(np.sum(sums, axis=0)[None])], names=["x"])

    return np.sum([r.x for r in rows.select("x").mapInArrow(run, "x array<double>").collect()], axis=0)


def preference_pairs(measured: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Differences ``x`` between the features of good and bad documents; every document is in a pair.

    Documents are dealt into blocks by the hash of their id and paired within them. A label with few
    documents has each of them in several blocks, so that none lacks a partner.
    """
    blocks = -(-sum(counts.values()) // BLOCK)
    copies = {label: min(blocks, -(-100 * blocks // count)) for label, count in counts.items()}
    draws = max(2, -(-PAIRS // max(counts.values())))
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1] - 1).otherwise(copies[0] - 1)))
    dealt = measured.select("label", "doc_id", "x", copy.alias("copy"))
    dealt = dealt.select("label", "x", F.xxhash64("doc_id").alias("place"), F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(blocks)).alias("block"))

    def pair(block: pa.Table) -> pa.Table:
        block = block.sort_by([("place", "ascending")]).combine_chunks()
        label, x = block["label"].to_numpy(), _matrix(block["x"].combine_chunks())
        good, bad = x[label == 1], x[label == 0]
        if not len(good) or not len(bad):
            return pa.table({"x": _lists(x[:0])})
        fewer, more = sorted((len(good), len(bad)))
        draw = np.random.default_rng(0)
        every = np.tile(np.arange(more), draws)
        partner = np.concatenate([draw.permutation(np.arange(more) % fewer) for _ in range(draws)])
        g, b = (every, partner) if len(good) == more else (partner, every)
        return pa.table({"x": _lists(good[g] - bad[b])})

    return dealt.groupBy("block").applyInArrow(pair, "x array<double>")


def fit(pairs: DataFrame, scale: np.ndarray) -> np.ndarray:
    """Weights of the features, by Newton's method on the logistic loss of all pairs with a small penalty."""
    width = len(scale)
    weights = np.zeros(width)
    for _ in range(30):

        def slopes(difference: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            z = difference / scale
            p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
            return np.concatenate([[len(z)], z.T @ (p - 1), ((z * (p * (1 - p))[:, None]).T @ z).ravel()])

        n, *sums = _total(pairs, slopes)
        gradient = np.array(sums[:width]) / n + 0.001 * weights
        curvature = np.array(sums[width:]).reshape(width, width) / n + 0.001 * np.eye(width)
        step = np.linalg.solve(curvature, gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def score_after(scores: DataFrame, below: int, total: int) -> float:
    """The middle between the ``below``-th smallest of ``total`` values ``score`` and the next one, exactly.

    Texts like those at the quantile thus fall on their own side.
    """
    error = 0.001
    around = [max(0.0, below / total - 2 * error), min(1.0, (below + 1) / total + 2 * error)]
    low, high = scores.approxQuantile("score", around, error)
    before = scores.where(F.col("score") < low).count()
    near = scores.where(F.col("score").between(low, high)).groupBy("score").count().orderBy("score").collect()
    ends = before + np.cumsum([r["count"] for r in near])
    return float(np.mean([near[int(np.searchsorted(ends, place))].score for place in (below, below + 1)]))


def learn_ranking(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality") -> Ranking:
    """Learn from all documents with ``labels`` (doc_id and quality 1 or 0).

    When either label has no document, nothing can be ranked: every text scores 0.5 and passes.
    """
    known = labels.where(labels[quality].isin(0, 1)).select(labels[doc_id].alias("doc_id"), labels[quality].cast("int").alias("label"))
    texts = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    # Measured before the join, which then moves a few numbers a document instead of its text.
    vectors = map_text(texts, "text", "x array<double>", lambda column: [_lists(features(column))], ["doc_id"])
    measured = stored(vectors.join(known.dropna().distinct(), "doc_id"), "labelled_features")
    counts = {r.label: r["count"] for r in measured.groupBy("label").count().collect()}
    if len(counts) < 2:
        width = features(pa.array([""])).shape[1]
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    total = sum(counts.values())
    mean, square = _total(measured, lambda x: np.concatenate([x.sum(0), (x**2).sum(0)])).reshape(2, -1) / total
    scale = np.sqrt(np.maximum(square - mean**2, 0)) + 1e-6
    weights = fit(stored(preference_pairs(measured, counts), "preference_pairs"), scale)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array((_matrix(batch.column(0)) - mean) / scale @ weights)], names=["score"])

    scores = stored(measured.select("x").mapInArrow(rank, "score double"), "labelled_scores")
    return Ranking(mean, scale, weights, score_after(scores, counts[0], total))


def score(docs: DataFrame, model: Ranking, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if the score is 0.5 or more).

    Input columns with these names are replaced. A null text is scored like an empty one.
    """

    def measure(column: pa.Array) -> list[pa.Array]:
        scores = model.scores(features(column))
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return map_text(docs, text, "score double, predicted int", measure, keep)


def keep_good(docs: DataFrame, model: Ranking, text: str = "text") -> DataFrame:
    """The rows of ``docs`` predicted to be good, with their columns as they are."""
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[text].alias("text"))
    return score(packed, model, "text", ["row"]).where("predicted = 1").select("row.*")
