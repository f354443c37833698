"""Find the documents that answer a query best by the words they share, ranked by BM25 in whole numbers.

A document is a vector of impacts, one for each query term it holds: how much one occurrence of the
term in a query adds to the score. A query's score is the product with its vector of term counts.

1. One pass over the texts keeps the occurrences of query terms and the corpus statistics.
2. The longest vectors of all are searched first. The k-th best score found there for a query is a
   limit that any further result has to reach.
3. Every other vector is searched in buckets, longest first. A query leaves a bucket, and all later
   ones of the task, once the product of the lengths (Cauchy-Schwarz) is below its limit. Inside a
   bucket, only vectors that hold one of the query's strongest terms can reach the limit, where each
   term counts with its greatest impact in the bucket; these are scored exactly in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.stored import stored
from cabflow.llm.text_arrays import map_text, plain, texts_of

#: Terms of the queries searched in one pass (about); they are sent to every executor.
TERMS_PER_PASS = 1_000_000
#: About this many of the longest vectors are searched first.
FIRST = 20_000
#: Room for rounding in products of lengths.
SLACK = 1 + 1e-9


@dataclass(frozen=True)
class Queries:
    """Terms (numbers in ``vocabulary``, the sorted hashes) and their counts, query after query."""

    ids: list
    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Queries:
        column = plain(texts_of(pa.array(texts, pa.string())))
        vocabulary, numbers = np.unique(column.word_hashes(), return_inverse=True)
        keys, counts = np.unique(column.word_rows * max(len(vocabulary), 1) + numbers, return_counts=True)
        rows, terms = np.divmod(keys, max(len(vocabulary), 1))
        return cls(ids, np.searchsorted(rows, np.arange(len(ids) + 1)), terms, counts, vocabulary)

    def query(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[number], self.starts[number + 1])
        return self.terms[part], self.counts[part]


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Queries]:
    """The queries in blocks of bounded size; equal rows are one query."""
    ids, texts, size = [], [], 0
    for row in items.select(items[item_id], items[text]).where(items[text].isNotNull()).distinct().toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1]) // 2 + 1
        if size >= TERMS_PER_PASS:
            yield Queries.of(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Queries.of(ids, texts)


def _occurrences(docs: DataFrame, vocabulary: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """Columns doc_id, size (terms with repeats), terms and times: the query terms in a document."""

    def measure(column: pa.Array) -> list[pa.Array]:
        texts = plain(texts_of(column))
        hashes = texts.word_hashes()
        found = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[found] == hashes
        keys, times = np.unique(texts.word_rows[known] * len(vocabulary) + found[known], return_counts=True)
        rows, terms = np.divmod(keys, len(vocabulary))
        offsets = pa.array(np.searchsorted(rows, np.arange(len(column) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values, kind)) for values, kind in ((terms, pa.int32()), (times, pa.int64()))]
        return [pa.array(texts.words_per_row, pa.int64()), *lists]

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return map_text(rows, "text", "size long, terms array<int>, times array<long>", measure, ["doc_id"])


def _impacts(found: DataFrame, terms: int) -> DataFrame:
    """Columns doc_id, terms, impacts and length of every document that holds a query term."""
    documents, words = found.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    weights = np.zeros(terms, np.int64)
    for term, holders in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, times = batch.column("terms"), batch.column("times").flatten().to_numpy()
            numbers, sizes = held.flatten().to_numpy(), batch.column("size").to_numpy()
            offsets = np.concatenate(([0], np.cumsum(held.value_lengths().to_numpy())))
            slowness = 100 - 75 + 75 * sizes * documents // words
            impacts = weights[numbers] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(slowness, np.diff(offsets))))
            squares = np.concatenate(([0], np.cumsum((impacts * 1e-6) ** 2)))
            lengths = np.sqrt(squares[offsets[1:]] - squares[offsets[:-1]] + 1e-12 * squares[-1]) * 1e6
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(impacts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), held, lists, pa.array(lengths)], names=["doc_id", "terms", "impacts", "length"])

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.where(F.size("terms") > 0).mapInArrow(run, f"doc_id {kind}, terms array<int>, impacts array<long>, length double")


class Bucket:
    """Some vectors, longest first, and for each term those that hold it."""

    def __init__(self, table: pa.Table, terms: int):
        lengths = table.column("length").to_numpy()
        table = table.take(pa.array(np.argsort(-lengths, kind="stable"))).combine_chunks()
        self.ids = table.column("doc_id").combine_chunks()
        self.lengths = table.column("length").to_numpy()
        held = table.column("terms").combine_chunks()
        numbers, rows = held.flatten().to_numpy(), np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
        order = np.argsort(numbers, kind="stable")
        self.rows = rows[order]
        self.impacts = table.column("impacts").combine_chunks().flatten().to_numpy()[order]
        self.starts = np.searchsorted(numbers[order], np.arange(terms + 1))
        self.greatest = np.zeros(terms, np.int64)
        filled = np.flatnonzero(np.diff(self.starts))
        if len(filled):
            self.greatest[filled] = np.maximum.reduceat(self.impacts, self.starts[filled])

    def search(self, terms: np.ndarray, counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows with a score of at least ``limit``, and the scores."""
        bounds = counts * self.greatest[terms]
        order = np.argsort(-bounds, kind="stable")
        # What all weaker terms can add at most; where that is below the limit, one of those before is needed.
        rest = bounds.sum() - np.cumsum(bounds[order])
        if not len(terms) or bounds.sum() < limit:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        needed = int(np.argmax(rest < limit)) + 1
        scores = np.zeros(len(self.lengths), np.int64)
        for place, term in enumerate(order.tolist()):
            if place == needed:
                possible = np.flatnonzero(scores)
                possible = possible[scores[possible] + rest[place - 1] >= limit]
                keep = np.zeros(len(scores), bool)
                keep[possible] = True
                scores *= keep
            part = slice(self.starts[terms[term]], self.starts[terms[term] + 1])
            rows, added = self.rows[part], counts[term] * self.impacts[part]
            if place >= needed:
                held = keep[rows]
                rows, added = rows[held], added[held]
            scores[rows] += added
        rows = np.flatnonzero(scores >= limit)
        return rows, scores[rows]


def _best(vectors: DataFrame, queries: Queries, limits: np.ndarray, most: int) -> DataFrame:
    """Columns query, doc_id and score: each task's ``most`` best of every query, from ``limits`` up."""
    lengths = np.sqrt(np.add.reduceat(np.append(queries.counts, 0).astype(float) ** 2, queries.starts[:-1])) * (np.diff(queries.starts) > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = limits.copy()
        best: dict[int, pa.Table] = {}
        for batch in batches:
            bucket = Bucket(pa.Table.from_batches([batch]), len(queries.vocabulary))
            for number in np.flatnonzero(lengths * bucket.lengths[0] * SLACK >= least).tolist():
                rows, scores = bucket.search(*queries.query(number), least[number])
                if not len(rows):
                    continue
                found = pa.table({"doc_id": bucket.ids.take(pa.array(rows)), "score": scores})
                if number in best:
                    found = pa.concat_tables([best[number], found])
                if len(found) >= most:
                    found = found.sort_by([("score", "descending"), ("doc_id", "ascending")])[:most].combine_chunks()
                    least[number] = max(least[number], found.column("score")[-1].as_py())
                best[number] = found
        for number, found in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), number, np.int32)), *(c.combine_chunks() for c in found.columns)], names=["query", "doc_id", "score"]
            )

    kind = vectors.schema["doc_id"].dataType.simpleString()
    longest_first = vectors.select("doc_id", "terms", "impacts", "length").sortWithinPartitions(F.desc("length"))
    return longest_first.mapInArrow(run, f"query int, doc_id {kind}, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search(
    docs: DataFrame,
    items: DataFrame,
    most: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``most`` best documents of each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case. Only
    scores above 0 count; of equal scores the smaller id comes first. Null and empty texts, of
    documents or items, are never found and find nothing. Repeated documents rank one after the
    other; equal items are one, and items that share an id but not the text are ranked apart.
    """
    results = []
    for queries in _blocks(items, item_id, item_text):
        if not len(queries.vocabulary):
            continue
        found = stored(_occurrences(docs, queries.vocabulary, doc_id, text), "query_terms")
        vectors = stored(_impacts(found, len(queries.vocabulary)), "impact_vectors")
        count = vectors.count()
        if not count:
            continue
        limits = np.ones(len(queries.ids), np.int64)
        longest = vectors.approxQuantile("length", [max(0.0, 1 - FIRST / count)], 0.001)[0]
        first = stored(_ranked(_best(vectors.where(F.col("length") >= longest), queries, limits, most), most), "first_results")
        for row in first.where(F.col("rank") == most).toLocalIterator():
            limits[row.query] = row.score
        others = _best(vectors.where(F.col("length") < longest), queries, limits, most)
        names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {items.schema[item_id].dataType.simpleString()}")
        ranked = _ranked(first.drop("rank").unionAll(others), most)
        results.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        kinds = docs.schema[doc_id].dataType.simpleString(), items.schema[item_id].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"item_id {kinds[1]}, rank int, doc_id {kinds[0]}, score long")
    return reduce(DataFrame.unionAll, results)
