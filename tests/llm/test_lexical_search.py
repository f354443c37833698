"""Ranked search against the score formula applied to every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cabflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def ranked(docs: list[tuple], items: list[tuple], most: int) -> set[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, words = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in set(items):
        scores = []
        for doc, held in counts:
            slow = 100 - 75 + 75 * held.total() * total // words
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * slow))
                for t in terms(text)
                if t in held
            )
            scores += [(-score, doc)] * (score > 0)
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return rows


@pytest.mark.parametrize("first,most,terms_per_pass", [(20_000, 10, 1_000_000), (30, 3, 400)])
def test_search_equals_scoring_everything(spark, monkeypatch, first, most, terms_per_pass):
    monkeypatch.setattr(lexical_search, "FIRST", first)
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", terms_per_pass)
    draw = random.Random(most)
    vocabulary = [f"{draw.choice(['w', 'É', '中'])}{i}" for i in range(200)]
    weights = [1 / (i + 1) for i in range(200)]

    def text(most: int) -> str:
        return draw.choice([" ", ", ", "\x00-"]).join(draw.choices(vocabulary, weights, k=draw.randint(1, most)))

    docs = [(i, text(draw.choice([5, 50, 400]))) for i in range(600)]
    docs += [(i, docs[7][1].upper().replace("É", "É")) for i in range(600, 700)]  # many equal texts
    docs += [(700, None), (701, ""), (702, "?! \n"), (703, "x" * 3_000_000), (704, "w1 " * 400_000)]
    items = [(i, text(30)) for i in range(40)] + [(40, None), (41, "!"), (42, "nowhere"), (43, docs[7][1]), (43, docs[7][1]), (44, "w1 w1 w2")]
    found = lexical_search.search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
        most,
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranked(docs, items, most)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (2, None)], "item_id int, text string")
    for some, wanted in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("text is null"), items)):
        found = lexical_search.search(some, wanted)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
